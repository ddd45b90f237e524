"""Test the CLI stages with a lightweight training config instead of the full fifteen runs."""

import pandas as pd
import pytest

from sensorlens import cli
from sensorlens.plans.training import get_score_store


def test_watch_requires_input_directory(capsys):
    with pytest.raises(SystemExit):
        cli.main(["watch", "--output=unused"])
    assert "--train, --test or both" in capsys.readouterr().err
