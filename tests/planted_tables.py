"""Synthetic pump tables with a known failure signal, for evaluating models on held-out samples.

Piston failures depend on long work time and high oil temperature, plus noise.
The samples include dead sensors, unknown device types and duplicate rows.
"""

import random
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression

from sensorlens import schema
from sensorlens.learning.boosting import BoostedTrees
from sensorlens.learning.classifiers import Classifier
from sensorlens.learning.cross_validation import Run
from sensorlens.learning.trees import TreeSettings
from sensorlens.operators.blending import Ensemble, Family
from sensorlens.operators.folds import FoldSpec
from tests.awkward_tables import FILES, HEADER, NAN, write_tables

TRAIN_SAMPLES = 300
TEST_SAMPLES = 80
DELIVERED_PER_SPLIT = 30

# A lightweight training config for these tables, for tests of jobs rather than model quality.
SIGNAL_FEATURES = ("work_time", "mean_oil_temp")
QUICK_RUNS = (
    Run(
        "gbt",
        1,
        SIGNAL_FEATURES,
        BoostedTrees(TreeSettings(0.1, max_depth=2), max_rounds=9),
        FoldSpec(2),
    ),
    Run(
        "logistic",
        1,
        SIGNAL_FEATURES,
        Classifier(LogisticRegression, {"maxIter": 5}),
        FoldSpec(2),
    ),
)
QUICK_ENSEMBLE = Ensemble(
    (Family("gbt", (1,), 0.5), Family("logistic", (1,), 0.5)), cut=0.5
)


class SyntheticTables(NamedTuple):
    folder: str
    truth: dict[str, int]


def _generate_sample(rng: random.Random, sample_index: int) -> tuple[list[dict], int]:
    work_time = rng.randrange(20) * 100.5
    temp_zscore = rng.gauss(0, 1)
    label = int((work_time - 1000) / 400 + temp_zscore + rng.gauss(0, 0.7) > 0)
    device_type = rng.choice([*schema.DEVICE_TYPES[:3], "ZVq07", None])
    rows = [
        {
            "work_time": work_time,
            **{channel: float(rng.randrange(8)) for channel in schema.CHANNELS},
            "oil_temp": round(50 + 5 * temp_zscore + rng.gauss(0, 0.5), 1),
            **dict.fromkeys(schema.SWITCHES, 1),
            "device_type": device_type,
        }
        for _ in range(rng.randint(1, 10))
    ]
    if sample_index % 25 == 0:
        rows = [row | {"flow_gear": NAN, "low_pressure": None} for row in rows]
    if sample_index % 100 == 1:
        rows = [dict.fromkeys(row) for row in rows]
    return rows, label


def write_synthetic_tables(output_dir: Path) -> SyntheticTables:
    rng = random.Random(11)
    true_labels = {}
    readings = []
    contents = {("test", "empty.csv"): "", ("test", "junk.csv"): FILES["002.csv"]}
    for split, count in (("train", TRAIN_SAMPLES), ("test", TEST_SAMPLES)):
        for sample_index in range(count + DELIVERED_PER_SPLIT):
            name = f"{split}-{sample_index}.csv"
            rows, true_labels[name] = _generate_sample(rng, sample_index)
            if sample_index < count:
                key = {"split": split, "sample_id": name}
                readings += [
                    key | {"row_pos": row_pos} | row for row_pos, row in enumerate(rows)
                ]
            else:
                lines = [
                    ",".join("" if v is None else str(v) for v in r.values())
                    for r in rows
                ]
                contents[split, name] = "\n".join([HEADER, *lines]).replace(
                    "nan", "NaN"
                )
    labels = [
        {"sample_id": name, "label": true_labels[name]}
        for name in true_labels
        if "train" in name
    ]
    files = [
        {
            "split": split,
            "file_name": name,
            "modified_at": datetime(2024, 5, 1),
            "content": content,
        }
        for (split, name), content in contents.items()
    ]
    tables = {
        "pump_readings": readings
        + readings[:40]
        + [readings[0] | {"sample_id": "unlabelled.csv"}],
        "sample_labels": labels
        + labels[:5]
        + [{"sample_id": "orphan.csv", "label": 1}],
        "sample_files": files,
    }
    return SyntheticTables(write_tables(output_dir, tables), true_labels)
