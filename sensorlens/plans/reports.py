"""Write reports as tables in a job's output folder and log a preview of each."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from sensorlens.session import run_concurrently
from sensorlens.sources.storage import read_table, write_table

logger = logging.getLogger(__name__)

_LOGGED_ROWS = 20


def report_path(output: str, name: str) -> str:
    """Return the path of the named report under a job's output folder."""
    return f"{output}/reports/{name}"


def log_report(path: str, report: DataFrame) -> None:
    """Log the first rows of a stored report."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s\n%s", path, report.limit(_LOGGED_ROWS).toPandas().to_string(index=False)
        )


def write_reports(output: str, reports: Mapping[str, DataFrame]) -> None:
    """Write each report in full, overwriting any previous version."""
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str) -> None:
        path = report_path(output, name)
        write_table(reports[name], path)
        log_report(path, read_table(spark, path, reports[name].schema))

    run_concurrently(spark, write_report, reports)
