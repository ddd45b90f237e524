"""DuckDB SQL equivalents of the final tables produced by the two monitoring jobs."""

from sensorlens.queries.inputs_sql import (
    DEVICE_CODE,
    OOF_SCORES,
    READINGS,
    confusion_matrix_sql,
    expand_template,
)

RUN_CONFUSION_MATRIX = (
    f"SELECT family, run, {confusion_matrix_sql(0.46)} FROM {OOF_SCORES} GROUP BY ALL"
)

DAILY_INTAKE = f"""
SELECT logged_at::date AS day, device_type, {DEVICE_CODE} IS NOT NULL AS known,
    count(*) AS readings,
    count(*) FILTER ({expand_template("@ IS NULL", separator=" OR ")}) AS incomplete_readings
FROM {READINGS} WHERE logged_at IS NOT NULL GROUP BY ALL
"""
