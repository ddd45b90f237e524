"""DuckDB SQL reference queries for `audits`."""

from sensorlens.queries.inputs_sql import DEVICE_CODE, ENSEMBLE_RUNS, expand_template
from sensorlens.schema import MEASURES, SWITCHES

DEVICE_TYPE_DOMAIN = f"""
SELECT split, device_type, count(*) AS readings, {DEVICE_CODE} AS device_code,
    count(*) OVER (PARTITION BY device_type) = 2 AS in_both_splits
FROM pump_readings GROUP BY split, device_type
"""

_MEASURE_SELECT_TEMPLATE = (
    "SELECT split, sample_id, '@' AS column_name, @ AS raw FROM pump_readings"
)

QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT *, CASE WHEN NOT isnan(raw) THEN raw END AS value
    FROM ({expand_template(_MEASURE_SELECT_TEMPLATE, MEASURES, " UNION ALL ")})
), sized AS (
    SELECT *, count(value) OVER sample AS usable, count(DISTINCT value) OVER sample AS different
    FROM cells WINDOW sample AS (PARTITION BY split, sample_id, column_name)
)
SELECT split, column_name, count(*) AS readings,
    count(*) FILTER (raw IS NULL) AS "nulls", count(*) FILTER (isnan(raw)) AS nans,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    count(DISTINCT sample_id) FILTER (usable = 0) AS dead_samples,
    count(DISTINCT sample_id) FILTER (usable > 1 AND different = 1) AS frozen_samples
FROM sized GROUP BY split, column_name
"""

INCONSISTENT_SAMPLES = f"""
SELECT split, sample_id, count(*) AS readings,
    count(*) - count(DISTINCT row_pos) AS repeated_rows,
    max(row_pos) + 1 - count(DISTINCT row_pos) AS missing_rows,
    count(DISTINCT device_type) > 1 AS device_changes,
    {expand_template("(count(DISTINCT @) > 1)::int", SWITCHES, " + ")} AS changing_switches
FROM pump_readings GROUP BY split, sample_id
HAVING repeated_rows > 0 OR missing_rows > 0 OR changing_switches > 0 OR device_changes
"""

LABEL_COVERAGE = """
WITH names AS (
    SELECT sample_id, bool_or(sampled) AS sampled, count(*) FILTER (NOT sampled) AS label_rows,
        count(DISTINCT label) AS kinds, min(label) AS lowest
    FROM (
        SELECT sample_id, true AS sampled, NULL AS label FROM pump_readings WHERE split = 'train'
        UNION ALL
        SELECT sample_id, false, label FROM sample_labels
    ) GROUP BY sample_id
)
SELECT sample_id,
    CASE WHEN sampled THEN ['unlabelled', 'labelled', 'conflict'][kinds + 1]
         ELSE 'orphan' END AS status,
    label_rows, CASE WHEN sampled AND kinds = 1 THEN lowest END AS label
FROM names
"""

SCORE_COVERAGE = f"""
WITH expected AS (
    SELECT DISTINCT replace(split, 'train', 'val') AS split, sample_id FROM pump_readings
), units AS (
    SELECT family, run, split, bool_or(planned) AS planned, count(sample_id) AS scored,
        count(*) FILTER (is_expected) AS matched
    FROM (
        SELECT family, run, unnest(['val', 'test']) AS split, true AS planned FROM {ENSEMBLE_RUNS}
        UNION ALL BY NAME
        SELECT s.*, false AS planned, e.sample_id IS NOT NULL AS is_expected
        FROM run_scores s LEFT JOIN expected e USING (split, sample_id)
    ) GROUP BY family, run, split
)
SELECT family, run, split, planned, scored,
    (SELECT count(*) FROM expected e WHERE e.split = units.split) - matched AS missing,
    scored - matched AS unexpected
FROM units
"""
