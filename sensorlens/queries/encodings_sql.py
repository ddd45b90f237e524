"""DuckDB SQL equivalents of the queries in `encodings`."""

from sensorlens.queries.inputs_sql import (
    FEATURES,
    KEYED_FEATURES,
    expand_template,
    attach_labels_sql,
)

_INDICATORS = ", ".join(
    f"(device_type IS NOT DISTINCT FROM {code})::int AS device_type_{code}"
    for code in range(7)
)

DEVICE_INDICATORS = (
    f"SELECT split, sample_id, device_type, {_INDICATORS} FROM {FEATURES}"
)

_ENCODED = f"""(
    SELECT *, dense_rank() OVER (ORDER BY entity_key) - 1 AS entity_id, {_INDICATORS}
    FROM {attach_labels_sql(KEYED_FEATURES)}
)"""

ENTITY_IDS = f"SELECT split, sample_id, entity_key, entity_id FROM {_ENCODED}"

ENTITY_LEVELS = f"""
WITH counted AS (
    SELECT split, sample_id, entity_key,
        count(label) OVER (PARTITION BY entity_key) AS train_samples
    FROM {_ENCODED}
)
SELECT *, CASE WHEN train_samples = 0 THEN 254
    ELSE least(dense_rank() OVER (ORDER BY train_samples DESC, entity_key) - 1, 253)
    END::int AS level
FROM counted
"""

_STATISTIC_COLUMNS = expand_template("min_@, max_@, nuni_@, mean_@")
_DEVICE_COLUMNS = ", ".join(f"device_type_{code}" for code in range(7))
_ENTITY_FEATURE_COLUMNS = f"""work_time, num_samples, low_pressure, reverse_pump, entity_id,
    {expand_template("min_@")}, {expand_template("max_@")}, {expand_template("nuni_@")}, {expand_template("mean_@")}"""

FEATURE_VECTORS = f"""
SELECT unnest(['base', 'onehot', 'entity', 'entity_onehot']) AS feature_set, split, sample_id,
    unnest([
        [work_time, num_samples, device_type, {_STATISTIC_COLUMNS}, low_pressure, reverse_pump],
        [work_time, num_samples, {_STATISTIC_COLUMNS}, low_pressure, forward_pump, {_DEVICE_COLUMNS}],
        [{_ENTITY_FEATURE_COLUMNS}, device_type],
        [{_ENTITY_FEATURE_COLUMNS}, {_DEVICE_COLUMNS}]
    ]) AS features
FROM {_ENCODED}
"""

FOLD_LEAKAGE = f"""
WITH held_out AS (
    SELECT run, fold, entity_key,
        count(DISTINCT fold) OVER (PARTITION BY run, entity_key) > 1 AS leaked
    FROM run_scores s JOIN {KEYED_FEATURES} f USING (sample_id)
    WHERE family = 'gbt_entity' AND run BETWEEN 1 AND 6 AND fold IS NOT NULL
        AND s.split = 'val' AND f.split = 'train'
)
SELECT run, fold, count(*) AS samples, count(DISTINCT entity_key) AS entities,
    count(*) FILTER (leaked) AS leaked_samples, avg(leaked::int) AS leaked_share
FROM held_out GROUP BY run, fold
"""

ENTITY_RATE_SCORES = f"""
WITH samples AS {_ENCODED}, train AS (
    SELECT sample_id, entity_key, label, fold
    FROM samples JOIN run_scores s USING (sample_id)
    WHERE label IS NOT NULL AND family = 'gbt' AND run = 1 AND s.split = 'val' AND fold IS NOT NULL
), asked AS (
    SELECT 'val' AS split, sample_id, entity_key, fold, fold AS model FROM train
    UNION ALL
    SELECT split, sample_id, entity_key, NULL,
        unnest(coalesce((SELECT list(DISTINCT fold) FROM train), [0]))
    FROM samples WHERE split = 'test'
)
SELECT split, sample_id, fold, avg(coalesce(
    (SELECT avg(label) FROM train t WHERE t.fold <> model AND t.entity_key = asked.entity_key),
    (SELECT avg(label) FROM train t WHERE t.fold <> model),
    0.5
)) AS score
FROM asked GROUP BY split, sample_id, fold
"""
