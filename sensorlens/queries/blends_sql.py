"""DuckDB SQL equivalents of the queries in `blends`."""

from sensorlens.queries.inputs_sql import (
    AUC,
    FEATURES,
    KEYED_FEATURES,
    LABELS,
    ENSEMBLE_RUNS,
    confusion_matrix_sql,
    pearson_sql,
    midranks_sql,
)

FAMILY_MEANS = f"""
SELECT split, sample_id,
    max(mean) FILTER (family = 'gbt' AND runs = 6) AS gbt,
    max(mean) FILTER (family = 'gbt_entity' AND runs = 6) AS gbt_entity,
    max(mean) FILTER (family = 'rf' AND runs = 3) AS rf,
    (15 - sum(runs))::int AS missing_runs
FROM (
    SELECT split, sample_id, family, avg(score) AS mean, count(*) AS runs
    FROM run_scores SEMI JOIN {ENSEMBLE_RUNS} USING (family, run) GROUP BY ALL
) GROUP BY split, sample_id
"""

_BLENDS = f"""(
    SELECT *, round(0.45 * gbt + 0.15 * gbt_entity + 0.40 * rf, 9) AS blend
    FROM ({FAMILY_MEANS}) WHERE missing_runs = 0
)"""
_LABELLED_BLENDS = (
    f"(SELECT * FROM {_BLENDS} JOIN {LABELS} USING (sample_id) WHERE split = 'val')"
)
_TEST_DECISIONS = f"(SELECT *, (blend > 0.4588::double)::int AS label FROM {_BLENDS} WHERE split = 'test')"
_FAMILIES = "['gbt', 'gbt_entity', 'rf']"
_FAMILY_SCORES = f"""(
    SELECT sample_id, family, round(score, 9) AS score
    FROM {_TEST_DECISIONS} UNPIVOT (score FOR family IN (gbt, gbt_entity, rf))
)"""

FAMILY_CORRELATIONS = f"""
WITH cells AS (
    SELECT family_a, unnest({_FAMILIES}) AS family_b FROM (SELECT unnest({_FAMILIES}) AS family_a)
), pairs AS (
    SELECT a.family AS family_a, b.family AS family_b, a.score AS x, b.score AS y
    FROM {_FAMILY_SCORES} a JOIN {_FAMILY_SCORES} b USING (sample_id)
)
SELECT family_a, family_b, count(x) AS samples, {pearson_sql("x", "y")} AS correlation
FROM cells LEFT JOIN pairs USING (family_a, family_b) GROUP BY ALL
"""

PAIR_DENSITY = f"""
SELECT x.family AS family_x, y.family AS family_y,
    least(floor(20 * x.score), 19)::int AS bin_x, least(floor(20 * y.score), 19)::int AS bin_y,
    count(*) AS samples
FROM {_FAMILY_SCORES} x JOIN {_FAMILY_SCORES} y USING (sample_id)
WHERE x.family < y.family GROUP BY ALL
"""

BLEND_REPORT = f"""
WITH scored AS (
    SELECT scorer, label, round(score, 9) AS score
    FROM {_LABELLED_BLENDS} UNPIVOT (score FOR scorer IN (gbt, gbt_entity, rf, blend))
)
SELECT scorer, {confusion_matrix_sql(0.4588)}, {AUC} AS auc
FROM (SELECT unnest({_FAMILIES} || ['blend']) AS scorer)
LEFT JOIN {midranks_sql("scored", "scorer")} USING (scorer) GROUP BY scorer
"""

ERRORS_BY_DEVICE = f"""
SELECT device_type, {confusion_matrix_sql(0.4588, "blend")}, avg(blend) AS mean_blend
FROM {_LABELLED_BLENDS} JOIN {FEATURES} f USING (sample_id) WHERE f.split = 'train' GROUP BY device_type
"""

RANKED_WEIGHTINGS = f"""
WITH weightings AS (
    SELECT gbt_pct::int AS gbt_pct, unnest(generate_series(0, 100 - gbt_pct, 5))::int AS entity_pct
    FROM generate_series(0, 100, 5) AS steps(gbt_pct)
), labelled AS {_LABELLED_BLENDS}, outcomes AS (
    SELECT *, (
        SELECT count(*) FROM labelled WHERE (label = 1) = (
            round((gbt_pct * gbt + entity_pct * gbt_entity + rf_pct * rf) / 100, 9) > 0.4588::double
        )
    ) AS correct
    FROM (SELECT *, 100 - gbt_pct - entity_pct AS rf_pct FROM weightings)
)
SELECT *, correct / (SELECT nullif(count(*), 0) FROM labelled) AS micro_f1,
    (rank() OVER (ORDER BY correct DESC))::int AS place
FROM outcomes
"""

THRESHOLD_SWEEP = f"""
WITH labelled AS {_LABELLED_BLENDS}, cuts AS (
    SELECT step::int AS step, step / 10000 AS cut FROM generate_series(0, 10000) AS steps(step)
), swept AS (
    SELECT step, cut,
        (SELECT count(*) FROM {_TEST_DECISIONS} WHERE blend > cut) AS test_positives,
        (SELECT count(*) FROM labelled WHERE label = 1 AND blend > cut)
            + (SELECT count(*) FROM labelled WHERE label = 0 AND blend <= cut) AS val_correct
    FROM cuts
)
SELECT *, val_correct / (SELECT nullif(count(*), 0) FROM labelled) AS micro_f1,
    row_number() OVER (ORDER BY val_correct DESC, step) = 1 AS is_best
FROM swept
"""

THRESHOLD_FOR_COUNT = f"""
SELECT count(*) AS samples, count(*) * 23900 // 52250 AS target, min(cut) AS cut,
    count(*) FILTER (blend > cut) AS positives
FROM (
    SELECT blend,
        (SELECT list(blend ORDER BY blend DESC)[count(*) * 23900 // 52250 + 1] FROM {_TEST_DECISIONS})
            AS cut
    FROM {_TEST_DECISIONS}
)
"""

DECISIONS = f"SELECT sample_id, blend, label FROM {_TEST_DECISIONS}"

EXPORTED_DECISIONS = f"SELECT sample_id, label FROM {_TEST_DECISIONS}"

LABEL_COUNTS = f"""
SELECT label, count(*) AS samples, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, label))::int AS place
FROM {_TEST_DECISIONS} GROUP BY label
"""

CHANGED_DECISIONS = f"""
SELECT sample_id, earlier.label AS earlier_label, decided.label, blend, count(*) AS earlier_rows
FROM {_TEST_DECISIONS} decided JOIN earlier_decisions earlier USING (sample_id)
WHERE earlier.label IS DISTINCT FROM decided.label GROUP BY ALL
"""

UNMATCHED_SAMPLE_IDS = f"""
SELECT sample_id, 'only_new' AS problem, 0::bigint AS earlier_rows
FROM {_TEST_DECISIONS} ANTI JOIN earlier_decisions USING (sample_id)
UNION ALL
SELECT sample_id, 'only_earlier', count(*)
FROM earlier_decisions ANTI JOIN {_TEST_DECISIONS} USING (sample_id) GROUP BY sample_id
UNION ALL
SELECT sample_id, 'repeated', count(*)
FROM earlier_decisions SEMI JOIN {_TEST_DECISIONS} USING (sample_id) GROUP BY sample_id HAVING count(*) > 1
"""

TOP_RISK_ENTITIES = f"""
SELECT entity_key, (row_number() OVER (ORDER BY max(blend) DESC, entity_key))::int AS place,
    count(*) AS samples, sum(label)::bigint AS flagged, max(blend) AS top_blend,
    first(sample_id ORDER BY blend DESC, sample_id) AS top_sample
FROM {_TEST_DECISIONS} JOIN {KEYED_FEATURES} USING (split, sample_id)
GROUP BY entity_key QUALIFY place <= 100
"""
