"""DuckDB SQL equivalents of the queries in `runs`."""

from sensorlens.queries.inputs_sql import (
    AUC,
    OOF_SCORES,
    ENSEMBLE_RUNS,
    micro_f1_sql,
    midranks_sql,
)

REPLACED_SCORES = """
SELECT family, run, split, sample_id, fold, score
FROM run_scores ANTI JOIN rerun_scores USING (family, run, split)
UNION ALL
SELECT family, run, split, sample_id, fold, score FROM rerun_scores
"""

ENSEMBLE_TEST_SCORES = f"""
SELECT family, run, split, sample_id, fold, score
FROM run_scores SEMI JOIN {ENSEMBLE_RUNS} USING (family, run) WHERE split = 'test'
"""

RUN_MICRO_F1 = f"""
SELECT family, run, count(*) AS samples, {micro_f1_sql(0.46)} AS micro_f1,
    {micro_f1_sql(0.5)} AS micro_f1_half, -{micro_f1_sql(0.5)} AS f1_loss
FROM {OOF_SCORES} GROUP BY family, run
"""

RUN_AUC = f"""
SELECT family, run, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives, {AUC} AS auc
FROM {midranks_sql(OOF_SCORES, "family, run")} GROUP BY family, run
"""

FOLD_METRICS = f"""
SELECT family, run, fold,
    (sum(count(*)) OVER whole_run - count(*))::bigint AS train_samples,
    (sum(sum(label)) OVER whole_run - sum(label))::bigint AS train_positives,
    count(*) AS valid_samples, sum(label)::bigint AS valid_positives,
    {micro_f1_sql(0.5)} AS micro_f1, {AUC} AS auc
FROM {midranks_sql(OOF_SCORES, "family, run, fold")}
WHERE fold IS NOT NULL GROUP BY family, run, fold
WINDOW whole_run AS (PARTITION BY family, run)
"""

RUN_METRICS = f"""
SELECT *, metric = 'micro_f1' AS higher_is_better
FROM (
    SELECT family, run,
        avg(-ln(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
        avg((score - label) ** 2) AS brier,
        {micro_f1_sql(0.5)} AS micro_f1
    FROM {OOF_SCORES} GROUP BY family, run
) UNPIVOT (value FOR metric IN (log_loss, brier, micro_f1))
"""
