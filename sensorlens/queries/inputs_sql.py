"""DuckDB subqueries and SQL builders shared by the SQL query modules."""

from sensorlens.schema import CHANNELS, DEVICE_TYPES, MEASURES, SWITCHES


def expand_template(
    template: str, columns: tuple[str, ...] = CHANNELS, separator: str = ", "
) -> str:
    """Substitute each column name for '@' in the template and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


DEVICE_CODE = f"(list_position({list(DEVICE_TYPES)}, device_type) - 1)::int"

READINGS = f"""(
    SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", MEASURES)})
    FROM pump_readings
)"""

LABELS = """(
    SELECT sample_id, min(label) AS label FROM sample_labels
    WHERE label IN (0, 1) GROUP BY sample_id HAVING count(DISTINCT label) = 1
)"""


def features_sql(readings_sql: str) -> str:
    """Build a subquery of per-sample features. The input readings must not contain NaN."""
    stats_template = "min(@) AS min_@, max(@) AS max_@, avg(@) AS mean_@, count(DISTINCT @) AS nuni_@"
    return f"""(
        SELECT split, sample_id, min(work_time) AS work_time, count(work_time) AS num_samples,
            first({DEVICE_CODE} ORDER BY row_pos) AS device_type,
            {expand_template(stats_template)},
            {expand_template("first(@ ORDER BY row_pos) AS @", SWITCHES)}
        FROM {readings_sql} GROUP BY split, sample_id
    )"""


def attach_labels_sql(samples_sql: str) -> str:
    """Build a subquery of the labelled train rows plus all test rows with a null label."""
    return f"""(
        SELECT s.*, label FROM {samples_sql} s JOIN {LABELS} USING (sample_id) WHERE split = 'train'
        UNION ALL
        SELECT *, NULL FROM {samples_sql} WHERE split = 'test'
    )"""


FEATURES = features_sql(READINGS)

KEYED_FEATURES = rf"""(
    SELECT *, concat_ws('#',
        CASE WHEN work_time = 0 THEN '0'
             ELSE coalesce(regexp_replace(work_time::varchar, '\.0$', ''), 'nan') END,
        {expand_template("coalesce(@::varchar, 'nan')", ("device_type", "low_pressure", "forward_pump"))}
    ) AS entity_key
    FROM {FEATURES}
)"""

OOF_SCORES = (
    f"(SELECT * FROM run_scores JOIN {LABELS} USING (sample_id) WHERE split = 'val')"
)

ENSEMBLE_RUNS = """(
    SELECT family, unnest(generate_series(1, runs))::int AS run
    FROM (VALUES ('gbt', 6), ('gbt_entity', 6), ('rf', 3)) AS families(family, runs)
)"""


def micro_f1_sql(threshold: float, score_column: str = "score") -> str:
    """Build the aggregate expression for micro-F1 at the given threshold."""
    return f"avg((({score_column} > {threshold}::double) = (label = 1))::int)"


def confusion_matrix_sql(threshold: float, score_column: str = "score") -> str:
    """Build the aggregates for confusion matrix counts and micro-F1 at the given threshold."""
    predicted_positive = f"{score_column} > {threshold}::double"
    return f"""
        count(*) FILTER ({predicted_positive} AND label = 1) AS tp,
        count(*) FILTER ({predicted_positive} AND label = 0) AS fp,
        count(*) FILTER (NOT {predicted_positive} AND label = 1) AS fn,
        count(*) FILTER (NOT {predicted_positive} AND label = 0) AS tn,
        {micro_f1_sql(threshold, score_column)} AS micro_f1"""


def midranks_sql(scores_sql: str, partition_by: str) -> str:
    """Build a subquery that adds the `midrank` column required by the `AUC` aggregate."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS midrank
        FROM {scores_sql}
    )"""


# The Mann-Whitney rank-sum form of the area under the ROC curve.
AUC = """(sum(label * midrank) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate, null unless both columns vary over non-null pairs."""
    return f"""CASE WHEN count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
        AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1 THEN corr({x}, {y}) END"""
