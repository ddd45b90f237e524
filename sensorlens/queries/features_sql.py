"""DuckDB SQL equivalents of the queries in `features`."""

from sensorlens.operators.features import NUMERIC_FEATURES, OPTIONAL_FEATURES
from sensorlens.queries.inputs_sql import (
    AUC,
    FEATURES,
    READINGS,
    features_sql,
    expand_template,
    attach_labels_sql,
    pearson_sql,
    midranks_sql,
)
from sensorlens.schema import CHANNELS, SENSOR_HEADERS

SAMPLE_FEATURES = f"SELECT * FROM {FEATURES}"

FEATURE_TABLES = f"SELECT * FROM {attach_labels_sql(FEATURES)}"

_FIRST_READINGS = f"""(
    SELECT * FROM {READINGS}
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY sample_id, row_pos) <= 200000
)"""

HEAD_READINGS = f"""
SELECT split, sample_id, row_pos, {expand_template("@", tuple(SENSOR_HEADERS))} FROM {_FIRST_READINGS}
"""

DEBUG_FEATURE_TABLES = (
    f"SELECT * FROM {attach_labels_sql(features_sql(_FIRST_READINGS))}"
)


def _per_sample_sql(template: str, readings_sql: str = READINGS) -> str:
    return f"SELECT split, sample_id, {expand_template(template)} FROM {readings_sql} GROUP BY ALL"


CHANNEL_MEDIANS = _per_sample_sql("median(@) AS median_@")

CHANNEL_DEVIATIONS = _per_sample_sql("stddev_samp(@) AS std_@")

_CENTRED = f"""(
    SELECT split, sample_id, {expand_template("@ - avg(@) OVER (PARTITION BY split, sample_id) AS @")}
    FROM {READINGS}
)"""

CHANNEL_SKEWNESS = _per_sample_sql(
    """CASE WHEN count(@) < 3 THEN NULL WHEN min(@) = max(@) THEN 0
        ELSE avg(@ ** 3) / avg(@ ** 2) ** 1.5 * sqrt(count(@) * (count(@) - 1)) / (count(@) - 2)
    END AS skew_@""",
    _CENTRED,
)

CHANNEL_KURTOSIS = _per_sample_sql(
    """CASE WHEN count(@) < 4 THEN NULL WHEN min(@) = max(@) THEN 0
        ELSE ((count(@) + 1) * (avg(@ ** 4) / avg(@ ** 2) ** 2 - 3) + 6) * (count(@) - 1)
            / ((count(@) - 2) * (count(@) - 3))
    END AS kurtosis_@""",
    _CENTRED,
)

CHANNEL_NORMALITY = f"""
WITH moments AS (
    SELECT split, sample_id, channel,
        CASE WHEN count(v) = count(*) AND count(*) >= 8 AND min(v) < max(v)
             THEN count(*)::double END AS n,
        avg(v ** 3) / nullif(avg(v ** 2), 0) ** 1.5 AS b1,
        avg(v ** 4) / nullif(avg(v ** 2), 0) ** 2 AS b2
    FROM {_CENTRED} UNPIVOT INCLUDE NULLS (v FOR channel IN ({expand_template("@")}))
    GROUP BY ALL
), scores AS (
    SELECT *,
        b1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
        3 * (n ** 2 + 27 * n - 70) * (n + 1) * (n + 3)
            / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta,
        sqrt(2 * (beta - 1)) - 1 AS w2,
        asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z1,
        (b2 - 3 * (n - 1) / (n + 1))
            / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))) AS x,
        6 * (n ** 2 - 5 * n + 2) / ((n + 7) * (n + 9))
            * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS r,
        6 + 8 / r * (2 / r + sqrt(1 + 4 / r ** 2)) AS a,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / nullif(1 + x * sqrt(2 / (a - 4)), 0)))
            / sqrt(2 / (9 * a)) AS z2,
        exp(-(z1 ** 2 + z2 ** 2) / 2) AS p
    FROM moments
)
{_per_sample_sql("max(p) FILTER (channel = '@') AS normaltest_@", "scores")}
"""

_BIN = """CASE WHEN @ IS NOT NULL THEN
    len([i FOR i IN range(1, 10) IF i * ((high_@ - low_@) / 10) + low_@ <= @]) END AS @"""

_BINNED = f"""(
    SELECT split, sample_id, {expand_template(_BIN)}
    FROM (
        SELECT *, {expand_template("min(@) OVER sample AS low_@, max(@) OVER sample AS high_@")}
        FROM {READINGS} WINDOW sample AS (PARTITION BY split, sample_id)
    )
)"""

OCCUPIED_BINS = _per_sample_sql("count(DISTINCT @)::int AS num_bins_@", _BINNED)

SPEED_CORRELATION = f"""
SELECT split, sample_id, count(engine_speed + oil_pump_speed) AS pairs,
    {pearson_sql("engine_speed", "oil_pump_speed")} AS speed_corr
FROM {READINGS} GROUP BY ALL
"""

EXTENDED_FEATURES = f"""
SELECT standard.*, {expand_template("@", OPTIONAL_FEATURES)}
FROM {FEATURES} standard
JOIN ({CHANNEL_MEDIANS}) USING (split, sample_id)
JOIN ({CHANNEL_DEVIATIONS}) USING (split, sample_id)
JOIN ({CHANNEL_SKEWNESS}) USING (split, sample_id)
JOIN ({CHANNEL_KURTOSIS}) USING (split, sample_id)
JOIN ({CHANNEL_NORMALITY}) USING (split, sample_id)
JOIN ({OCCUPIED_BINS}) USING (split, sample_id)
JOIN ({SPEED_CORRELATION}) USING (split, sample_id)
"""

PRESSURE_AGGREGATES = f"""
WITH series AS (
    SELECT split, sample_id, list(pumping_pressure ORDER BY row_pos) AS logged,
        list(pumping_pressure ORDER BY row_pos) FILTER (pumping_pressure IS NOT NULL) AS usable
    FROM {READINGS} GROUP BY ALL
)
SELECT split, sample_id, list_avg(usable) AS mean_pressure, logged[1] AS first_pressure,
    list_avg([abs(pair[1] - pair[2]) FOR pair IN list_zip(usable, usable[2:])]) AS mean_abs_change
FROM series
"""

STROKE_RHYTHMS = f"""
WITH levels AS (
    SELECT split, sample_id, median(pumping_pressure) AS level FROM {READINGS} GROUP BY ALL
), series AS (
    SELECT split, sample_id, pumping_pressure > level AS above,
        row_number() OVER (PARTITION BY split, sample_id ORDER BY row_pos) AS place
    FROM {READINGS} JOIN levels USING (split, sample_id) WHERE pumping_pressure IS NOT NULL
), strokes AS (
    SELECT split, sample_id, count(*) AS size,
        min(place) - lag(min(place)) OVER (PARTITION BY split, sample_id ORDER BY stroke) AS gap
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY split, sample_id ORDER BY place) AS stroke
        FROM series WHERE above
    ) GROUP BY split, sample_id, stroke
)
SELECT split, sample_id, level, count(size) AS strokes, coalesce(max(size), 0) AS longest_stroke,
    median(gap) AS stroke_period
FROM levels LEFT JOIN strokes USING (split, sample_id) GROUP BY ALL
"""

CHANNEL_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT split, sample_id, '{a}' AS channel_a, '{b}' AS channel_b,
        count({a} + {b}) AS pairs, {pearson_sql(a, b)} AS correlation
    FROM {READINGS} GROUP BY split, sample_id"""
    for index, a in enumerate(CHANNELS)
    for b in CHANNELS[index + 1 :]
)


def _unpivot_features_sql(samples_sql: str, id_column: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT {id_column}, {expand_template("round(@::double, 9) AS @", NUMERIC_FEATURES)} FROM {samples_sql}
        ) UNPIVOT (score FOR feature IN ({expand_template("@", NUMERIC_FEATURES)}))
    )"""


_FEATURE_NAMES = f"(SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)"

FEATURE_DRIFT = f"""
WITH shares AS (
    SELECT *,
        sum((split = 'train')::int) OVER up_to / nullif(sum((split = 'train')::int) OVER whole, 0)
        - sum((split = 'test')::int) OVER up_to / nullif(sum((split = 'test')::int) OVER whole, 0)
            AS gap
    FROM {_unpivot_features_sql(FEATURES, "split")}
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY score)
)
SELECT feature,
    count(*) FILTER (split = 'train') AS train_count,
    count(*) FILTER (split = 'test') AS test_count,
    avg(score) FILTER (split = 'train') AS train_mean,
    avg(score) FILTER (split = 'test') AS test_mean,
    max(abs(gap)) AS ks
FROM {_FEATURE_NAMES} LEFT JOIN shares USING (feature) GROUP BY feature
"""

_TRAIN = f"(SELECT * FROM {attach_labels_sql(FEATURES)} WHERE split = 'train')"

FEATURE_LABEL_AUC = f"""
SELECT feature, count(label) AS samples, count(*) FILTER (label = 1) AS positives, {AUC} AS auc
FROM {_FEATURE_NAMES}
LEFT JOIN {midranks_sql(_unpivot_features_sql(_TRAIN, "label"), "feature")} USING (feature)
GROUP BY feature
"""

FAILURE_RATES = f"""
SELECT device_type, (floor(work_time / 250) * 250)::bigint AS band_start, count(*) AS samples,
    sum(label)::bigint AS failures, avg(label) AS failure_rate
FROM {_TRAIN} GROUP BY ALL
"""
