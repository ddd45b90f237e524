"""DuckDB SQL equivalents of the queries in `deliveries`."""

from sensorlens.queries.inputs_sql import (
    FEATURES,
    READINGS,
    features_sql,
    expand_template,
)
from sensorlens.schema import MEASURES, SENSOR_HEADERS, SWITCHES

_HEADERS = list(SENSOR_HEADERS.values())
_INTEGER_PATTERN = r"'[+-]?\d+'"
_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

# Parse each file into a list of lines and each line into a list of fields.
_FILES = r"""(
    SELECT split, file_name AS sample_id,
        list_filter(
            regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'), lambda line: line <> ''
        ) AS lines,
        list_transform(lines, lambda line: list_transform(
            regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda field: replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
        )) AS records,
        records[1] AS header
    FROM sample_files
)"""

_FIELDS = ", ".join(
    f"nullif(nullif(fields[list_position(header, '{header}')], ''), 'NaN') AS {column}"
    for column, header in SENSOR_HEADERS.items()
)

_LINES = f"""(
    SELECT *, CASE
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN {expand_template(f"NOT regexp_full_match(@, {_DECIMAL_PATTERN})", MEASURES, " OR ")}
          OR {expand_template(f"NOT regexp_full_match(@, {_INTEGER_PATTERN})", SWITCHES, " OR ")}
          OR {expand_template("@ IS NOT NULL AND try_cast(@ AS int) IS NULL", SWITCHES, " OR ")}
          OR fields = header THEN 'mistyped' END AS problem
    FROM (
        SELECT *, {_FIELDS}
        FROM (
            SELECT split, sample_id, header, unnest(range(len(lines) - 1)) AS row_pos,
                unnest(lines[2:]) AS line, unnest(records[2:]) AS fields
            FROM {_FILES}
        )
    )
)"""

STACKED_READINGS = f"""
SELECT split, sample_id, row_pos, {expand_template("@::double AS @", MEASURES)},
    {expand_template("@::int AS @", SWITCHES)}, device_type
FROM {_LINES} WHERE problem IS NULL
"""

QUARANTINED_LINES = f"""
SELECT split, sample_id, row_pos, problem, line FROM {_LINES} WHERE problem IS NOT NULL
"""

FILE_AUDIT = f"""
WITH layouts AS (
    SELECT split, sample_id,
        CASE WHEN header IS NULL THEN 'empty'
             WHEN header = {_HEADERS} THEN 'standard'
             WHEN list_sort(header) = list_sort({_HEADERS}) THEN 'reordered'
             ELSE 'other' END AS layout,
        coalesce(len(list_intersect(header, {_HEADERS})), 0) AS known,
        coalesce(len(header), 0) AS width
    FROM {_FILES}
)
SELECT split, sample_id, layout,
    (13 - known)::int AS missing_columns, (width - known)::int AS extra_columns,
    count(row_pos) AS data_lines,
    count(*) FILTER (len(fields) < width) AS short_lines,
    count(*) FILTER (problem = 'too_many_fields') AS long_lines,
    count(*) FILTER (problem = 'mistyped') AS mistyped_lines
FROM layouts LEFT JOIN {_LINES} USING (split, sample_id)
GROUP BY ALL
"""

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT name, list_filter(
        [fields[place] FOR fields IN records[2:] IF len(fields) <= len(header)],
        lambda field: field NOT IN ('', 'NaN')
    ) AS taken
    FROM (
        SELECT header, records, unnest(header) AS name, generate_subscripts(header, 1) AS place
        FROM {_FILES}
    )
)
SELECT name AS header,
    CASE WHEN len(taken) = 0 THEN 'empty'
         WHEN list_bool_and([regexp_full_match(v, {_INTEGER_PATTERN}) FOR v IN taken]) THEN 'integer'
         WHEN list_bool_and([regexp_full_match(v, {_DECIMAL_PATTERN}) FOR v IN taken]) THEN 'decimal'
         ELSE 'text' END AS inferred_type,
    count(*) AS files, sum(len(taken))::bigint AS value_count
FROM cells GROUP BY 1, 2
"""

MERGED_FEATURES = f"""
WITH stored AS {FEATURES}, delivered AS {features_sql(f"({STACKED_READINGS})")}
SELECT *, 'kept' AS action FROM stored ANTI JOIN delivered USING (split, sample_id)
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN stored USING (split, sample_id)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (split, sample_id)
"""

EXPORTED_READINGS = f"""
SELECT split, sample_id, row_pos, {expand_template("@", (*MEASURES, *SWITCHES))},
    nullif(device_type, '') AS device_type
FROM {READINGS}
"""
