"""DuckDB SQL equivalents of the ingestion queries and the typed read of raw weather files."""

from emberline.queries.common_sql import (
    ALL_FEATURES,
    PARSED_DELIVERIES,
    FEATURE_LIST,
    UPLOAD_HEADERS,
    data_lines,
    each,
    finite_or_null,
    is_blank,
    unpivot_features,
    number,
    parse_bigint,
)

_FINITE_FEATURES = each(finite_or_null("{name}") + " AS {name}")

DELIVERED_WEATHER = f"SELECT {ALL_FEATURES}, objectid FROM {PARSED_DELIVERIES}"

MALFORMED_LINES = f"""
SELECT * FROM (
    SELECT file_id, line_no, line, len(fields)::INT AS field_count,
           CASE WHEN len(fields) < 16 THEN 'short' WHEN len(fields) > 16 THEN 'long' WHEN objectid IS NULL THEN 'bad_id'
                WHEN len(list_filter(fields[1:15], lambda f: NOT {is_blank("f")} AND {number("f")} IS NULL)) > 0
                THEN 'bad_number' END AS reason
    FROM {PARSED_DELIVERIES}
) WHERE reason IS NOT NULL"""

MERGED_WEATHER = f"""
WITH delivered AS (
    SELECT DISTINCT ON (objectid) objectid, {ALL_FEATURES} FROM {PARSED_DELIVERIES}
    WHERE objectid IS NOT NULL ORDER BY objectid, file_id DESC, line_no DESC
)
SELECT *, CASE WHEN objectid IN (SELECT objectid FROM fire_weather) THEN 'updated' ELSE 'inserted' END AS origin
FROM delivered
UNION ALL
SELECT objectid, {_FINITE_FEATURES}, 'kept' FROM fire_weather WHERE objectid NOT IN (SELECT objectid FROM delivered)"""

ALL_SPLITS = (
    f"SELECT {ALL_FEATURES}, fire_severity_index, objectid, split FROM fire_splits"
)

UPLOAD_SCHEMAS = f"""
WITH columns AS (
    SELECT upload_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM {UPLOAD_HEADERS} WHERE NOT {is_blank("header")}
), cells AS (
    SELECT upload_id, column_no, column_name, line_no,
           CASE WHEN NOT {is_blank("fields[column_no]")} THEN fields[column_no] END AS value
    FROM columns LEFT JOIN {data_lines("upload_lines")} USING (upload_id)
)
SELECT upload_id, column_no, column_name,
       CASE WHEN count(value) = 0 THEN NULL WHEN count({parse_bigint("value")}) = count(value) THEN 'bigint'
            WHEN count({number("value")}) = count(value) THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS value_count, count(line_no) - count(value) AS empty_count
FROM cells GROUP BY upload_id, column_no, column_name"""

UPLOAD_VALIDATION = f"""
SELECT upload_id, accepted, missing_columns, count(line_no) AS data_rows
FROM {UPLOAD_HEADERS} LEFT JOIN {data_lines("upload_lines")} USING (upload_id) GROUP BY ALL"""

MISSING_VALUES = f"""
SELECT *, (null_count + nonfinite_count) / cell_count AS missing_share FROM (
    SELECT coalesce(feature, 'all') AS feature, count(*) AS cell_count, count(*) - count(value) AS null_count,
           count(*) FILTER (NOT isfinite(value)) AS nonfinite_count
    FROM (SELECT feature, value FROM fire_weather UNPIVOT INCLUDE NULLS (value FOR feature IN ({ALL_FEATURES})))
    GROUP BY ROLLUP (feature)
)"""

KEY_VIOLATIONS = f"""
SELECT * FROM (
    SELECT objectid, coalesce(n, 0) AS weather_rows, coalesce(different, 0) AS versions,
           CASE WHEN n IS NULL THEN 'no_weather' WHEN fires.objectid IS NULL THEN 'unknown_fire'
                WHEN different > 1 THEN 'conflict' WHEN n > 1 THEN 'repeat' END AS problem
    FROM fires FULL JOIN (
        SELECT objectid, count(*) AS n, count(DISTINCT [{each(finite_or_null("{name}"))}]) AS different
        FROM fire_weather GROUP BY objectid
    ) USING (objectid)
) WHERE problem IS NOT NULL"""

MISSING_VALUES_BY_REGION = f"""
WITH gaps AS (
    SELECT objectid, row_key, feature[:4] AS family, count(*) - count(value) AS gaps
    FROM {unpivot_features("(SELECT *, row_number() OVER () AS row_key FROM fire_weather)", "objectid, row_key,")}
    JOIN {FEATURE_LIST} USING (feature) GROUP BY ALL
)
SELECT region, family, count(*) AS row_count, count(*) FILTER (gaps > 0) AS rows_with_gap,
       count(*) FILTER (gaps = 5) AS rows_all_missing, sum(gaps) / (5 * count(*)) AS missing_share
FROM gaps LEFT JOIN fires USING (objectid) GROUP BY region, family"""
