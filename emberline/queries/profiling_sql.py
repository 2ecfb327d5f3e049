"""DuckDB SQL equivalents of the profiling queries and the profiling job's report."""

from emberline.queries.common_sql import (
    CLASSES,
    FEATURE_LIST,
    each,
    finite_or_null,
    unpivot_features,
)


def _histograms(table: str) -> str:
    return f"""
    WITH cells AS MATERIALIZED (FROM {unpivot_features(table)} WHERE value IS NOT NULL),
    ranges AS (
        SELECT feature, min(value) - (min(value) = max(value))::INT / 2 AS low,
               max(value) + (min(value) = max(value))::INT / 2 AS high
        FROM cells GROUP BY feature
    ), bins AS (
        SELECT feature, range::INT AS bin_no, low + range * ((high - low) / 80) AS lower_edge,
               CASE WHEN range = 79 THEN high ELSE low + (range + 1) * ((high - low) / 80) END AS upper_edge
        FROM ranges, range(80)
    )
    SELECT bins.*, count(value) AS value_count
    FROM bins LEFT JOIN cells
      ON cells.feature = bins.feature AND value >= lower_edge AND (value < upper_edge OR bin_no = 79)
    GROUP BY ALL"""


def _summary(table: str) -> str:
    return f"""
    SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max_value
    FROM {unpivot_features(table)} GROUP BY feature"""


def _correlations(table: str) -> str:
    unpivoted = unpivot_features(
        f"(SELECT *, row_number() OVER () AS row_key FROM {table})", "row_key,"
    )
    return f"""
    WITH cells AS MATERIALIZED (FROM {unpivoted} JOIN {FEATURE_LIST} USING (feature))
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.feature_no >= b.feature_no AS in_triangle,
           count(a.value + b.value) AS pair_count, {finite_or_null("corr(a.value, b.value)")} AS r
    FROM cells a JOIN cells b USING (row_key) GROUP BY a.feature, b.feature, in_triangle"""


OBSERVED_WIND = f"""
SELECT objectid, feature, window_days, value
FROM {unpivot_features("fire_weather", "objectid,")} JOIN {FEATURE_LIST} USING (feature)
WHERE feature LIKE 'wspd%' AND value IS NOT NULL"""

RAW_HISTOGRAMS = _histograms("fire_weather")
RAW_SUMMARY = _summary("fire_weather")
RAW_CORRELATIONS = f"SELECT * EXCLUDE (in_triangle) FROM ({_correlations('fire_weather')}) WHERE in_triangle"

# DuckDB's summation order is nondeterministic, so r must be rounded for identical columns to tie.
HIGHLY_CORRELATED_PAIRS = f"""
WITH strong AS (FROM ({_correlations("fire_splits")}) WHERE in_triangle AND feature_a <> feature_b AND abs(r) > 0.85)
SELECT (row_number() OVER (ORDER BY r::DECIMAL(13, 12) DESC, feature_a, feature_b))::INT AS sort_no, *
FROM (SELECT feature_a, feature_b, r FROM strong UNION ALL SELECT feature_b, feature_a, r FROM strong)"""

CLASS_PROFILE = f"""
SELECT feature, feature[:4] AS family, window_days,
       {each("avg(value) FILTER (fire_severity_index = {place} - 1) AS class_{name}", "abcdefg")}
FROM {unpivot_features("fire_splits", "fire_severity_index,")} JOIN {FEATURE_LIST} USING (feature)
GROUP BY feature, window_days"""

CLASS_MEANS = f"""
SELECT feature, unnest([{each("'{name}'", "ABCDEFG")}]) AS class_name,
       unnest([{each("class_{name}", "abcdefg")}]) AS mean
FROM ({CLASS_PROFILE})"""

SPLIT_CLASS_BALANCE = f"""
WITH cells AS (
    SELECT coalesce(splits.split, 'all') AS split, coalesce(class_name, 'all') AS class_name,
           count(objectid) AS row_count
    FROM (VALUES ('train'), ('val'), ('test')) AS splits (split) CROSS JOIN {CLASSES}
    LEFT JOIN fire_splits ON fire_splits.split = splits.split AND fire_severity_index = class_index
    GROUP BY CUBE (splits.split, class_name)
)
SELECT cells.*, cells.row_count / nullif(of_split.row_count, 0) AS share_of_split,
       cells.row_count / nullif(of_class.row_count, 0) AS share_of_class
FROM cells
JOIN cells of_split ON of_split.split = cells.split AND of_split.class_name = 'all'
JOIN cells of_class ON of_class.class_name = cells.class_name AND of_class.split = 'all'"""

SPLITS_PROFILE = f"""
WITH balance AS ({SPLIT_CLASS_BALANCE})
SELECT 'rows' AS section, split AS item, 'count' AS detail, row_count::DOUBLE AS value
FROM balance WHERE class_name = 'all'
UNION ALL SELECT 'class', class_name, 'count', row_count FROM balance WHERE split = 'all' AND class_name <> 'all'
UNION ALL SELECT 'class', class_name, 'share', share_of_split FROM balance WHERE split = 'all' AND class_name <> 'all'
UNION ALL SELECT 'summary', feature, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
                 unnest([value_count, mean, std, min_value, p25, p50, p75, max_value]) FROM ({_summary("fire_splits")})
UNION ALL SELECT 'correlation', feature_a, feature_b, r FROM ({_correlations("fire_splits")})
UNION ALL SELECT 'class_mean', * FROM ({CLASS_MEANS})
UNION ALL SELECT 'histogram', feature, bin_no::VARCHAR, value_count FROM ({_histograms("fire_splits")})"""
