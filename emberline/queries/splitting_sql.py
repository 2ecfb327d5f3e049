"""DuckDB SQL for the train split statistics. Randomized queries have no SQL equivalent."""

from emberline.queries.common_sql import FEATURE_LIST, each, letter, unpivot_features

TRAIN_SCALER = f"""
SELECT feature, feature_no, count(*) AS row_count, avg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM {unpivot_features("(FROM fire_splits WHERE split = 'train')")} JOIN {FEATURE_LIST} USING (feature)
GROUP BY feature, feature_no"""

STANDARDIZED_SPLITS = f"""
SELECT objectid, split, fire_severity_index,
       [{each("(({name} - means[{place}]) / scales[{place}])::FLOAT")}] AS features
FROM fire_splits, (
    SELECT list(mean ORDER BY feature_no) AS means, list(scale ORDER BY feature_no) AS scales FROM ({TRAIN_SCALER})
)"""

CLASS_WEIGHTS = f"""
SELECT fire_severity_index, {letter("fire_severity_index")} AS class_name, count(*) AS row_count,
       sum(count(*)) OVER () / (7 * count(*)) AS weight
FROM fire_splits WHERE split = 'train' GROUP BY fire_severity_index"""
