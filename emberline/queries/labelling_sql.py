"""DuckDB SQL equivalents of the labelling queries."""

from emberline.queries.common_sql import (
    ALL_FEATURES,
    CLASSES,
    WITH_LABELS,
    boundaries,
    score_to_class,
    impute_medians,
    finite_or_null,
    letter,
)

FILLED_WEATHER = f"SELECT objectid, {ALL_FEATURES}, filled_count FROM {impute_medians('fire_weather')}"

SCORE_COMPONENTS = f"""{WITH_LABELS}
SELECT objectid, {finite_or_null("temp_mean_0 - temp_mean_180")} AS temp_anomaly,
       {finite_or_null("prcp_sum_0 / (prcp_sum_180 + 1e-6)")} AS drought_ratio,
       {finite_or_null("wspd_mean_0 / (wspd_mean_180 + 1e-6)")} AS wind_hazard, severity_score
FROM scored"""

EXACT_BOUNDARIES = f"""{WITH_LABELS}
SELECT *, (SELECT count(*) FROM scored WHERE severity_score <= boundary) AS rows_up_to FROM boundaries"""

SEVERITY_LABELS = f"""{WITH_LABELS}
SELECT objectid, severity_score, fire_severity_index, {letter("fire_severity_index")} AS class_name FROM labelled"""

CLASS_DISTRIBUTION = f"""{WITH_LABELS}
SELECT class_index AS fire_severity_index, class_name, count(severity_score) AS row_count,
       count(severity_score) / nullif(sum(count(severity_score)) OVER (), 0) AS share,
       min(severity_score) AS min_score, max(severity_score) AS max_score
FROM {CLASSES} LEFT JOIN labelled ON labelled.fire_severity_index = class_index
GROUP BY class_index, class_name ORDER BY class_index"""

FILLED_INPUTS_BY_CLASS = f"""{WITH_LABELS}
SELECT fire_severity_index, filled_count AS filled_inputs, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY fire_severity_index) AS share_of_class
FROM labelled WHERE fire_severity_index IS NOT NULL GROUP BY fire_severity_index, filled_count"""

ORDER_LINE_CLASSES = f"""
WITH scored AS MATERIALIZED (
    SELECT {finite_or_null("(l_extendedprice * (1 - l_discount)) * (1 + l_tax)")} AS charge
    FROM {impute_medians("lineitem", ("l_extendedprice", "l_discount", "l_tax"), "lineitem")}
), boundaries AS MATERIALIZED {boundaries("scored", "charge", 5)}
SELECT range::INT AS class_index, count(charge) AS row_count, min(charge) AS min_score, max(charge) AS max_score,
       sum(count(charge)) OVER () / nullif(5 * count(charge), 0) AS weight
FROM range(5) LEFT JOIN (SELECT charge, {score_to_class("charge", 5)} AS label FROM scored) ON label = range GROUP BY range"""
