"""DuckDB SQL equivalents of the risk queries."""

from emberline.queries.common_sql import (
    CLASSES,
    REQUESTS,
    WITH_LABELS,
    each,
    letter,
    with_predictions,
)
from emberline.schema import family_features

HIGHEST_RISK_FIRES = f"""{WITH_LABELS}
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY severity_score DESC, objectid))::INT AS risk_rank,
       objectid, fire_day, severity_score
FROM (SELECT objectid, max(severity_score) AS severity_score FROM scored GROUP BY objectid) JOIN fires USING (objectid)
WHERE region IS NOT NULL AND severity_score IS NOT NULL QUALIFY risk_rank <= 10"""

MONTHLY_TREND = f"""{WITH_LABELS},
months AS (
    SELECT region, date_trunc('month', fire_day)::DATE AS fire_month, count(*) AS row_count,
           avg(fire_severity_index) AS mean_class, avg((fire_severity_index >= 5)::INT) AS severe_share
    FROM labelled JOIN fires USING (objectid)
    WHERE fire_day IS NOT NULL AND fire_severity_index IS NOT NULL GROUP BY ALL
)
SELECT months.*, earlier.mean_class AS previous_mean_class
FROM months LEFT JOIN months earlier
  ON earlier.region IS NOT DISTINCT FROM months.region AND earlier.fire_month + INTERVAL 1 MONTH = months.fire_month"""

_LATEST_REQUESTS = f"""(
    SELECT DISTINCT ON (site_id, forecast_day) * FROM {REQUESTS} WHERE site_id IS NOT NULL AND forecast_day IS NOT NULL
    ORDER BY site_id, forecast_day, requested_at DESC, request_id DESC
)"""

ALLOCATION_SHARES = f"""
SELECT forecast_day, region, count(*) AS site_count, sum(predicted_index + 1)::BIGINT AS points,
       {letter("max(predicted_index)")} AS worst_class, points / sum(points) OVER (PARTITION BY forecast_day) AS share
FROM {with_predictions(_LATEST_REQUESTS)} GROUP BY forecast_day, region"""

_CLIMATE_SHIFTED_FEATURES = f"""(
    SELECT * EXCLUDE (probabilities, predicted_index, confidence) REPLACE (
               temp_mean_0 + 2 AS temp_mean_0, wspd_mean_0 * 11e-1 AS wspd_mean_0,
               {each("{name} * 8e-1 AS {name}", family_features("prcp"))}
           ), predicted_index AS base_index
    FROM {with_predictions("fire_splits")}
)"""

CLIMATE_TRANSITIONS = f"""
SELECT base.class_name AS base_class, shifted.class_name AS shifted_class, count(objectid) AS row_count,
       count(objectid) / nullif(sum(count(objectid)) OVER (PARTITION BY base.class_name), 0) AS share_of_base
FROM {CLASSES} base CROSS JOIN {CLASSES} shifted
LEFT JOIN {with_predictions(_CLIMATE_SHIFTED_FEATURES)} ON base_index = base.class_index AND predicted_index = shifted.class_index
GROUP BY base.class_name, shifted.class_name"""

_FIRES_IN_WINDOW = (
    "count(*) FILTER (today.fire_day - past.fire_day <= {name}) AS fires_{name}"
)

FIRE_ACTIVITY = f"""
SELECT today.region, today.fire_day, {each(_FIRES_IN_WINDOW, ("0", "10", "30", "60", "180"))}
FROM (SELECT DISTINCT region, fire_day FROM fires) today
JOIN fires past ON today.region IS NOT DISTINCT FROM past.region AND past.fire_day <= today.fire_day
GROUP BY ALL"""
