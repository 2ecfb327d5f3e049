"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from emberline.queries.common_sql import (
    LATEST_REPORTS,
    PARSED_DELIVERIES,
    PROBABILITY_COLUMNS,
    REQUESTS,
    SCORE_INPUTS,
    SEVERITY_SCORE,
    PARSED_UPLOADS,
    JOIN_CLASS_DESCRIPTIONS,
    WITH_LABELS,
    score_to_class,
    impute_medians,
    letter,
    unpivot_features,
    with_predictions,
)

_SCORED_REQUESTS = with_predictions(REQUESTS)


def _utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


REQUEST_PREDICTIONS = f"""
SELECT request_id, class_name AS predicted_class, confidence, class_description, {PROBABILITY_COLUMNS}
FROM {_SCORED_REQUESTS} {JOIN_CLASS_DESCRIPTIONS}"""

EARLY_WARNINGS = f"""
SELECT site_id, forecast_day, count(*) AS severe_count, {letter("max(predicted_index)")} AS worst_class,
       min(requested_at) AS first_requested_at, (forecast_day - {_utc_date("min(requested_at)")})::INT AS lead_days
FROM {_SCORED_REQUESTS} WHERE predicted_index >= 5 AND site_id IS NOT NULL AND forecast_day IS NOT NULL
GROUP BY site_id, forecast_day"""

DAILY_CLASS_COUNTS = f"""
SELECT {_utc_date("requested_at")} AS request_day, {letter("predicted_index")} AS predicted_class,
       count(*) AS request_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late_count,
       avg(confidence) AS mean_confidence
FROM {_SCORED_REQUESTS} GROUP BY request_day, predicted_class"""

LATEST_SITE_RISK = f"""
SELECT DISTINCT ON (site_id) site_id, request_id, requested_at, region, forecast_day,
       {letter("predicted_index")} AS predicted_class, confidence
FROM {_SCORED_REQUESTS} WHERE site_id IS NOT NULL ORDER BY site_id, requested_at DESC, request_id DESC"""

REQUEST_DRIFT = f"""
SELECT request_month, feature, count(z) AS value_count, count(*) - count(z) AS missing_count, avg(z) AS mean_z,
       stddev_pop(z) AS std_z, count(*) FILTER (abs(z) > 3) AS outlier_count
FROM (
    SELECT date_trunc('month', {_utc_date("requested_at")})::DATE AS request_month, feature, (value - mean) / scale AS z
    FROM {unpivot_features("(SELECT DISTINCT ON (request_id) * FROM score_requests)", "requested_at,")}
    JOIN model_scaler USING (feature)
) GROUP BY request_month, feature"""

DELIVERY_LABELS = f"""{WITH_LABELS}
SELECT *, {score_to_class("severity_score")} AS fire_severity_index
FROM (SELECT file_id, line_no, objectid, {SEVERITY_SCORE} AS severity_score FROM {impute_medians(PARSED_DELIVERIES, SCORE_INPUTS)})"""

STATION_DAYS = f"SELECT * EXCLUDE (received_at) FROM {LATEST_REPORTS}"

UPLOAD_OUTCOMES = f"""
SELECT upload_id,
       CASE WHEN accepted THEN coalesce({letter("predicted_index")}, 'unscored') ELSE 'refused' END AS outcome,
       count(*) AS row_count
FROM {with_predictions(PARSED_UPLOADS)} GROUP BY upload_id, outcome"""
