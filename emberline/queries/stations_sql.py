"""Brute-force DuckDB SQL equivalents of the station queries."""

from emberline.queries.common_sql import (
    ALL_FEATURES,
    LATEST_REPORTS,
    each,
    letter,
    with_predictions,
    window_features,
)

_IS_LOCATED = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
_LAST_BUILD = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
_DISTANCE = """2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - f.lat) / 2) ** 2
    + cos(radians(f.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - f.lon) / 2) ** 2)))"""

NEAREST_STATIONS = f"""
SELECT objectid, (row_number() OVER (PARTITION BY objectid ORDER BY distance_km, station_id))::INT AS station_rank,
       station_id, distance_km
FROM (
    SELECT objectid, station_id, {_DISTANCE} AS distance_km
    FROM (FROM fires WHERE {_IS_LOCATED}) f, (FROM stations WHERE {_IS_LOCATED}) s
) QUALIFY station_rank <= 6"""

WEATHER_ON_THE_DAY = f"""
SELECT objectid, count(near.station_id)::INT AS station_count, avg(distance_km) AS mean_distance_km,
       avg(temp_mean) AS temp_mean_0, avg(prcp_sum) AS prcp_sum_0, avg(wspd_mean) AS wspd_mean_0,
       count(temp_mean)::INT AS temp_stations, count(prcp_sum)::INT AS prcp_stations,
       count(wspd_mean)::INT AS wspd_stations
FROM fires LEFT JOIN ({NEAREST_STATIONS}) near USING (objectid)
LEFT JOIN {LATEST_REPORTS} daily ON daily.station_id = near.station_id AND report_day = fire_day
GROUP BY objectid"""

STATION_COVERAGE = f"""
SELECT region, count(*) AS fire_count, count(km) AS fires_with_stations, avg(km) AS mean_distance_km,
       max(km) AS max_distance_km
FROM fires LEFT JOIN (SELECT objectid, avg(distance_km) AS km FROM ({NEAREST_STATIONS}) GROUP BY ALL) USING (objectid)
GROUP BY region"""

FIRE_FEATURES = f"""
WITH near AS MATERIALIZED ({NEAREST_STATIONS}),
past AS (
    SELECT objectid, report_day, {each("avg({name}) AS {name}", ("temp_mean", "prcp_sum", "wspd_mean"))}
    FROM fires JOIN near USING (objectid) JOIN {LATEST_REPORTS} USING (station_id)
    WHERE fire_day - report_day BETWEEN 0 AND 180 GROUP BY objectid, report_day
)
FROM (
    SELECT objectid, {window_features("fire_day", "report_day")}
    FROM fires LEFT JOIN past USING (objectid) GROUP BY objectid
) LEFT JOIN (SELECT objectid, avg(distance_km) AS mean_distance_km FROM near GROUP BY objectid) USING (objectid)"""

_STATION_FEATURES = f"""(
    SELECT station_id, today.report_day, {window_features("today.report_day", "past.report_day")},
           count(*)::INT AS days_reported, max(past.received_at) AS last_received_at
    FROM {LATEST_REPORTS} today JOIN {LATEST_REPORTS} past USING (station_id)
    WHERE today.report_day - past.report_day BETWEEN 0 AND 180 GROUP BY station_id, today.report_day
)"""

STATION_FEATURES = f"SELECT * EXCLUDE (last_received_at) FROM {_STATION_FEATURES}"

STORED_STATION_FEATURES = f"""
SELECT station_id, report_day, report_id, {ALL_FEATURES}, days_reported
FROM {_STATION_FEATURES} JOIN {LATEST_REPORTS} USING (station_id, report_day)"""

STATION_SEVERITY = f"""
SELECT station_id, report_day, {letter("predicted_index")} AS predicted_class, confidence,
       probabilities[6] + probabilities[7] AS severe_probability
FROM {with_predictions(_STATION_FEATURES)}"""

SEVERE_SPELLS = f"""
WITH days AS MATERIALIZED ({STATION_SEVERITY}),
severe AS (FROM days WHERE predicted_class IN ('F', 'G')),
starts AS (
    SELECT station_id, report_day AS first_day FROM severe
    EXCEPT SELECT station_id, report_day + 1 FROM severe
)
SELECT station_id, first_day, max(report_day) AS last_day, count(*)::INT AS day_count,
       max(predicted_class) AS worst_class, max(severe_probability) AS peak_probability,
       bool_or(report_day = latest_day) AS ongoing
FROM (
    SELECT severe.*, first_day FROM severe
    ASOF JOIN starts ON severe.station_id = starts.station_id AND report_day >= first_day
) JOIN (SELECT station_id, max(report_day) AS latest_day FROM days GROUP BY ALL) USING (station_id)
GROUP BY station_id, first_day"""

FIRES_BY_EARLIER_CLASS = f"""
WITH classed AS MATERIALIZED (
    FROM ({STATION_SEVERITY})
    WHERE predicted_class IS NOT NULL AND station_id IN (SELECT station_id FROM stations WHERE {_IS_LOCATED})
),
leads AS (SELECT unnest([0, 1, 3, 7]) AS lead_days),
looking_back AS (
    SELECT lead_days, station_id, fire_day - lead_days AS report_day
    FROM (FROM fires WHERE {_IS_LOCATED} AND fire_day IS NOT NULL)
    LEFT JOIN (FROM ({NEAREST_STATIONS}) WHERE station_rank = 1) USING (objectid) CROSS JOIN leads
),
followed AS (
    SELECT lead_days, coalesce(predicted_class, 'none') AS predicted_class, count(*) AS fire_total,
           count(DISTINCT (station_id, report_day)) AS hits
    FROM looking_back LEFT JOIN classed USING (station_id, report_day) GROUP BY ALL
),
cells AS (
    SELECT lead_days, predicted_class, if(predicted_class = 'none', NULL, coalesce(day_total, 0)) AS station_days,
           coalesce(fire_total, 0) AS fire_count, if(predicted_class = 'none', NULL, coalesce(hits, 0)) AS hit_days
    FROM leads CROSS JOIN (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G', 'none']) AS predicted_class)
    LEFT JOIN followed USING (lead_days, predicted_class)
    LEFT JOIN (SELECT predicted_class, count(*) AS day_total FROM classed GROUP BY ALL) USING (predicted_class)
)
SELECT *, hit_days / nullif(station_days, 0) AS hit_rate,
       hit_rate / nullif(sum(hit_days) OVER same_lead / nullif(sum(station_days) OVER same_lead, 0), 0) AS lift
FROM cells WINDOW same_lead AS (PARTITION BY lead_days)"""

REFRESHED_FEATURES = f"""
SELECT station_id, report_day, CASE WHEN was_known THEN 'updated' ELSE 'inserted' END AS change_type, {ALL_FEATURES}
FROM {_STATION_FEATURES} JOIN (
    SELECT station_id, report_day, min(received_at) < {_LAST_BUILD} AS was_known FROM station_reports GROUP BY ALL
) USING (station_id, report_day)
WHERE last_received_at >= {_LAST_BUILD}"""

_READINGS = f"(FROM {LATEST_REPORTS} UNPIVOT (reading FOR measure IN (temp_mean, prcp_sum, wspd_mean)))"

RECORD_DAYS = f"""
SELECT station_id, today.report_day, measure, today.reading,
       if(today.reading > max(past.reading), 'high', 'low') AS direction, window_days,
       if(direction = 'high', max(past.reading), min(past.reading)) AS previous_extreme,
       if(direction = 'high', arg_max(past.report_day, (past.reading, past.report_day)),
          arg_max(past.report_day, (-past.reading, past.report_day))) AS previous_day,
       count(*)::INT AS days_compared
FROM {_READINGS} today JOIN {_READINGS} past USING (station_id, measure)
JOIN unnest([10, 30, 60, 180]) AS windows(window_days) ON today.report_day - past.report_day BETWEEN 1 AND window_days
GROUP BY station_id, today.report_day, measure, today.reading, window_days
HAVING today.reading > max(past.reading) OR today.reading < min(past.reading)
QUALIFY window_days = max(window_days) OVER (PARTITION BY station_id, today.report_day, measure)"""

HOLDOUT_ERRORS = f"""
WITH located AS (FROM stations WHERE {_IS_LOCATED}),
near AS MATERIALIZED (
    SELECT f.station_id, s.station_id AS neighbour_id, {_DISTANCE} AS distance_km
    FROM located f JOIN located s ON f.station_id <> s.station_id
    QUALIFY row_number() OVER (PARTITION BY f.station_id ORDER BY distance_km, neighbour_id) <= 6
),
estimates AS (
    SELECT near.station_id, report_day, measure, avg(reading) AS estimate
    FROM near JOIN {_READINGS} others ON others.station_id = neighbour_id GROUP BY ALL
)
SELECT station_id, measure, any_value(km) AS mean_distance_km, count(reading) AS observed_days,
       count(estimate) AS compared_days, avg(estimate - reading) AS mean_error,
       avg(abs(estimate - reading)) AS mean_abs_error, sqrt(avg((estimate - reading) ** 2)) AS rms_error
FROM (SELECT station_id, unnest(['temp_mean', 'prcp_sum', 'wspd_mean']) AS measure FROM located)
LEFT JOIN (SELECT station_id, avg(distance_km) AS km FROM near GROUP BY ALL) USING (station_id)
LEFT JOIN {_READINGS} USING (station_id, measure) LEFT JOIN estimates USING (station_id, measure, report_day)
GROUP BY station_id, measure"""
