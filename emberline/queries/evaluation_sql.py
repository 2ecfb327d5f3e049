"""DuckDB SQL equivalents of the evaluation queries."""

from emberline.queries.common_sql import (
    CLASSES,
    REQUESTS,
    each,
    letter,
    with_predictions,
)

_SCORED_TEST_ROWS = with_predictions("(FROM fire_splits WHERE split = 'test')")
_IS_CORRECT = "predicted_index = fire_severity_index"
_LOSS = "-ln(greatest(probabilities[fire_severity_index + 1], 1e-7))"

CONFUSION_MATRIX = f"""
SELECT truth.class_name AS true_class, guess.class_name AS predicted_class, count(objectid) AS row_count,
       count(objectid) / nullif(sum(count(objectid)) OVER (PARTITION BY truth.class_name), 0) AS row_share
FROM {CLASSES} truth CROSS JOIN {CLASSES} guess
LEFT JOIN {_SCORED_TEST_ROWS} ON fire_severity_index = truth.class_index AND predicted_index = guess.class_index
GROUP BY truth.class_name, guess.class_name"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT class_name, count(*) FILTER (fire_severity_index = class_index) AS support,
           count(*) FILTER (predicted_index = class_index) AS guesses,
           count(*) FILTER (predicted_index = class_index AND {_IS_CORRECT}) AS hits
    FROM {CLASSES}, {_SCORED_TEST_ROWS} GROUP BY class_name
), scores AS MATERIALIZED (
    SELECT *, coalesce(hits / nullif(guesses, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
)
SELECT class_name AS row_name, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
                 sum(f * support) / sum(support), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM scores"""

_METRICS = f"""count(*) AS row_count, count(*) FILTER ({_IS_CORRECT}) AS correct_count,
       avg(({_IS_CORRECT})::INT) AS accuracy, avg({_LOSS}) AS log_loss"""

LOSS_AND_ACCURACY = (
    f"SELECT split, {_METRICS} FROM {with_predictions('fire_splits')} GROUP BY split"
)

_ABLATED_ROWS = f"""(
    SELECT held, fire_severity_index, {each("CASE WHEN held = '{name}' THEN held_at ELSE {name} END AS {name}")}
    FROM fire_splits, (SELECT feature AS held, mean AS held_at FROM model_scaler UNION ALL SELECT 'none', NULL)
    WHERE split = 'val'
)"""

FEATURE_RELIANCE = f"SELECT held AS feature, {_METRICS} FROM {with_predictions(_ABLATED_ROWS)} GROUP BY held"

CLASS_WEIGHTED_LOSS = f"""
WITH losses AS (
    SELECT {letter("fire_severity_index")} AS class_name, {_LOSS} AS loss, count(*) OVER () AS n,
           n / (7 * count(*) OVER (PARTITION BY fire_severity_index)) AS row_weight
    FROM {with_predictions("(FROM fire_splits WHERE split = 'train')")}
)
SELECT coalesce(class_name, 'all') AS class_name, count(*) AS row_count,
       CASE WHEN grouping(class_name) = 0 THEN max(row_weight) END AS weight, avg(loss) AS mean_loss,
       sum(row_weight * loss) / max(n) AS weighted_loss
FROM losses GROUP BY ROLLUP (class_name)"""

CONFIDENCE_CALIBRATION = f"""
SELECT range::INT AS band_no, count(confidence) AS row_count, avg(confidence) AS mean_confidence,
       avg(({_IS_CORRECT})::INT) AS accuracy
FROM range(10) LEFT JOIN {_SCORED_TEST_ROWS} ON range = least(floor(10 * confidence), 9) GROUP BY range"""

_CONFIDENCE_BIN = "least(floor(10 * confidence), 9) AS band"

EXPECTED_REQUEST_ACCURACY = f"""
WITH asked AS MATERIALIZED (SELECT predicted_index, {_CONFIDENCE_BIN}, count(*) AS n FROM {with_predictions(REQUESTS)} GROUP BY ALL),
tested AS MATERIALIZED (
    SELECT {letter("predicted_index")} AS name, ({_IS_CORRECT})::INT AS hit, {_LOSS} AS loss,
           coalesce(n, 0) / count(*) OVER (PARTITION BY predicted_index, band) AS w
    FROM (SELECT *, {_CONFIDENCE_BIN} FROM {_SCORED_TEST_ROWS}) LEFT JOIN asked USING (predicted_index, band)
)
SELECT coalesce(name, 'all') AS predicted_class, count(*) AS test_rows,
       sum(w) / (SELECT sum(w) FROM tested) AS request_share, sum(w) ** 2 / nullif(sum(w * w), 0) AS effective_rows,
       sum(w * hit) / nullif(sum(w), 0) AS accuracy, sum(w * loss) / nullif(sum(w), 0) AS log_loss,
       (SELECT sum(w) FROM tested) / (SELECT sum(n) FROM asked) AS covered_share
FROM tested GROUP BY ROLLUP (name)"""
