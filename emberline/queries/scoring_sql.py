"""DuckDB SQL equivalents of the scoring queries."""

from emberline.queries.common_sql import (
    PROBABILITY_COLUMNS,
    REQUESTS,
    PARSED_UPLOADS,
    JOIN_CLASS_DESCRIPTIONS,
    impute_medians,
    letter,
    with_predictions,
)

TEST_PREDICTIONS = f"""
SELECT objectid, fire_severity_index, probabilities, predicted_index, confidence
FROM {with_predictions("(FROM fire_splits WHERE split = 'test')")}"""

REQUEST_PROBABILITIES = f"""
SELECT request_id, class_index, class_name, class_description, probabilities[class_index + 1] AS probability,
       class_index = predicted_index AS is_predicted
FROM {with_predictions(REQUESTS)}, severity_classes"""

UPLOAD_PREVIEW = f"""
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY line_no))::INT AS row_no, line_no,
       count(*) OVER (PARTITION BY upload_id) AS total_rows, {letter("predicted_index")} AS predicted_class, confidence
FROM {with_predictions(PARSED_UPLOADS)} WHERE accepted QUALIFY row_no <= 50"""

SCORED_UPLOADS = f"""
SELECT upload_id, line_no, line, class_name AS predicted_class, class_description, {PROBABILITY_COLUMNS}
FROM {with_predictions(PARSED_UPLOADS)} {JOIN_CLASS_DESCRIPTIONS} WHERE accepted"""

SCORED_ARCHIVE = f"""
SELECT objectid, filled_count, class_name AS predicted_class, class_description, {PROBABILITY_COLUMNS}
FROM {with_predictions(impute_medians("fire_weather"))} {JOIN_CLASS_DESCRIPTIONS}"""

MODEL_SUMMARY = """
SELECT layer_name, layer_no, inputs, units, len(trainable) AS trainable_count, len(frozen) AS frozen_count,
       list_sum(list_transform(list_concat(trainable, frozen), lambda x: abs(x::DOUBLE))) AS abs_sum
FROM (
    SELECT *, list_concat(kernel, bias, gamma, beta) AS trainable, list_concat(moving_mean, moving_var, []) AS frozen
    FROM model_layers
)
UNION ALL SELECT 'scaler', 0, 15, 15, 0, 2 * count(*), sum(abs(mean) + abs(scale)) FROM model_scaler"""
