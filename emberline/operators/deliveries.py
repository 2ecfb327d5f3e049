"""Parse and validate weather deliveries stored as raw CSV text, one row per line: `file_id`, `line_no` and `line`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import csv_fields
from emberline.operators.text_lines import (
    filter_data_lines,
    with_fields,
    with_numeric_columns,
)
from emberline.schema import FEATURES, FIRE_ID

_EXPECTED_FIELD_COUNT = len(FEATURES) + 1


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Split data lines into `fields` and parse the features and fire ID by position. Invalid values become null."""
    feature_exprs = {
        feature: f"get(fields, {index})" for index, feature in enumerate(FEATURES)
    }
    fire_id = F.expr(csv_fields.parse_bigint(f"get(fields, {len(FEATURES)})"))
    return with_numeric_columns(
        with_fields(filter_data_lines(lines_df)), feature_exprs
    ).withColumn(FIRE_ID, fire_id)


def validate_deliveries(lines_df: DataFrame) -> DataFrame:
    """Run `parse_deliveries`, adding `field_count` and a `reason` for lines that a permissive read would corrupt.

    `reason` is null for valid lines. An empty feature value is valid, but "NA" and "NaN" are not.
    """
    blank_count = f"size(filter(slice(fields, 1, {len(FEATURES)}), field -> {csv_fields.is_blank('field')}))"
    has_invalid_number = f"{' + '.join(f'int({feature} IS NULL)' for feature in FEATURES)} > {blank_count}"
    reason = (
        f"CASE WHEN size(fields) < {_EXPECTED_FIELD_COUNT} THEN 'short' WHEN size(fields) > {_EXPECTED_FIELD_COUNT} THEN 'long' "
        f"WHEN {FIRE_ID} IS NULL THEN 'bad_id' WHEN {has_invalid_number} THEN 'bad_number' END"
    )
    return (
        parse_deliveries(lines_df)
        .selectExpr("*", "size(fields) AS field_count", f"{reason} AS reason")
        .drop("fields")
    )
