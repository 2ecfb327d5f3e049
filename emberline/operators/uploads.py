"""User-uploaded CSV files, stored as one row per line: `upload_id`, `line_no` and `line`.

Each upload has its own header, so columns are resolved by joining lines to headers. This lets a
single Spark job process any number of files with different schemas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import csv_fields, sql
from emberline.functions.classes import decode
from emberline.operators.keys import salted_join
from emberline.operators.layout import repartition_if_small
from emberline.operators.scoring import Classifier
from emberline.operators.text_lines import (
    filter_data_lines,
    chunk_number,
    with_fields,
    with_numeric_columns,
)
from emberline.schema import CLASS_NAMES, FEATURES

PREVIEW_ROWS = 50
# Headers are joined without their raw text, so each row is about 150 bytes.
MAX_BROADCAST_HEADERS = 200_000
PREDICTION_NAMES = (
    "predicted_class",
    "class_description",
    *(f"prob_{name}" for name in CLASS_NAMES),
)

# Ordered from narrowest to widest; a column is inferred as the widest type among its values.
_TYPES = ("bigint", "double", "string")


def read_headers(lines: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each upload's `header`, `width`, feature indices (`places`), `missing_columns` and `accepted` flag.

    Column names must match exactly. If a name is duplicated, the first occurrence is used.
    """
    required_columns = sql.array(map(sql.text, features))
    return (
        with_fields(lines.filter("line_no = 1"))
        .selectExpr(
            "upload_id",
            "line AS header",
            "size(fields) AS width",
            f"transform({required_columns}, name -> int(array_position(fields, name)) - 1) AS places",
            f"array_except({required_columns}, fields) AS missing_columns",
        )
        .withColumn("accepted", F.size("missing_columns") == 0)
    )


def count_data_rows(lines: DataFrame) -> DataFrame:
    """Return the `data_rows` count per upload, omitting uploads with no data rows."""
    return (
        filter_data_lines(lines)
        .groupBy("upload_id")
        .agg(F.count("*").alias("data_rows"))
    )


def validate_uploads(lines: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Report whether each upload can be scored, along with its missing features and data row count."""
    return (
        read_headers(lines, features)
        .join(count_data_rows(lines), "upload_id", "left")
        .select(
            "upload_id",
            "accepted",
            "missing_columns",
            F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
        )
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each upload's schema: the name, narrowest type, and non-empty and empty counts of every column."""
    type_index = (
        F.when(F.expr(csv_fields.is_blank("field")), None)
        .when(
            F.expr(csv_fields.parse_bigint("field")).isNotNull(), _TYPES.index("bigint")
        )
        .when(
            F.abs(F.expr(csv_fields.number("field"))) < math.inf, _TYPES.index("double")
        )
        .otherwise(_TYPES.index("string"))
    )
    column_stats = (
        repartition_if_small(filter_data_lines(lines))
        .selectExpr(
            "upload_id",
            f"posexplode({csv_fields.split_line('line')}) AS (place, field)",
        )
        .select("upload_id", "place", type_index.alias("kind"))
        .groupBy("upload_id", "place")
        .agg(
            F.count("*").alias("lines"),
            F.count("kind").alias("values"),
            F.max("kind").alias("kind"),
        )
    )
    header_columns = lines.filter(
        f"line_no = 1 AND NOT {csv_fields.is_blank('line')}"
    ).selectExpr(
        "upload_id",
        f"posexplode({csv_fields.split_line('line')}) AS (place, column_name)",
    )
    # Every data line has a first field, so the maximum line count across columns is the upload's row count.
    data_rows = F.max("lines").over(Window.partitionBy("upload_id"))
    return (
        header_columns.join(column_stats, ["upload_id", "place"], "left")
        .fillna(0, ["lines", "values"])
        .select(
            "upload_id",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            decode("kind", _TYPES).alias("inferred_type"),
            F.col("values").alias("value_count"),
            (data_rows - F.col("values")).alias("empty_count"),
        )
    )


def join_headers(
    lines: DataFrame, headers: DataFrame, broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> DataFrame:
    """Join each line to its upload's header row, dropping unmatched lines.

    Up to `broadcast_headers` headers are broadcast to avoid shuffling the lines. Above that threshold,
    a salted join mitigates skew by spreading a very large upload across many tasks.
    """
    if headers.count() <= broadcast_headers:
        return lines.join(F.broadcast(headers), "upload_id")
    return salted_join(lines, headers, ["upload_id"], chunk_number())


def classify_lines(lines: DataFrame, model: Classifier) -> DataFrame:
    """Classify data lines joined to their header's `places`; predictions are null if a feature is missing or invalid."""
    feature_exprs = {
        feature: f"get(fields, places[{index}])"
        for index, feature in enumerate(model.scaler.features)
    }
    return model.transform(
        with_numeric_columns(with_fields(lines), feature_exprs)
    ).drop("fields", *feature_exprs)


def format_result_lines(scored: DataFrame, headers: DataFrame) -> DataFrame:
    """Format the output CSV lines: each upload's input columns followed by the predictions.

    `scored` must contain the header's `width` and the prediction columns. Lines are padded or
    truncated to that width so that the predictions align with their column names.
    """
    resized_line = csv_fields.join_fields(
        "slice(fields || array_repeat('', width), 1, width)"
    )
    input_columns = (
        f"IF(size(fields) = width AND NOT contains(line, '\"'), line, {resized_line})"
    )
    predictions = (csv_fields.quote(f"string({name})") for name in PREDICTION_NAMES)
    data_lines = with_fields(scored).selectExpr(
        "upload_id",
        "line_no",
        f"concat_ws(',', {input_columns}, {', '.join(predictions)}) AS line",
    )
    header_fields = f"{csv_fields.split_line('header')} || {sql.array(map(sql.text, PREDICTION_NAMES))}"
    header_lines = headers.selectExpr(
        "upload_id", "1L AS line_no", f"{csv_fields.join_fields(header_fields)} AS line"
    )
    return data_lines.unionByName(header_lines)


def preview_predictions(
    lines: DataFrame, model: Classifier, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Classify the first `limit` data rows of each accepted upload and attach the upload's `total_rows`.

    Each task applies the per-upload limit before the shuffle, and only the previewed rows are classified.
    """
    window = Window.partitionBy("upload_id").orderBy("line_no")
    first_rows = (
        filter_data_lines(lines)
        .withColumn("row_no", F.row_number().over(window))
        .filter(F.col("row_no") <= limit)
    )
    accepted = (
        read_headers(lines, model.scaler.features)
        .filter("accepted")
        .select("upload_id", "places")
    )
    preview_rows = first_rows.join(accepted, "upload_id").join(
        count_data_rows(lines), "upload_id"
    )
    return classify_lines(preview_rows, model).select(
        "upload_id",
        "row_no",
        "line_no",
        F.col("data_rows").alias("total_rows"),
        decode("predicted_index").alias("predicted_class"),
        "confidence",
    )
