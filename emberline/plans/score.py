"""Batch scoring jobs for a single record, a CSV file, multiple user uploads, and the raw archive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions import csv_fields, sql
from emberline.operators.imputation import MedianImputer, with_missing_count
from emberline.operators.layout import repartition_if_small
from emberline.operators.records import MAX_RECORD_BYTES
from emberline.operators.requests import classify_requests
from emberline.operators.scoring import Classifier, prediction_columns, score_table
from emberline.operators.text_lines import filter_data_lines, with_fields
from emberline.operators.uploads import (
    PREDICTION_NAMES,
    classify_lines,
    join_headers,
    read_headers,
    format_result_lines,
)
from emberline.schema import CLASS_NAMES
from emberline.sources.csv_files import read_csv, write_csv
from emberline.sources.models import load_model
from emberline.sources.text_files import write_line_files
from emberline.sources.user_files import FAULT_MESSAGES, read_csv_table, read_user_files
from emberline.support.small_tables import create_small_table
from emberline.support.threads import run_concurrently
from emberline.support.workspace import job_scope, materialized, write_and_read


def score_record(
    spark: SparkSession,
    record: Mapping[str, float | None],
    model: Classifier,
    descriptions: Sequence[str],
) -> Row:
    """Return the class, confidence, description and probabilities for one record. Missing features default to 0."""
    features = model.scaler.features
    if unknown_features := sorted(set(record) - set(features)):
        raise ValueError(f"not features of the model: {', '.join(unknown_features)}")
    schema = ", ".join(f"{sql.identifier(feature)} double" for feature in features)
    request = create_small_table(
        spark, [[record.get(feature) for feature in features]], schema
    )
    return (
        classify_requests(request, model)
        .select("confidence", *prediction_columns(descriptions))
        .first()
    )


def score_csv(
    spark: SparkSession,
    csv_path: str,
    model_dir: str,
    descriptions: Sequence[str],
    output_dir: str,
    multi_line: bool = True,
    code_page: str | None = None,
) -> None:
    """Score a CSV file, or a directory of files with the same header, appending the prediction columns.

    Output is written to `predictions`. If a feature's column name is duplicated, the first occurrence is used. Nothing
    is written if a file is malformed (BrokenFileError) or the header is missing features (MissingColumnsError). Large
    files are split across tasks. With `multi_line`, quoted fields may contain line breaks. If given, `code_page` is the
    fallback encoding for files that are not UTF-8; the output is always UTF-8.
    """
    model = load_model(spark, model_dir)
    features = model.scaler.features
    numeric_exprs = {
        feature: csv_fields.number(sql.identifier(feature)) for feature in features
    }
    with job_scope(spark, "csv-scoring"):
        columns, raw = read_csv_table(spark, csv_path, multi_line, code_page)
        renamed = raw.withColumnsRenamed(
            {f"_{columns.index(name)}": name for name in features if name in columns}
        )
        scored = score_table(renamed, model, descriptions, numeric_exprs)
        write_csv(scored.toDF(*columns, *PREDICTION_NAMES), f"{output_dir}/predictions")


@dataclass(frozen=True)
class ScoredUploads:
    """Saved scoring results: all data lines of the accepted uploads, and one report row per upload."""

    lines: DataFrame
    report: DataFrame


def score_uploads(
    lines: DataFrame,
    model_dir: str,
    descriptions: Sequence[str],
    output_dir: str,
    files: DataFrame | None = None,
) -> ScoredUploads:
    """Score uploads whose header contains all features, and reject the rest.

    Writes to `output_dir`: the `lines` table, the result CSV `files` for each accepted upload, and a `report` table
    with the acceptance flag, missing features, and total and scored row counts. If the source `files` DataFrame is
    provided, the report has the format described in `score_upload_folder`.
    """
    spark = lines.sparkSession
    model = load_model(spark, model_dir)
    with materialized(read_headers(lines, model.scaler.features), "headers") as headers:
        accepted = headers.filter("accepted")
        data_lines = join_headers(
            repartition_if_small(filter_data_lines(lines)),
            accepted.select("upload_id", "width", "places"),
        )
        predictions = prediction_columns(descriptions)
        results = classify_lines(data_lines, model).select(
            "upload_id", "line_no", "line", "width", *predictions
        )
        scored = write_and_read(results, f"{output_dir}/lines")
        counts = scored.groupBy("upload_id").agg(
            F.count("*").alias("rows"), F.count("predicted_class").alias("rows_scored")
        )
        statuses = headers.select("upload_id", "accepted", "missing_columns")
        if files is not None:
            statuses = _file_statuses(files, statuses)
        report = statuses.join(counts, "upload_id", "left").fillna(0)
        stored_report, _ = run_concurrently(
            spark,
            [
                lambda: write_and_read(report, f"{output_dir}/report"),
                lambda: write_line_files(
                    format_result_lines(scored, accepted),
                    "upload_id",
                    f"{output_dir}/files",
                ),
            ],
        )
    return ScoredUploads(
        scored.select("upload_id", "line_no", "line", *PREDICTION_NAMES), stored_report
    )


def _file_statuses(files: DataFrame, headers: DataFrame) -> DataFrame:
    fault_reasons = F.create_map(
        *(F.lit(text) for pair in FAULT_MESSAGES.items() for text in pair)
    )
    missing_columns_reason = F.concat(
        F.lit("the header lacks "), F.array_join("missing_columns", ", ")
    )
    return files.join(headers, "upload_id", "left").select(
        "upload_id",
        "path",
        F.coalesce(
            "fault", F.when(F.col("accepted"), "accepted").otherwise("missing_columns")
        ).alias("status"),
        F.coalesce(
            fault_reasons[F.col("fault")],
            F.when(~F.col("accepted"), missing_columns_reason),
        ).alias("reason"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        "missing_columns",
    )


def score_upload_folder(
    spark: SparkSession,
    upload_dir: str,
    model_dir: str,
    descriptions: Sequence[str],
    output_dir: str,
    multi_line: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    code_page: str | None = None,
) -> DataFrame:
    """Run `score_uploads` on a directory of user files and return the saved report, with one row per file.

    In order of precedence, `status` is a `FAULT_MESSAGES` key, "missing_columns" or "accepted"; `reason` explains any
    rejection. Rejected files produce no results and do not affect other files. A rerun overwrites all previous results.
    See `read_user_files` for how records are delimited and decoded; `line_no` is the record number.
    """
    with job_scope(spark, "upload-folder"):
        files, records = read_user_files(
            spark, upload_dir, "upload_id", multi_line, max_record_bytes, code_page
        )
        return score_uploads(records, model_dir, descriptions, output_dir, files).report


def read_result_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the result files of `score_uploads` as `upload_id`, 1-based `record_no` and parsed `fields`."""
    # Quoting can double a record's size, and the prediction columns increase it further.
    files, records = read_user_files(
        spark, f"{output_dir}/files", "file_id", max_record_bytes=4 * MAX_RECORD_BYTES
    )
    records = records.filter("line_no > 1")
    partition_pattern = r"upload_id(?:=|%3D)(-?\d+)/piece(?:=|%3D)(\d+)/[^/]*$"
    chunks = (
        records.groupBy("file_id")
        .count()
        .join(files, "file_id")
        .select(
            "file_id",
            F.regexp_extract("path", partition_pattern, 1)
            .cast("bigint")
            .alias("upload_id"),
            F.regexp_extract("path", partition_pattern, 2)
            .cast("bigint")
            .alias("piece"),
            "count",
        )
    )
    offset = F.sum("count").over(
        Window.partitionBy("upload_id").orderBy("piece", "file_id")
    ) - F.col("count")
    records_with_offset = with_fields(records).join(
        chunks.withColumn("records_before", offset), "file_id"
    )
    return records_with_offset.selectExpr(
        "upload_id", "records_before + line_no - 1 AS record_no", "fields"
    )


def count_result_classes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `data_rows`, `scored_rows` and `class_counts` (A to G) for each upload with result records."""
    predicted = F.element_at("fields", -len(PREDICTION_NAMES))
    return (
        read_result_records(spark, output_dir)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("data_rows"),
            F.count_if(predicted != "").alias("scored_rows"),
            F.array(*(F.count_if(predicted == name) for name in CLASS_NAMES)).alias(
                "class_counts"
            ),
        )
    )


def score_archive(
    weather: DataFrame, model: Classifier, descriptions: Sequence[str], output_dir: str
) -> DataFrame:
    """Classify raw weather data after imputing with its own medians, write it as CSV, and read it back.

    The files in `predictions` contain the unmodified input columns, `filled_count` and the predictions.
    """
    features = model.scaler.features
    medians = MedianImputer.fit(weather, features).medians
    imputed = {
        feature: sql.finite_or_default(
            sql.identifier(feature), sql.double(medians[feature])
        )
        for feature in features
    }
    scored = score_table(
        with_missing_count(repartition_if_small(weather), features, "filled_count"),
        model,
        descriptions,
        imputed,
    )
    predictions_dir = f"{output_dir}/predictions"
    write_csv(scored, predictions_dir)
    has_line_breaks = any("\n" in text or "\r" in text for text in descriptions)
    return read_csv(
        weather.sparkSession, predictions_dir, scored.schema, multiLine=has_line_breaks
    )
