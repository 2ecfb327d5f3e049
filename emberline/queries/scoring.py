"""Scoring queries that apply the model saved in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import uploads
from emberline.operators.requests import classify_requests
from emberline.operators.scoring import probabilities_by_class
from emberline.operators.splitting import filter_split
from emberline.plans.score import score_archive, score_uploads
from emberline.schema import FEATURES, FIRE_ID, LABEL
from emberline.sources.models import (
    load_class_descriptions,
    load_model,
    model_summary,
    save_and_reload,
)
from emberline.sources.tables import read_table
from emberline.support.workspace import new_work_folder_path


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names. User-facing files use prob_A, but table columns are always lowercase."""
    return df.toDF(*(column.lower() for column in df.columns))


def predict_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probabilities, predicted class, confidence and true label of each test row."""
    scored = load_model(spark, data_dir).transform(
        filter_split(read_table(spark, data_dir, "fire_splits"), "test")
    )
    return scored.select(
        FIRE_ID, LABEL, "probabilities", "predicted_index", "confidence"
    )


def class_probabilities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class probabilities with one row per request and class, decoded for display."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", *FEATURES
    )
    scored = classify_requests(
        requests.dropDuplicates(["request_id"]), load_model(spark, data_dir)
    )
    return probabilities_by_class(
        scored, ["request_id"], load_class_descriptions(spark, data_dir)
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 scored rows of each accepted upload, with the upload's total row count."""
    return uploads.preview_predictions(
        read_table(spark, data_dir, "upload_lines"), load_model(spark, data_dir)
    )


def score_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the accepted uploads, write a result file for each, and return every line with its prediction."""
    lines = read_table(spark, data_dir, "upload_lines")
    descriptions = load_class_descriptions(spark, data_dir)
    results = score_uploads(
        lines,
        data_dir,
        descriptions,
        output_dir or new_work_folder_path(spark, "uploads"),
    )
    return with_lower_case_names(results.lines)


def score_raw_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all raw rows, including those with missing values, write the predictions to CSV and read them back."""
    predictions = score_archive(
        read_table(spark, data_dir, "fire_weather"),
        load_model(spark, data_dir),
        load_class_descriptions(spark, data_dir),
        output_dir or new_work_folder_path(spark, "predictions"),
    )
    return with_lower_case_names(predictions.drop(*FEATURES))


def model_save_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a copy of the model, verify that all parameters round-trip exactly, and list its layers."""
    reloaded = save_and_reload(
        spark,
        load_model(spark, data_dir),
        output_dir or new_work_folder_path(spark, "model"),
    )
    return model_summary(spark, reloaded)
