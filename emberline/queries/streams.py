"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same `output_dir`, a query processes only the files that arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.queries.scoring import with_lower_case_names
from emberline.sources.models import load_class_descriptions, load_model, load_scaler
from emberline.sources.tables import read_table, stream_table
from emberline.streaming import requests, weather
from emberline.streaming.control import read_appended_table, read_keyed_table
from emberline.streaming.uploads import UploadResults, start_upload_scoring
from emberline.support.workspace import new_work_folder_path


def score_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one prediction per request: class, confidence, description and probabilities."""
    folder = output_dir or new_work_folder_path(spark, "answers")
    stream = stream_table(spark, data_dir, "score_requests")
    model = load_model(spark, data_dir)
    descriptions = load_class_descriptions(spark, data_dir)
    requests.start_request_scoring(
        stream, model, descriptions, folder
    ).awaitTermination()
    return with_lower_case_names(read_appended_table(spark, folder))


def stream_early_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one alert per site and day with a forecast classified as F or G."""
    folder = output_dir or new_work_folder_path(spark, "alerts")
    stream = stream_table(spark, data_dir, "score_requests")
    requests.start_early_warnings(
        stream, load_model(spark, data_dir), folder
    ).awaitTermination()
    return read_keyed_table(spark, folder)


def stream_daily_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the request count and mean confidence per day and predicted class, including late requests."""
    folder = output_dir or new_work_folder_path(spark, "daily-counts")
    stream = stream_table(spark, data_dir, "score_requests")
    requests.start_daily_class_counts(
        stream, load_model(spark, data_dir), folder
    ).awaitTermination()
    return read_keyed_table(spark, folder)


def stream_latest_site_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest prediction for each site."""
    folder = output_dir or new_work_folder_path(spark, "site-risk")
    stream = stream_table(spark, data_dir, "score_requests")
    requests.start_latest_site_risk(
        stream, load_model(spark, data_dir), folder
    ).awaitTermination()
    return read_keyed_table(spark, folder)


def stream_request_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the monthly feature drift of incoming requests relative to the saved scaler's statistics."""
    folder = output_dir or new_work_folder_path(spark, "drift")
    stream = stream_table(spark, data_dir, "score_requests")
    requests.start_drift_monitor(
        stream, load_scaler(spark, data_dir), folder
    ).awaitTermination()
    return read_keyed_table(spark, folder)


def stream_label_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivered line's score and class, using medians and thresholds fitted on `fire_weather`."""
    folder = output_dir or new_work_folder_path(spark, "delivery-labels")
    stream = stream_table(spark, data_dir, "weather_lines")
    weather.start_delivery_labels(
        stream, read_table(spark, data_dir, "fire_weather"), folder
    ).awaitTermination()
    return read_appended_table(spark, folder)


def stream_station_day_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming reports and return the latest one for each station and day."""
    folder = output_dir or new_work_folder_path(spark, "station-days")
    weather.start_station_days(
        stream_table(spark, data_dir, "station_reports"), folder
    ).awaitTermination()
    return read_keyed_table(spark, folder)


def stream_station_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return look-back features per station and day, updated as new, late and corrected reports arrive."""
    folder = output_dir or new_work_folder_path(spark, "station-feature-stream")
    weather.start_station_features(
        stream_table(spark, data_dir, "station_reports"), folder
    ).awaitTermination()
    return read_keyed_table(spark, folder)


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each upload's lines by outcome: predicted class, `unscored` or `refused`."""
    folder = output_dir or new_work_folder_path(spark, "upload-stream")
    stream = stream_table(spark, data_dir, "upload_lines")
    start_upload_scoring(stream, load_model(spark, data_dir), folder).awaitTermination()
    return UploadResults(spark, folder).tally()
