"""Streaming jobs for scoring requests: predictions, alerts and monitoring.

Requests may be redelivered at any time and are accepted however late they arrive. There is therefore
no watermark, and the deduplication state retains every request ID.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.calendar import month_number, utc_date
from emberline.functions.classes import decode
from emberline.operators.keys import latest_per_key
from emberline.operators.requests import classify_requests, request_drift
from emberline.operators.scaling import Scaler
from emberline.operators.scoring import Classifier, prediction_columns
from emberline.schema import FIRST_SEVERE_CLASS
from emberline.sources.keyed_table import UNPARTITIONED, KeyedTable, hash_buckets
from emberline.streaming.control import append_to_table, for_each_batch, get_table_path

LATE_AFTER_SECONDS = 3600
SITE_BUCKETS = 8


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`.

    Streaming deduplication has no map-side step, so duplicates within each Arrow batch are dropped
    before the shuffle. This keeps a heavily duplicated request from overloading a single task.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return requests.filter(
        is_first_in_batch.asNondeterministic()("request_id")
    ).dropDuplicates(["request_id"])


def _start_upsert_stream(
    results: DataFrame,
    keys: Sequence[str],
    partition_expr: str,
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    table = KeyedTable(results.sparkSession, get_table_path(output_dir), partition_expr)
    return for_each_batch(
        results,
        lambda updates, _: table.replace_keys(updates, keys),
        output_dir,
        interval,
    )


def start_request_scoring(
    requests: DataFrame,
    model: Classifier,
    descriptions: Sequence[str],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction per request, with its class, confidence, description and probabilities."""
    predicted_class, *details = prediction_columns(descriptions)
    scored = classify_requests(deduplicate_requests(requests), model)
    return append_to_table(
        scored.select("request_id", predicted_class, "confidence", *details),
        output_dir,
        interval,
    )


def start_early_warnings(
    requests: DataFrame, model: Classifier, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one alert per site and forecast day that has at least one severe prediction."""
    keys = ["site_id", "forecast_day"]
    scored = classify_requests(
        deduplicate_requests(requests.dropna(subset=keys)), model
    )
    alerts = (
        scored.filter(F.col("predicted_index") >= FIRST_SEVERE_CLASS)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("severe_count"),
            decode(F.max("predicted_index")).alias("worst_class"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .withColumn(
            "lead_days", F.datediff("forecast_day", utc_date("first_requested_at"))
        )
    )
    return _start_upsert_stream(
        alerts, keys, month_number("forecast_day"), output_dir, interval
    )


def start_daily_class_counts(
    requests: DataFrame, model: Classifier, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the request count, late count and mean confidence per UTC request date and predicted class."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
    counts = (
        classify_requests(deduplicate_requests(requests), model)
        .groupBy(
            utc_date("requested_at").alias("request_day"),
            decode("predicted_index").alias("predicted_class"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(delay_micros > LATE_AFTER_SECONDS * 10**6).alias("late_count"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    return _start_upsert_stream(
        counts, ["request_day", "predicted_class"], UNPARTITIONED, output_dir, interval
    )


def start_drift_monitor(
    requests: DataFrame, scaler: Scaler, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track the drift of incoming weather data from the scaler's fitted statistics, per month and feature."""
    drift = request_drift(deduplicate_requests(requests), scaler)
    return _start_upsert_stream(
        drift, ["request_month", "feature"], UNPARTITIONED, output_dir, interval
    )


def start_latest_site_risk(
    requests: DataFrame,
    model: Classifier,
    output_dir: str,
    interval: str | None = None,
    buckets: int = SITE_BUCKETS,
) -> StreamingQuery:
    """Upsert the prediction for each site's latest request. The output table is the only state.

    Each micro-batch classifies and writes only its latest request per site.
    """
    table = KeyedTable(
        requests.sparkSession,
        get_table_path(output_dir),
        hash_buckets("site_id", buckets),
    )
    keys = ["site_id"]
    order_cols = ["requested_at", "request_id"]

    def upsert(batch: DataFrame, _: int) -> None:
        latest_predictions = classify_requests(
            latest_per_key(batch, keys, order_cols), model
        ).select(
            "site_id",
            "request_id",
            "requested_at",
            "region",
            "forecast_day",
            decode("predicted_index").alias("predicted_class"),
            "confidence",
        )
        table.log_changes(latest_predictions, keys, order_cols)

    return for_each_batch(requests.dropna(subset=keys), upsert, output_dir, interval)
