"""Operators for single-record scoring requests. Classification and drift metrics also support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.calendar import utc_date
from emberline.functions.classes import decode
from emberline.operators.imputation import fill_missing
from emberline.operators.keys import latest_per_key
from emberline.operators.layout import unpivot_columns
from emberline.operators.scaling import Scaler
from emberline.operators.scoring import Classifier

# The input form's default value for fields the user has not filled in.
FORM_DEFAULT = 0.0
OUTLIER_DEVIATIONS = 3


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the most recently received record for each `request_id`."""
    return latest_per_key(requests, ["request_id"], ["received_at"])


def classify_requests(requests: DataFrame, model: Classifier) -> DataFrame:
    """Classify requests after filling missing features with the form's default value."""
    return model.transform(
        fill_missing(requests, dict.fromkeys(model.scaler.features, FORM_DEFAULT))
    )


def request_drift(requests: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute z-score mean and standard deviation, plus outlier and missing counts, per UTC month and feature."""
    means, scales = (
        sql.array(map(sql.double, values)) for values in (scaler.means, scaler.scales)
    )
    with_month = requests.withColumn(
        "request_month", F.trunc(utc_date("requested_at"), "month")
    )
    return (
        unpivot_columns(with_month, scaler.features, ["request_month"])
        .withColumn("z", F.expr(f"(value - {means}[column_no]) / {scales}[column_no]"))
        .groupBy("request_month", "column_no")
        .agg(
            F.count("z").alias("value_count"),
            F.count_if(F.col("z").isNull()).alias("missing_count"),
            F.avg("z").alias("mean_z"),
            F.stddev_pop("z").alias("std_z"),
            F.count_if(F.abs("z") > OUTLIER_DEVIATIONS).alias("outlier_count"),
        )
        .select(
            "request_month",
            decode("column_no", scaler.features).alias("feature"),
            "value_count",
            "missing_count",
            "mean_z",
            "std_z",
            "outlier_count",
        )
    )
