"""Queries that evaluate the model saved in the data directory on the prepared archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.classes import decode
from emberline.operators import evaluation
from emberline.operators.layout import repartition_if_small
from emberline.operators.profiling import TOTAL
from emberline.operators.requests import classify_requests, deduplicate_requests
from emberline.operators.splitting import filter_split
from emberline.operators.weighting import WEIGHT, StratumWeights
from emberline.schema import FEATURES, LABEL, SPLIT
from emberline.sources.models import load_model
from emberline.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str, split: str | None) -> DataFrame:
    df = read_table(spark, data_dir, "fire_splits").select(SPLIT, LABEL, *FEATURES)
    return repartition_if_small(filter_split(df, split) if split else df)


def _score_split(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return load_model(spark, data_dir).transform(_rows(spark, data_dir, split))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the test split, as counts and as shares of the true class."""
    return evaluation.confusion_matrix(_score_split(spark, data_dir, "test"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support on the test split, per class and averaged."""
    return evaluation.classification_report(_score_split(spark, data_dir, "test"))


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean cross-entropy on the train, val and test splits."""
    return evaluation.loss_and_accuracy(_score_split(spark, data_dir), [SPLIT])


def class_weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training objective (class-weighted loss) on the train split, and each class's contribution."""
    return evaluation.class_weighted_loss(_score_split(spark, data_dir, "train"))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model confidence with observed accuracy on the test split, in ten confidence bins."""
    return evaluation.calibration(_score_split(spark, data_dir, "test"))


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by ablation: validation loss and accuracy with each feature fixed at its mean."""
    return evaluation.ablation_feature_importance(
        _rows(spark, data_dir, "val"), load_model(spark, data_dir)
    )


def expected_request_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy on unlabelled requests, per predicted class and overall ("all").

    Test rows are reweighted to match the requests' distribution of predicted class and confidence bin. This assumes
    that accuracy within each stratum is the same in both datasets. The estimate applies only to the
    `covered_share` of the requests.
    """
    model = load_model(spark, data_dir)
    scored_test = model.transform(_rows(spark, data_dir, "test"))
    scored_requests = classify_requests(
        deduplicate_requests(read_table(spark, data_dir, "score_requests")), model
    )
    weights = StratumWeights.fit(
        scored_test,
        scored_requests,
        [F.col("predicted_index"), evaluation.confidence_bin()],
    )
    class_or_total = F.explode(F.array(decode("predicted_index"), F.lit(TOTAL)))
    weighted = weights.transform(scored_test).withColumn(
        "predicted_class", class_or_total
    )
    return evaluation.weighted_loss_and_accuracy(
        weighted, WEIGHT, ["predicted_class"]
    ).select(
        "predicted_class",
        F.col("row_count").alias("test_rows"),
        F.try_divide("weight_sum", F.lit(weights.sample_rows)).alias("request_share"),
        "effective_rows",
        "accuracy",
        "log_loss",
        F.lit(weights.covered_share).cast("double").alias("covered_share"),
    )
