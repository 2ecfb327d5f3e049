"""Classification metrics computed from the output of `Classifier.transform`.

Rows are pre-aggregated per class or class pair before any shuffle, so window functions only run on those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.classes import cross_entropy, decode
from emberline.operators.labelling import with_class_balance
from emberline.operators.layout import fill_missing_groups
from emberline.operators.profiling import TOTAL
from emberline.operators.scoring import Classifier
from emberline.schema import CLASS_NAMES, LABEL

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _is_correct(label_col: str) -> Column:
    return F.col(label_col) == F.col("predicted_index")


def class_transitions(
    df: DataFrame, source_col: str, target_col: str, n_classes: int
) -> DataFrame:
    """Compute `row_count` for every (source, target) class index pair and its `row_share` of the source class."""
    counts_df = df.groupBy(source_col, target_col).agg(F.count("*").alias("row_count"))
    all_pairs_df = fill_missing_groups(
        counts_df,
        {source_col: range(n_classes), target_col: range(n_classes)},
        zero=["row_count"],
    )
    return all_pairs_df.withColumn(
        "row_share",
        F.try_divide(
            "row_count", F.sum("row_count").over(Window.partitionBy(source_col))
        ),
    )


def confusion_matrix(
    scored_df: DataFrame, label_col: str = LABEL, names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Compute counts and row shares by `true_class` and `predicted_class`, including empty cells."""
    return class_transitions(
        scored_df, label_col, "predicted_index", len(names)
    ).select(
        decode(label_col, names).alias("true_class"),
        decode("predicted_index", names).alias("predicted_class"),
        "row_count",
        "row_share",
    )


def class_prediction_counts(
    scored_df: DataFrame, label_col: str = LABEL, n_classes: int = len(CLASS_NAMES)
) -> DataFrame:
    """Count actual rows (`support`), predictions and true positives (`correct_count`) per `class_index`."""
    # Unpivot each confusion matrix cell into one row for its true class and one for its predicted class.
    stack_expr = f"stack(2, {label_col}, count, 0L, IF({label_col} = predicted_index, count, 0L), predicted_index, 0L, count, 0L)"
    count_cols = ("support", "predicted_count", "correct_count")
    totals_df = (
        scored_df.groupBy(label_col, "predicted_index")
        .count()
        .selectExpr(f"{stack_expr} AS (class_index, {', '.join(count_cols)})")
        .groupBy("class_index")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )
    return fill_missing_groups(
        totals_df, {"class_index": range(n_classes)}, zero=count_cols
    )


def classification_report(
    scored_df: DataFrame, label_col: str = LABEL, names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, followed by accuracy and macro and weighted averages.

    Ratios with a zero denominator are 0. Accuracy is reported in the F1 column.
    """

    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def build_row(name: Column, scores: Sequence[Column], support: Column) -> Column:
        metrics = (
            score.cast("double").alias(metric_name)
            for score, metric_name in zip(scores, _METRIC_COLUMNS)
        )
        return F.struct(name.alias("row_name"), *metrics, support.alias("support"))

    correct = F.col("correct_count")
    support = F.col("support")
    scores = [
        safe_divide(correct, "predicted_count"),
        safe_divide(correct, support),
        safe_divide(2 * correct, support + F.col("predicted_count")),
    ]
    total_support = F.sum(support)
    summary_rows = F.array(
        build_row(
            F.lit("accuracy"),
            [F.lit(None), F.lit(None), safe_divide(F.sum(correct), total_support)],
            total_support,
        ),
        build_row(F.lit("macro"), [F.avg(score) for score in scores], total_support),
        build_row(
            F.lit("weighted"),
            [safe_divide(F.sum(score * support), total_support) for score in scores],
            total_support,
        ),
    )
    class_rows = F.sort_array(
        F.collect_list(build_row(decode("class_index", names), scores, support))
    )
    report_df = class_prediction_counts(scored_df, label_col, len(names)).agg(
        F.concat(class_rows, summary_rows).alias("lines")
    )
    return report_df.select(F.inline("lines"))


def loss_and_accuracy(
    scored_df: DataFrame, group_cols: Sequence[str] = (), label_col: str = LABEL
) -> DataFrame:
    """Compute the row count, correct prediction count, accuracy and mean unweighted cross-entropy per group."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(_is_correct(label_col)).alias("correct_count"),
        F.try_divide(F.count_if(_is_correct(label_col)), F.count("*")).alias(
            "accuracy"
        ),
        F.avg(cross_entropy("probabilities", label_col)).alias("log_loss"),
    )


def weighted_loss_and_accuracy(
    scored_df: DataFrame,
    weight_col: str,
    group_cols: Sequence[str] = (),
    label_col: str = LABEL,
) -> DataFrame:
    """Compute each group's row count, `weight_sum`, and accuracy and cross-entropy weighted by `weight_col`.

    `effective_rows` is the effective sample size (Kish, 1965). Null weights count as 0, and groups with zero total
    weight have null means. Unscored rows count as incorrect and are excluded from the loss.
    """
    weight = F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0))
    loss = cross_entropy("probabilities", label_col)
    weight_sum = F.sum(weight)
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        weight_sum.alias("weight_sum"),
        F.try_divide(weight_sum * weight_sum, F.sum(weight * weight)).alias(
            "effective_rows"
        ),
        F.try_divide(
            F.sum(F.when(_is_correct(label_col), weight).otherwise(0)), weight_sum
        ).alias("accuracy"),
        F.try_divide(
            F.sum(weight * loss), F.sum(F.when(loss.isNotNull(), weight))
        ).alias("log_loss"),
    )


def class_weighted_loss(
    scored_df: DataFrame,
    label_col: str = LABEL,
    names: Sequence[str] = CLASS_NAMES,
    row_weight: str | None = None,
) -> DataFrame:
    """Compute the class-weighted training loss (the "all" row) and each observed class's contribution to it.

    As in training, the `row_weight` column scales each row's loss in addition to its class weight.
    """
    loss = cross_entropy("probabilities", label_col)
    class_loss_df = scored_df.groupBy(label_col).agg(
        F.count("*").alias("row_count"),
        F.sum(loss).alias("loss"),
        F.sum(loss * F.col(row_weight) if row_weight else loss).alias("scaled_loss"),
    )
    is_total = F.grouping(label_col) == 1
    return (
        with_class_balance(class_loss_df, len(names))
        .rollup(label_col)
        .agg(
            F.when(is_total, TOTAL)
            .otherwise(decode(label_col, names))
            .alias("class_name"),
            F.sum("row_count").alias("row_count"),
            F.when(~is_total, F.max("weight")).alias("weight"),
            F.expr("sum(loss) / sum(row_count) AS mean_loss"),
            F.expr("sum(weight * share * scaled_loss / row_count) AS weighted_loss"),
        )
        .drop(label_col)
    )


def confidence_bin(n_bins: int = 10) -> Column:
    """Return the zero-based index of a row's equal-width confidence bin, or null for an unscored row."""
    bin_index = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return F.when(F.col("confidence").isNotNull(), bin_index)


def calibration(
    scored_df: DataFrame, label_col: str = LABEL, n_bins: int = 10
) -> DataFrame:
    """Compute mean confidence and observed accuracy per confidence bin, including empty bins."""
    bins_df = scored_df.groupBy(confidence_bin(n_bins).alias("band_no")).agg(
        F.count("*").alias("row_count"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(_is_correct(label_col).cast("int")).alias("accuracy"),
    )
    return fill_missing_groups(bins_df, {"band_no": range(n_bins)}, zero=["row_count"])


def ablation_feature_importance(
    labelled_df: DataFrame, model: Classifier, label_col: str = LABEL
) -> DataFrame:
    """Compute loss and accuracy with each `feature` in turn replaced by the scaler's mean, plus a "none" baseline.

    Unlike the other operators, this one takes unscored rows.
    """
    features = model.scaler.features
    means = model.scaler.means
    variants_df = labelled_df.select(
        label_col, *features, F.explode(F.lit(["none", *features])).alias("feature")
    )
    ablated_features = {
        feature: F.expr(
            f"IF(feature = {sql.text(feature)}, {sql.double(mean)}, {sql.identifier(feature)})"
        )
        for feature, mean in zip(features, means)
    }
    return loss_and_accuracy(
        model.transform(variants_df.withColumns(ablated_features)),
        ["feature"],
        label_col,
    )
