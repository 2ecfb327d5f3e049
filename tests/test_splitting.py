"""Tests that random splits and shuffles are correctly sized, unbiased and independent of partitioning and row order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators.keys import latest_per_key, number_duplicates, salted_join
from emberline.operators.labelling import SEVERITY_CONFIG_ALL_FEATURES, Labeller
from emberline.operators.splitting import (
    assign_shuffled_batches,
    split_for_fraction,
    split_by_key,
    split_stratified,
    union_splits,
)
from emberline.plans.prepare import prepare_without_leakage
from emberline.queries import splitting
from emberline.schema import FEATURES, FIRE_ID, LABEL, SPLIT, SPLIT_PERCENT
from emberline.sources.models import load_labeller
from emberline.sources.tables import read_table
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with three imbalanced classes, where a third of the rows are duplicates of one row."""
    return spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7, id) AS id",
        "IF(id % 3 = 0, 0, int(id % 100 = 1) + 1) AS label",
    )


def test_key_split_matches_proportions_without_key_order_bias(spark, medium_dir):
    splits_pdf = (
        splitting.random_split(spark, medium_dir).toPandas().sort_values(FIRE_ID)
    )
    assert splits_pdf[FIRE_ID].is_unique
    assert (
        splits_pdf.row_count.sum()
        == read_table(spark, medium_dir, "fire_weather").count()
    )
    for subset in (
        splits_pdf,
        splits_pdf[: len(splits_pdf) // 2],
        splits_pdf[len(splits_pdf) // 2 :],
    ):
        for split, percent in SPLIT_PERCENT.items():
            assert abs(
                (subset[SPLIT] == split).sum() - len(subset) * percent / 100
            ) <= 2 * np.sqrt(len(subset))


def test_key_split_depends_on_seed_but_not_partitioning(skewed):
    split_rows = rows(split_by_key(skewed, "id"))
    assert split_rows == rows(split_by_key(skewed.repartition(5), "id"))
    assert split_rows != rows(split_by_key(skewed, "id", seed=43))


def test_split_percentages_must_sum_to_100(spark):
    with pytest.raises(ValueError, match="100 percent"):
        split_for_fraction(F.lit(0.5), {"train": 70, "test": 20})


def test_stratified_splits_are_exact_in_every_class(skewed):
    splits_df = split_stratified(skewed, "label")
    assert rows(splits_df.drop(SPLIT)) == rows(skewed)
    assert rows(splits_df) == rows(
        split_stratified(skewed.repartition(5).orderBy(F.desc("id")), "label")
    )
    for _, class_pdf in splits_df.toPandas().groupby("label"):
        for split, percent in SPLIT_PERCENT.items():
            assert (
                abs((class_pdf[SPLIT] == split).sum() - len(class_pdf) * percent / 100)
                <= 1
            )


def test_stratified_splits_are_not_biased_by_ids_or_features(spark, medium_dir):
    stored_df = read_table(spark, medium_dir, "fire_splits").dropDuplicates([FIRE_ID])
    splits_pdf = (
        splitting.stratified_split(spark, medium_dir)
        .join(stored_df.drop(LABEL), FIRE_ID)
        .toPandas()
    )
    for column in (FIRE_ID, *FEATURES):
        lower_half = splits_pdf[splits_pdf[column] <= splits_pdf[column].median()]
        assert abs(
            (lower_half.new_split == "train").sum() - 0.7 * len(lower_half)
        ) <= 3 * np.sqrt(len(lower_half))


def test_batches_are_full_and_contiguous(skewed):
    batch_sizes = {0: 4096, 1: 1000, 2: 64}
    batched_df = assign_shuffled_batches(skewed, "label", batch_sizes)
    assert rows(batched_df) == rows(
        assign_shuffled_batches(skewed.repartition(3), "label", batch_sizes)
    )
    for label, class_pdf in batched_df.toPandas().groupby("label"):
        assert sorted(class_pdf.batch_no * batch_sizes[label] + class_pdf.slot) == list(
            range(len(class_pdf))
        )
        assert class_pdf.slot.max() < batch_sizes[label]
        assert (
            class_pdf.batch_rows == class_pdf.groupby("batch_no").slot.transform("size")
        ).all()


def test_train_batches_are_well_shuffled(spark, medium_dir):
    stored_df = read_table(spark, medium_dir, "fire_splits")
    batched_df = splitting.shuffled_train_batches(spark, medium_dir)
    assert rows(batched_df.select(SPLIT, FIRE_ID, LABEL)) == rows(
        stored_df.select(SPLIT, FIRE_ID, LABEL)
    )
    assert dict(rows(batched_df.groupBy(SPLIT).max("batch_rows")))["train"] == 2048
    weather_df = stored_df.dropDuplicates([FIRE_ID]).select(FIRE_ID, *FEATURES)
    train_pdf = batched_df.where("split = 'train'").join(weather_df, FIRE_ID).toPandas()
    positions = train_pdf.batch_no * 2048 + train_pdf.slot
    for column in (FIRE_ID, LABEL, *FEATURES):
        assert abs(positions.corr(train_pdf[column].rank())) <= 5 / np.sqrt(
            len(train_pdf)
        )


def test_held_out_batches_are_twice_as_large_as_train_batches(spark, large_dir):
    max_batch_sizes_df = (
        splitting.shuffled_train_batches(spark, large_dir)
        .groupBy(SPLIT)
        .max("batch_rows")
    )
    assert dict(rows(max_batch_sizes_df)) == {"train": 2048, "val": 4096, "test": 4096}


def test_held_out_rows_do_not_leak_into_train_split(spark, small_dir, tmp_path):
    weather_df = read_table(spark, small_dir, "fire_weather")
    prepared_df = prepare_without_leakage(weather_df, str(tmp_path / "first"))
    is_train = F.col(SPLIT) == "train"
    perturbed_df = split_by_key(weather_df, FIRE_ID).withColumns(
        {name: F.when(is_train, F.col(name)).otherwise(99.0) for name in FEATURES}
    )
    assert_same_rows(
        prepare_without_leakage(
            perturbed_df.drop(SPLIT), str(tmp_path / "second")
        ).where(is_train),
        prepared_df.where(is_train),
    )

    train_labeller = Labeller.fit(
        split_by_key(weather_df, FIRE_ID).where(is_train), SEVERITY_CONFIG_ALL_FEATURES
    )
    assert load_labeller(spark, str(tmp_path / "first")) == train_labeller
    result_df = splitting.prepare_with_train_statistics(spark, small_dir)
    assert_same_rows(
        result_df,
        train_labeller.transform(split_by_key(weather_df, FIRE_ID)).select(
            result_df.columns
        ),
    )


def test_splits_are_unioned_by_column_name(spark):
    split_dfs = {
        "train": spark.sql("SELECT 1 AS a, 2 AS b"),
        "test": spark.sql("SELECT 2 AS b, 1 AS a, 3 AS c"),
    }
    assert rows(union_splits(split_dfs)) == [(1, 2, "test", 3), (1, 2, "train", None)]


def test_hot_key_duplicates_are_numbered_across_partitions(spark):
    df = spark.range(1005).selectExpr("IF(id < 1000, NULL, id) AS key")
    numbered_pdf = (
        number_duplicates(df, copies_per_task=64)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    duplicates_pdf = numbered_pdf[numbered_pdf.key.isna()]
    assert sorted(duplicates_pdf.copy_no) == list(range(1000))
    assert duplicates_pdf.task.nunique() > 1
    assert list(numbered_pdf.dropna().copy_no) == [0] * 5


@pytest.mark.parametrize("order", [["version"], ["version", "part"]])
def test_latest_per_key_keeps_entire_row_including_nulls(spark, order):
    df = spark.createDataFrame(
        [(1, 1, 9, 5.0), (1, 2, 0, None), (1, 2, 0, None), (None, 1, 0, 7.0)],
        "key int, version int, part int, x double",
    )
    assert rows(latest_per_key(df, ["key"], order)) == [
        (1, 2, 0, None),
        (None, 1, 0, 7.0),
    ]


def test_salted_join_matches_unsalted_join(spark, skewed):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (2, "rare"), (5, "unused")], "label int, name string"
    )
    joined_df = salted_join(skewed, lookup_df, ["label"], F.col("id") % 16)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "label"))
