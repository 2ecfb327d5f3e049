"""Queries that create the train, val and test splits and convert them to model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.classes import decode
from emberline.learning.settings import DEFAULT_SETTINGS
from emberline.operators.labelling import class_balance
from emberline.operators.scaling import Scaler
from emberline.operators.splitting import (
    filter_split,
    assign_shuffled_batches,
    split_by_key,
    split_stratified,
)
from emberline.plans.prepare import prepare_without_leakage
from emberline.schema import FIRE_ID, LABEL, SCORE, SEED, SPLIT
from emberline.sources.tables import read_table
from emberline.support.workspace import new_work_folder_path

# Evaluation stores no gradients, so its batches can be twice as large.
BATCH_SIZES = {
    "train": DEFAULT_SETTINGS.rows_per_step,
    "val": 2 * DEFAULT_SETTINGS.rows_per_step,
    "test": 2 * DEFAULT_SETTINGS.rows_per_step,
}


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each fire's row count and its assignment in a reproducible 70/10/20 split."""
    fires = (
        read_table(spark, data_dir, "fire_weather")
        .groupBy(FIRE_ID)
        .agg(F.count("*").alias("row_count"))
    )
    return split_by_key(fires, FIRE_ID, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return a new 70/10/20 split of the prepared archive, stratified by class."""
    return split_stratified(
        read_table(spark, data_dir, "fire_splits").select(FIRE_ID, LABEL),
        LABEL,
        "new_split",
        seed,
    )


def prepare_with_train_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each raw row's split, score and class, fitting medians and thresholds on train only to avoid leakage."""
    weather = read_table(spark, data_dir, "fire_weather")
    prepared = prepare_without_leakage(
        weather, output_dir or new_work_folder_path(spark, "labeller")
    )
    return prepared.select(FIRE_ID, SPLIT, SCORE, LABEL)


def standardize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all splits with the train split's statistics and assemble the features into one array column."""
    splits = read_table(spark, data_dir, "fire_splits")
    return splits.select(
        FIRE_ID,
        SPLIT,
        LABEL,
        Scaler.fit(filter_split(splits, "train")).packed().alias("features"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the train split."""
    balance = class_balance(
        filter_split(read_table(spark, data_dir, "fire_splits"), "train")
    )
    return balance.select(
        LABEL, decode(LABEL).alias("class_name"), "row_count", "weight"
    )


def shuffled_train_batches(
    spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Assign each row a batch and slot within its split, using a reproducible shuffle for the given epoch."""
    df = read_table(spark, data_dir, "fire_splits").select(SPLIT, FIRE_ID, LABEL)
    batched = assign_shuffled_batches(df, SPLIT, BATCH_SIZES, seed, epoch)
    return batched.select(SPLIT, "batch_no", "slot", "batch_rows", FIRE_ID, LABEL)
