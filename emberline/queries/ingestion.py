"""Ingestion queries for weather deliveries, split directories, user uploads and raw data quality audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.operators import uploads
from emberline.operators.imputation import fill_missing, missing_value_counts
from emberline.plans.ingest import (
    create_weather_table,
    merge_deliveries,
    quarantine_deliveries,
)
from emberline.schema import FAMILIES, FEATURES, FIRE_ID, WINDOWS, family_features
from emberline.sources.splits import read_splits, write_splits
from emberline.sources.tables import read_table
from emberline.support.workspace import new_work_folder_path


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine delivered lines that a permissive read would silently corrupt, and return each with its reason."""
    lines = read_table(spark, data_dir, "weather_lines")
    _, quarantined = quarantine_deliveries(
        lines, output_dir or new_work_folder_path(spark, "quarantine")
    )
    return quarantined


def upsert_weather_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the stored weather data by fire id, and return the merged table."""
    table_dir = output_dir or new_work_folder_path(spark, "weather")
    table = create_weather_table(read_table(spark, data_dir, "fire_weather"), table_dir)
    merge_deliveries(table, read_table(spark, data_dir, "weather_lines"))
    return table.read()


def union_split_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the prepared archive to train, val and test CSV directories, and read them back as one table."""
    splits_dir = output_dir or new_work_folder_path(spark, "splits")
    write_splits(read_table(spark, data_dir, "fire_splits"), splits_dir)
    return read_splits(spark, splits_dir, infer_types=True)


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each upload with their inferred types and value counts."""
    return uploads.infer_columns(read_table(spark, data_dir, "upload_lines"))


def validate_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload can be scored, and list its missing feature columns."""
    return uploads.validate_uploads(read_table(spark, data_dir, "upload_lines"))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-finite values per raw feature and overall."""
    return missing_value_counts(read_table(spark, data_dir, "fire_weather"), FEATURES)


def fire_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that violate the constraint of one weather row per registered fire, with the violation type."""
    weather_counts = (
        fill_missing(
            read_table(spark, data_dir, "fire_weather"), dict.fromkeys(FEATURES)
        )
        .groupBy(FIRE_ID, *FEATURES)
        .count()
        .groupBy(FIRE_ID)
        .agg(F.sum("count").alias("weather_rows"), F.count("*").alias("versions"))
    )
    registered = read_table(spark, data_dir, "fires").select(
        FIRE_ID, F.lit(True).alias("registered")
    )
    violation = (
        F.when(F.col("weather_rows") == 0, "no_weather")
        .when(F.col("registered").isNull(), "unknown_fire")
        .when(F.col("versions") > 1, "conflict")
        .when(F.col("weather_rows") > 1, "repeat")
    )
    return (
        weather_counts.join(registered, FIRE_ID, "full")
        .fillna(0, ["weather_rows", "versions"])
        .select(FIRE_ID, "weather_rows", "versions", violation.alias("problem"))
        .dropna(subset="problem")
    )


def _missing_value_stats(family: str) -> Column:
    """Build an aggregate that counts a feature family's rows, incomplete rows and missing values."""
    features = family_features(family)
    missing_count = F.expr(sql.missing_count(features))
    return F.struct(
        F.lit(family).alias("family"),
        F.count("*").alias("row_count"),
        F.count_if(missing_count > 0).alias("rows_with_gap"),
        F.count_if(missing_count == len(features)).alias("rows_all_missing"),
        F.sum(missing_count).alias("missing_values"),
    )


def missing_weather_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per region and feature family. Rows without a known region form one group."""
    # Pre-aggregate per fire so the join key is unique, however many duplicates an id has.
    weather = read_table(spark, data_dir, "fire_weather")
    per_fire = weather.groupBy(FIRE_ID).agg(
        F.array(*map(_missing_value_stats, FAMILIES)).alias("families")
    )
    return (
        per_fire.join(read_table(spark, data_dir, "fires"), FIRE_ID, "left")
        .select("region", F.inline("families"))
        .groupBy("region", "family")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("row_count", "rows_with_gap", "rows_all_missing")
            ),
            (F.sum("missing_values") / (len(WINDOWS) * F.sum("row_count"))).alias(
                "missing_share"
            ),
        )
    )
