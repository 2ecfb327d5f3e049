"""Weather ingestion: load deliveries, quarantine malformed lines, and upsert into the weather table."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.deliveries import validate_deliveries, parse_deliveries
from emberline.operators.imputation import fill_missing
from emberline.operators.keys import latest_per_key
from emberline.schema import FEATURES, FIRE_ID
from emberline.sources.csv_files import read_raw_weather
from emberline.sources.keyed_table import KeyedTable, hash_buckets
from emberline.support.threads import run_concurrently
from emberline.support.workspace import (
    materialized,
    get_overwrite_writer,
    write_and_read,
)

log = logging.getLogger(__name__)

# Roughly 1 GB of Parquet.
_ROWS_PER_BUCKET = 2**24


def load_weather(
    spark: SparkSession, csv_path: str, output_dir: str
) -> tuple[DataFrame, int]:
    """Parse raw weather CSV files once into the typed `weather` table; return the table and its row count."""
    weather = write_and_read(read_raw_weather(spark, csv_path), f"{output_dir}/weather")
    row_count = weather.count()
    log.info("rows loaded: %d", row_count)
    return weather, row_count


def quarantine_deliveries(
    lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate delivered lines and return the typed valid rows and the quarantined lines.

    Both are written in a single scan, to `lines/status=sound` and `lines/status=quarantine`. Quarantined lines
    include their raw text and a rejection reason.
    """
    is_valid = F.col("reason").isNull()
    validated = validate_deliveries(lines).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "status": F.when(is_valid, "sound").otherwise("quarantine"),
        }
    )
    get_overwrite_writer(validated).partitionBy("status").parquet(f"{output_dir}/lines")
    stored = lines.sparkSession.read.schema(validated.schema).parquet(
        f"{output_dir}/lines"
    )
    return (
        stored.filter("status = 'sound'").select(
            "file_id", "line_no", *FEATURES, FIRE_ID
        ),
        stored.filter("status = 'quarantine'").select(
            "file_id", "line_no", "line", "field_count", "reason"
        ),
    )


def create_weather_table(weather: DataFrame, path: str) -> KeyedTable:
    """Create the weather table with `origin` set to "kept" and missing values normalized to null."""
    n_buckets = math.ceil(weather.count() / _ROWS_PER_BUCKET)
    table = KeyedTable(weather.sparkSession, path, hash_buckets(FIRE_ID, n_buckets))
    cleaned = fill_missing(weather.select(FIRE_ID, *FEATURES), dict.fromkeys(FEATURES))
    table.overwrite(cleaned.withColumn("origin", F.lit("kept")))
    return table


@dataclass(frozen=True)
class MergeReport:
    """Counts of all delivered data lines and of those without a valid ID."""

    lines: int
    lines_without_id: int


def merge_deliveries(table: KeyedTable, lines: DataFrame) -> MergeReport:
    """Upsert the latest delivered record for each fire, replacing all of its existing rows. Idempotent.

    An upserted row's `origin` is "updated" if the fire was in the initial load, otherwise "inserted".
    Only the delivered rows are written, and only the ID and origin columns of existing rows are read.
    """
    parsed = parse_deliveries(lines)
    counts = parsed.agg(F.count("*"), F.count("*") - F.count(FIRE_ID))
    latest = latest_per_key(
        parsed.select(FIRE_ID, *FEATURES, "file_id", "line_no"),
        [FIRE_ID],
        ["file_id", "line_no"],
    )
    incoming = latest.filter(F.col(FIRE_ID).isNotNull()).select(FIRE_ID, *FEATURES)
    initial_ids = table.read().filter("origin != 'inserted'").select(FIRE_ID)

    def log_changes() -> None:
        with materialized(incoming, "deliveries") as changes:
            updated = (
                initial_ids.join(changes, FIRE_ID, "left_semi")
                .distinct()
                .withColumn("origin", F.lit("updated"))
            )
            table.log_changes(
                changes.join(updated, FIRE_ID, "left").fillna({"origin": "inserted"}),
                [FIRE_ID],
            )

    counts_row, _ = run_concurrently(lines.sparkSession, [counts.first, log_changes])
    report = MergeReport(*counts_row)
    log.info(
        "lines skipped for lack of an id: %d of %d",
        report.lines_without_id,
        report.lines,
    )
    return report
