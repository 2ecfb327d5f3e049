"""Streaming jobs for weather data: label new deliveries and maintain daily station reports and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.calendar import month_number
from emberline.operators.deliveries import parse_deliveries
from emberline.operators.labelling import Labeller
from emberline.operators.lookback import STATION_DAY, current_reports
from emberline.plans.station_features import (
    STATION_BUCKETS,
    create_feature_table,
    feature_changes,
    feature_table,
)
from emberline.schema import FIRE_ID, LABEL, SCORE
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.models import load_labeller, save_labeller
from emberline.streaming.control import append_to_table, for_each_batch, get_table_path
from emberline.support.workspace import scratch_folder


def start_delivery_labels(
    lines: DataFrame,
    stored_weather: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the score and class of every delivered line.

    Medians and class thresholds are fitted on `stored_weather` on the first run and reloaded on restart,
    so classes stay comparable even if that table changes.
    """
    spark = lines.sparkSession
    labeller_dir = f"{output_dir}/labeller"
    labeller = load_labeller(spark, labeller_dir)
    if labeller is None:
        labeller = Labeller.fit(stored_weather)
        save_labeller(spark, labeller, labeller_dir)
    labelled = labeller.transform(parse_deliveries(lines)).select(
        "file_id", "line_no", FIRE_ID, SCORE, LABEL
    )
    return append_to_table(labelled, output_dir, interval)


def start_station_days(
    reports: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest report per station and day, partitioned by month. Each batch writes only its own rows.

    The output table is the only state, so late reports are always accepted and replays are idempotent.
    """
    table = KeyedTable(
        reports.sparkSession, get_table_path(output_dir), month_number("report_day")
    )

    def upsert(batch: DataFrame, _: int) -> None:
        table.log_changes(current_reports(batch), STATION_DAY, ["report_id"])

    return for_each_batch(reports, upsert, output_dir, interval)


def start_station_features(
    reports: DataFrame,
    output_dir: str,
    interval: str | None = None,
    station_buckets: int = STATION_BUCKETS,
) -> StreamingQuery:
    """Incrementally update the lookback features per station and day.

    Each batch writes only the affected rows: its own days and later days whose windows include them. The output
    table is the only state and is updated atomically per batch, so it always matches a full rebuild from the reports
    received so far. Late reports are always accepted and replays are idempotent.
    """
    spark = reports.sparkSession
    path = get_table_path(output_dir)
    table = feature_table(spark, path, station_buckets)

    def upsert(batch: DataFrame, _: int) -> None:
        if not table.exists():
            create_feature_table(batch, path, station_buckets)
            return
        with scratch_folder(spark, "feature-changes") as temp_dir:
            changes = feature_changes(table, batch, temp_dir)
            if not changes.isEmpty():
                table.log_changes(changes.drop("change_type"), STATION_DAY)

    return for_each_batch(reports, upsert, output_dir, interval)
