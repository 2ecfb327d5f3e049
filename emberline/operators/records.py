"""Reassembly of physical CSV lines into records whose quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines. Each file chunk is therefore evaluated for both
initial quote states, and a pass over one summary row per chunk resolves the actual state. No task reads a whole file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.functions import csv_fields
from emberline.operators.text_lines import LINES_PER_CHUNK, chunk_number
from emberline.support.workspace import materialize

# Each record is held as a single value in one task, so its size must be bounded.
MAX_RECORD_BYTES = 2**24


class ParsedRecords(NamedTuple):
    """The `records` from valid files, and the malformed files (`broken`) with their error code (`fault`)."""

    records: DataFrame
    broken: DataFrame


def join_quoted_lines(
    lines: DataFrame,
    file_id: str,
    lines_per_chunk: int = LINES_PER_CHUNK,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> ParsedRecords:
    """Merge (`file_id`, `line_no`, `line`, `ending`) rows into one (`file_id`, `line_no`, `line`) row per record.

    Line breaks inside quotes are preserved. A quote that does not start its field is treated as a literal character.
    A file yields no records if it ends inside quotes ("unclosed_quote") or has a record larger than
    `max_record_bytes` ("record_too_long"). Both are detected from counts alone, before any record is assembled.
    """
    chunk_window = Window.partitionBy(file_id, "piece").orderBy("line_no")
    line_transitions = lines.select(
        file_id,
        chunk_number(lines_per_chunk).alias("piece"),
        "line_no",
        "line",
        "ending",
        F.expr(csv_fields.has_unclosed_quote("line")).alias("open_from_outside"),
        F.expr(csv_fields.has_unclosed_quote("'\"' || line")).alias("open_from_inside"),
    )
    end_counts = {
        f"ends_from_{initial_state}": F.count_if(
            ~F.col(f"open_from_{initial_state}")
        ).over(_cumulative_window(chunk_window))
        for initial_state in ("outside", "inside")
    }
    line_states = materialize(
        _accumulate_quote_state(line_transitions, chunk_window).withColumns(end_counts),
        "quoted-lines",
    )

    in_quotes = F.when(F.col("starts_inside"), F.col("open_from_inside")).otherwise(
        F.col("open_from_outside")
    )
    ends_in_chunk = F.when(F.col("starts_inside"), F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    file_window = Window.partitionBy(file_id).orderBy("piece")
    chunk_summaries = line_states.groupBy(file_id, "piece").agg(
        *(
            F.max_by(name, "line_no").alias(name)
            for name in ("open_from_outside", "open_from_inside", *end_counts)
        )
    )
    chunks = (
        _accumulate_quote_state(chunk_summaries, file_window)
        .withColumn(
            "starts_inside", F.lag("open_from_outside", 1, False).over(file_window)
        )
        .withColumn(
            "ends_before",
            F.sum(ends_in_chunk).over(_cumulative_window(file_window)) - ends_in_chunk,
        )
        .select(file_id, "piece", "starts_inside", "ends_before")
    )

    def group_by_record(selected_chunks: DataFrame) -> GroupedData:
        text = F.when(in_quotes, F.concat("line", "ending")).otherwise(F.col("line"))
        joined_df = line_states.join(selected_chunks, [file_id, "piece"]).withColumn(
            "line", text
        )
        return joined_df.groupBy(
            file_id,
            (F.col("ends_before") + ends_in_chunk + in_quotes.cast("int")).alias(
                "record_no"
            ),
        )

    record_stats = group_by_record(chunks).agg(
        F.bool_and(in_quotes).alias("unclosed"),
        F.sum(F.octet_length("line")).alias("bytes"),
    )
    error_code = F.when(F.bool_or("unclosed"), "unclosed_quote").when(
        F.max("bytes") > max_record_bytes, "record_too_long"
    )
    malformed_files = materialize(
        record_stats.groupBy(file_id).agg(error_code.alias("fault")).dropna(),
        "broken-files",
    )

    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], ""
    )
    records = group_by_record(chunks.join(malformed_files, file_id, "left_anti")).agg(
        record.alias("line")
    )
    return ParsedRecords(
        records.withColumnRenamed("record_no", "line_no"), malformed_files
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert `open_from_outside` and `open_from_inside` from per-row transitions to cumulative quote states.

    Each transition preserves the state, toggles it, or resets it to a fixed value. The current state is therefore
    the last reset value (or the initial state if there is none), with all later toggles applied.
    """
    outside = F.col("open_from_outside")
    inside = F.col("open_from_inside")
    toggles_df = transitions.withColumn(
        "flips", F.count_if(outside & ~inside).over(_cumulative_window(window))
    )
    last_reset = F.last(
        F.when(outside == inside, outside.cast("int") + F.col("flips")), True
    ).over(_cumulative_window(window))
    states = {
        name: (F.col("flips") + F.coalesce("settled", F.lit(initial_state))) % 2 == 1
        for initial_state, name in enumerate(("open_from_outside", "open_from_inside"))
    }
    return (
        toggles_df.withColumn("settled", last_reset)
        .withColumns(states)
        .drop("flips", "settled")
    )
