"""Build training examples from multi-speaker dialogues, one from each speaker's perspective.

The selected speaker takes the assistant role and the others become named users. Only the assistant's text
contributes to the loss. A dialogue with three speakers therefore yields three examples in this format:

    <|im_start|>user name=ann
    Shall we go?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import null_safe_join, broadcast_if_small, map_batches
from emberline.llm.tokenization import broadcast_encoder
from emberline.llm.words import (
    to_list_array,
    lengths_to_bounds,
    split_batches,
    concat_ranges,
    run_sums,
)
from emberline.operators.keys import salted_join
from emberline.support.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Matches a turn header, including the newline that ends the previous turn, or the newline after the last turn.
_TURN_SEPARATOR = re.compile(rf"(\n?{re.escape(TURN_START)}[^\n]*\n|\n\Z)")

# Number of parts per salt bucket when joining a long dialogue with its speakers.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class ChatSettings:
    """Settings for rendering dialogues as chat examples.

    Speakers in `narrators` are rendered as system turns and get no example of their own. Each example is split
    into rows of `turns_per_part` turns, which does not affect its text or loss mask.
    """

    narrators: tuple[str, ...] = ("system",)
    turns_per_part: int = 256

    def __post_init__(self) -> None:
        if self.turns_per_part < 1:
            raise ValueError("turns_per_part must be positive")


def rotate_perspectives(
    turns_df: DataFrame,
    speaker: str = "speaker",
    settings: ChatSettings = ChatSettings(),
) -> DataFrame:
    """Render each dialogue in full from each speaker's perspective, with one row per zero-based `part`.

    Returns conv_id, part, perspective, n_turns, text and loss_spans. Concatenating a perspective's texts in part
    order gives its exact, untruncated rendering. `loss_spans` holds the code point offsets (start, end; end
    exclusive) of the assistant's text and end markers within the row's text.
    `turns_df` must have conv_id, an integer `turn`, the column named by `speaker` and text; others are ignored.

    Turns are deduplicated and sorted by turn number (nulls first), speaker and text. Null text is treated as empty.
    A null or blank speaker becomes a user named "unknown" and gets no example. Turns with a null conv_id are
    dropped, and empty input returns no rows. "<|" in a text or name is escaped as "< |" to prevent marker
    injection, and whitespace in a name is replaced with "_".
    """
    speaker_name = F.nullif(
        F.btrim(turns_df[speaker].cast("string"), F.lit(" \t\n\v\f\r")), F.lit("")
    )
    text = F.coalesce(F.make_valid_utf8(turns_df["text"].cast("string")), F.lit(""))
    cleaned_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        speaker_name.alias("speaker"),
        text.alias("text"),
    )
    views_df = _build_speaker_views(cleaned_df, settings)
    rendered_df = views_df.withColumn(
        "turns", F.transform("turns", lambda turn: _render_turn(turn, settings))
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return rendered_df.select(
        "conv_id",
        "part",
        "perspective",
        F.size("turns").alias("n_turns"),
        F.array_join(turn_texts, "").alias("text"),
        _compute_loss_spans(F.col("turns")).alias("loss_spans"),
    )


def with_context(examples_df: DataFrame, context_column: str = "context") -> DataFrame:
    """Add the previous part's text to each row from `rotate_perspectives`, or an empty string for the first part.

    A trainer that treats each part as a separate example can prepend this context and exclude it from the loss.
    """
    previous_df = examples_df.select(
        "conv_id", "perspective", (F.col("part") + 1).alias("part"), "text"
    )
    context_df = previous_df.withColumnRenamed("text", context_column)
    joined_df = null_safe_join(
        examples_df.drop(context_column),
        context_df,
        ["conv_id", "perspective", "part"],
        "left",
    )
    return joined_df.fillna("", context_column)


def with_token_masks(
    examples_df: DataFrame,
    tokenizer_file: str,
    ids_column: str = "input_ids",
    mask_column: str = "loss_mask",
) -> DataFrame:
    """Add token ids and a per-token loss mask to each row from `rotate_perspectives`, preserving other columns.

    Turn headers and bodies are tokenized separately so that no token crosses a mask boundary. A turn is tokenized
    once for all perspectives in the same chunk. Texts are never truncated. Null or empty text yields no tokens, and
    null spans exclude every token from the loss. Existing `ids_column` and `mask_column` columns are overwritten.
    """
    encoder = broadcast_encoder(examples_df.sparkSession, tokenizer_file)
    result_df = examples_df.withColumns(
        {
            ids_column: F.lit(None).cast("array<int>"),
            mask_column: F.lit(None).cast("array<boolean>"),
        }
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            segments, segment_mask, n_segments = [], [], []
            for text, spans in zip(
                chunk["text"].to_pylist(), chunk["loss_spans"].to_pylist()
            ):
                row_segments, span_starts = _TURN_SEPARATOR.split(text or ""), {
                    span["start"] for span in spans or ()
                }
                segments += row_segments
                segment_mask += [
                    start in span_starts
                    for start in accumulate(map(len, row_segments[:-1]), initial=0)
                ]
                n_segments.append(len(row_segments))
            dict_encoded = pa.array(segments, pa.string()).dictionary_encode()
            ids, id_bounds = encoder.value.encode(dict_encoded.dictionary)
            dict_indices = dict_encoded.indices.to_numpy()
            n_ids = np.diff(id_bounds)[dict_indices]
            bounds = lengths_to_bounds(run_sums(n_ids, lengths_to_bounds(n_segments)))
            token_columns = {
                ids_column: to_list_array(
                    ids[concat_ranges(id_bounds[dict_indices], n_ids)].astype(np.int32),
                    bounds,
                ),
                mask_column: to_list_array(np.repeat(segment_mask, n_ids), bounds),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.schema.names} | token_columns
            )

    return map_batches(result_df, tokenize_batches, result_df.schema)


def _build_speaker_views(turns_df: DataFrame, settings: ChatSettings) -> DataFrame:
    """Return (conv_id, part, turns, perspective) rows. Only long dialogues need turn numbering and a speaker join."""
    sorted_turns = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text")))
    ).alias("turns")
    long_ids_df = (
        turns_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > settings.turns_per_part)
        .select("conv_id")
    )
    long_ids_df = broadcast_if_small(materialize(long_ids_df, "long-dialogues"))
    speakers = F.array_except(
        F.array_compact("turns.speaker"),
        F.lit(list(settings.narrators)).cast("array<string>"),
    )
    short_dialogues_df = (
        turns_df.join(long_ids_df, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    views_df = short_dialogues_df.select(
        "conv_id",
        F.expr("0L AS part"),
        "turns",
        F.explode(speakers).alias("perspective"),
    )
    if long_ids_df.isEmpty():
        return views_df

    long_dialogues_df = turns_df.join(long_ids_df, "conv_id", "left_semi")
    speaker_turns_df = long_dialogues_df.filter(
        F.col("speaker").isNotNull() & ~F.col("speaker").isin(*settings.narrators)
    )
    perspectives_df = speaker_turns_df.select(
        "conv_id", F.col("speaker").alias("perspective")
    ).distinct()
    parts = _with_turn_positions(long_dialogues_df.distinct()).groupBy(
        "conv_id", F.expr(f"place DIV {settings.turns_per_part} AS part")
    )
    return views_df.unionByName(
        salted_join(
            parts.agg(sorted_turns),
            perspectives_df,
            ["conv_id"],
            F.expr(f"part DIV {_PARTS_PER_TASK}"),
        )
    )


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's index in its dialogue as `place`. Range partitioning spreads long dialogues across tasks."""
    sorted_df = turns_df.repartitionByRange(*turns_df.columns).sortWithinPartitions(
        *turns_df.columns
    )
    numbered_df = materialize(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        "long-turns",
    )
    counts_df = numbered_df.groupBy("conv_id", "range").agg(
        F.count("*").alias("n_turns"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("n_turns").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - F.col("n_turns")
    offsets_df = counts_df.select(
        "conv_id", "range", (n_preceding - F.col("first")).alias("shift")
    )
    return numbered_df.join(offsets_df, ["conv_id", "range"]).withColumn(
        "place", F.col("serial") + F.col("shift")
    )


def _render_turn(turn: Column, settings: ChatSettings) -> Column:
    escape_markers = lambda text: F.replace(text, F.lit("<|"), F.lit("< |"))
    is_assistant = turn["speaker"].eqNullSafe(F.col("perspective"))
    speaker_name = escape_markers(
        F.regexp_replace(
            F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)), r"\s+", "_"
        )
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"].isin(*settings.narrators), "system")
        .otherwise(F.concat(F.lit("user name="), speaker_name))
    )
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        F.concat(escape_markers(turn["text"]), F.lit(TURN_END)).alias("body"),
        is_assistant.alias("in_loss"),
    )


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + 1).alias("position"),
            F.when(turn["in_loss"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial = F.struct(
        F.lit(0).cast("long").alias("position"), empty_spans.alias("spans")
    )
    return F.aggregate(
        rendered_turns, initial, accumulate_spans, lambda acc: acc["spans"]
    )
