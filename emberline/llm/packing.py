"""Pack documents into fixed-length training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards, and each shard is packed
as a stream with a bounded number of open sequences, so memory use does not depend on shard size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    broadcast_if_small,
    select_keyed_texts,
    get_key_arrays,
    map_batches,
    map_texts,
)
from emberline.llm.tokenization import broadcast_encoder
from emberline.llm.words import encode_blobs, concat_ranges
from emberline.support.workspace import materialize

TOKEN_ID = np.dtype("<u4")

# sequence_id = shard * SHARD_STRIDE + the sequence's index within the shard.
SHARD_STRIDE = 2**32

# Target tokens per task when joining token ids to their sequence assignments.
_TOKENS_PER_TASK = 2**23


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. Each shard is packed in up to `waves` rounds, each sorted by descending length.

    Long pieces open sequences and short pieces from the same wave fill them. Best-fit leaves all but one sequence
    more than half full, so a wave sized to half the capacity of `open_sequences` needs at most that many sequences.
    """

    max_tokens: int = 4096
    end_id: int = 1
    open_sequences: int = 2048
    waves: int = 8

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.open_sequences, self.waves) < 1:
            raise ValueError("sizes and counts must be positive")

    @property
    def wave_tokens(self) -> float:
        """The token budget per wave, excluding pieces that fill a whole sequence."""
        return self.open_sequences * self.max_tokens / 2


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by free space.

    Bit `n` of the `_free_sizes` bitmask is set if some open bin has exactly `n` units free.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_sizes = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest open bin that fits it, or in a new bin, and return (bin id, offset)."""
        if fitting_sizes := self._free_sizes >> length << length:
            free_space, bin_id = self._take_fullest(fitting_sizes)
        else:
            free_space, bin_id = self._capacity, self._n_made
            self._n_made += 1
        if remaining := free_space - length:
            self._bins_with[remaining].append(bin_id)
            self._free_sizes |= 1 << remaining
            self._n_open += 1
            if self._n_open > self._max_open:
                self._take_fullest(self._free_sizes)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, free_sizes: int) -> tuple[int, int]:
        free_space = (free_sizes & -free_sizes).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._free_sizes ^= 1 << free_space
        self._n_open -= 1
        return free_space, bin_id


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and split documents into one row per piece: document key, piece (0-based), start, length and `ids`.

    `end_id` is appended to every document, so a null or empty text yields one single-token piece. `ids` holds
    little-endian uint32 values. Duplicate rows produce duplicate pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    max_tokens = settings.max_tokens

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        ids, bounds = encoder.value.encode(batch["text"])
        ids = np.insert(ids.astype(TOKEN_ID, copy=False), bounds[1:], settings.end_id)
        bounds = bounds + np.arange(len(bounds))
        n_pieces = -(-np.diff(bounds) // max_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_bounds = np.append(
            bounds[doc_indices] + max_tokens * piece_indices, len(ids)
        )
        return {
            name: keys.take(doc_indices) for name, keys in get_key_arrays(batch).items()
        } | {
            "piece": piece_indices.astype(np.int32),
            "start": max_tokens * piece_indices,
            "length": np.diff(piece_bounds),
            "ids": encode_blobs(ids, piece_bounds),
        }

    schema = f"{KEY_COLUMNS}, piece int, start long, length long, ids binary"
    return map_texts(select_keyed_texts(docs), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add sequence_id and offset to `tokenize_into_pieces` output, or any DataFrame with its key, piece and length.

    Sequences are filled from offset 0 without gaps. Ties on length are broken by a hash of the piece key. Only
    lengths are sorted and packed; other columns, such as `ids`, are joined to the assignments afterwards.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    partial_length = F.when(F.col("length") < settings.max_tokens, F.col("length"))
    n_tokens, n_partial_tokens = (
        total or 1
        for total in materialized.agg(F.sum("length"), F.sum(partial_length)).first()
    )
    n_shards = math.ceil(n_tokens / settings.wave_tokens / settings.waves)
    assignments = _assign_sequence_offsets(
        _with_shuffle_keys(materialized),
        n_shards,
        math.ceil(n_partial_tokens / settings.wave_tokens / n_shards),
        settings,
    )

    n_partitions = max(
        math.ceil(n_tokens / _TOKENS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    payload, assignments = (
        df.repartition(n_partitions, "serial")
        for df in (materialized.drop("sequence_id", "offset"), assignments)
    )
    return payload.join(assignments.hint("shuffle_hash"), "serial").drop("serial")


def _with_shuffle_keys(pieces: DataFrame) -> DataFrame:
    """Return (serial, length, draw) rows, where `draw` is the shuffle key.

    Duplicate pieces are salted with a row number to spread them across all shards. They are numbered separately
    within each task that wrote them, then offset by a running total of the counts from earlier tasks.
    """
    keyed = pieces.select("serial", "length", F.xxhash64(*KEY, "piece").alias("draw"))
    duplicate_keys = materialize(
        keyed.groupBy("draw").count().filter("count > 1").drop("count"),
        "repeated-pieces",
    )
    if duplicate_keys.isEmpty():
        return keyed
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = keyed.join(duplicate_keys, "draw", "left_semi").withColumn(
        "task", F.shiftright("serial", 33)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("draw").orderBy("task")
    ) - F.col("count")
    task_offsets = (
        duplicates.groupBy("draw", "task").count().withColumn("start", preceding_count)
    )
    numbered = duplicates.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("draw", "task").orderBy("serial")),
    )
    salted = numbered.join(task_offsets, ["draw", "task"]).withColumn(
        "draw", F.expr("xxhash64(draw, start + number)")
    )
    return keyed.join(duplicate_keys, "draw", "left_anti").unionByName(
        salted.select(keyed.columns)
    )


def _assign_sequence_offsets(
    keyed: DataFrame, n_shards: int, n_waves: int, settings: PackingSettings
) -> DataFrame:
    """Bin-pack the pieces of each shard and return (serial, sequence_id, offset) rows."""
    sharded = keyed.withColumns(
        {"shard": F.pmod("draw", n_shards), "wave": F.pmod(F.xxhash64("draw"), n_waves)}
    )
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", "wave", F.desc("length"), "draw"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(settings.max_tokens, settings.open_sequences)
                bin_id, offset = packer.place(length)
                sequence_ids.append(shard * SHARD_STRIDE + bin_id)
                offsets.append(offset)
            assignments = {
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
            yield pa.record_batch({"serial": batch["serial"]} | assignments)

    return map_batches(
        ordered.drop("wave", "draw"),
        pack_partition,
        "serial long, sequence_id long, offset long",
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Split `docs` with `tokenize_into_pieces` and assign each piece a sequence_id and an offset in that sequence."""
    return pack_pieces(tokenize_into_pieces(docs, tokenizer_file, settings), settings)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, length, `ids`, and `pieces`, an ordered array of (doc_id, offset)."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
    )
    to_piece_struct = lambda part: F.struct(
        part["doc_id"].alias("doc_id"), part["offset"].alias("offset")
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.unhex(
            F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), "")
        ).alias("ids"),
        F.transform("parts", to_piece_struct).alias("pieces"),
    )
