"""A counting Bloom filter (Fan, Cao, Almeida and Broder, 2000) for detecting possible duplicate values.

Each value increments a few counters, which saturate at two. If any of them stays below two, the value is guaranteed
to be unique. The filter is sharded to scale with the table, and all counters for a value belong to one shard. Each
task builds a sketch of its own rows and Spark merges the sketches by shard, so a heavily duplicated value costs one
entry per task.

Lookups need only one bit per counter, indicating whether it is saturated. These bitmaps are sparse, so the shards of
a large filter are ORed together to fit the broadcast limit. This can add false positives, but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.words import (
    GOLDEN_GAMMA,
    encode_blobs,
    decode_blobs,
    mix64,
    run_starts,
)

# Number of rows a task buffers before emitting a sketch.
_SKETCH_ROWS = 2**19


@dataclass(frozen=True)
class BloomSettings:
    """Sizing parameters for the counting Bloom filter.

    The filter allocates `counters_per_row` counters per row, and each row increments `probes` counters. The
    broadcast is capped at `broadcast_bytes`.

    With the defaults, the false positive rate is about 1 in 5,000 up to 16 million rows. If 3% of the values are
    duplicated, it is about 1 in 10 at a billion rows, and most unique values are false positives at ten billion.
    """

    probes: int = 4
    counters_per_row: int = 32
    shard_counters: int = 2**22
    broadcast_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if min(self.probes, self.counters_per_row) < 1:
            raise ValueError("probes and counters_per_row must be positive")
        if self.shard_counters % 8 or not 0 < self.shard_counters <= min(
            2**31, 8 * self.broadcast_bytes
        ):
            raise ValueError(
                "a shard must be a whole number of bytes, and fit the broadcast"
            )

    def counters_of(
        self, hashes: pa.Array | pa.ChunkedArray, n_shards: int
    ) -> np.ndarray:
        """Return a matrix of global counter indices (across all shards), with one row per hash."""
        hashes = hashes.to_numpy().view(np.uint64)[:, None]
        offsets = (
            mix64(
                hashes + np.arange(1, self.probes + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            % self.shard_counters
        )
        return (hashes % n_shards * self.shard_counters + offsets).astype(np.int64)


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A broadcast bitmap of the saturated counters, split into `n_shards` shards."""

    settings: BloomSettings
    n_shards: int
    bits: Broadcast

    @classmethod
    def fit(
        cls, df: DataFrame, value: Column, settings: BloomSettings = BloomSettings()
    ) -> DuplicateBloomFilter:
        """Build the filter from `value` over all rows of `df`. Null is treated as a regular value."""
        required_shards = max(
            math.ceil(df.count() * settings.counters_per_row / settings.shard_counters),
            1,
        )
        broadcast_shards = min(
            required_shards, 8 * settings.broadcast_bytes // settings.shard_counters
        )
        sketches = _build_partition_sketches(
            df.select(F.xxhash64(value)),
            broadcast_shards * math.ceil(required_shards / broadcast_shards),
            settings,
        )
        bits = np.zeros((broadcast_shards, settings.shard_counters // 8), np.uint8)
        for shard, bitmap in _union_shards(
            _merge_sketches(sketches, settings), broadcast_shards
        ).collect():
            bits[shard] = np.frombuffer(bitmap, np.uint8)
        return cls(
            settings,
            broadcast_shards,
            df.sparkSession.sparkContext.broadcast(bits.ravel()),
        )

    def may_repeat(self, value: Column) -> Column:
        """Flag every duplicated value, plus some false positives. Only hashes are sent to the Python workers."""

        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            counters = self.settings.counters_of(hashes, self.n_shards)
            return pa.array(
                (self.bits.value[counters >> 3] >> (counters & 7) & 1).all(axis=1)
            )

        return probe(F.xxhash64(value))


def _build_partition_sketches(
    hashes: DataFrame, n_shards: int, settings: BloomSettings
) -> DataFrame:
    """Build sparse sketches of each partition, as (shard, entries) rows.

    Each nonzero counter is encoded as twice its offset in the shard, plus one if it is saturated.
    """

    def build_sketch(buffered: list[pa.Array]) -> pa.RecordBatch:
        counters, counts = np.unique(
            settings.counters_of(pa.chunked_array(buffered), n_shards),
            return_counts=True,
        )
        shards, offsets = np.divmod(counters, settings.shard_counters)
        shard_starts = np.flatnonzero(run_starts(shards))
        entries = encode_blobs(
            (2 * offsets + (counts > 1)).astype(np.uint32),
            np.append(shard_starts, len(shards)),
        )
        return pa.record_batch({"shard": shards[shard_starts], "entries": entries})

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch[0])
            if sum(map(len, buffered)) >= _SKETCH_ROWS:
                yield build_sketch(buffered)
                buffered = []
        if buffered:
            yield build_sketch(buffered)

    return hashes.mapInArrow(sketch_partition, "shard long, entries binary")


def _merge_sketches(sketches: DataFrame, settings: BloomSettings) -> DataFrame:
    """Merge sketches into (shard, bits) rows, setting a bit for each counter that sums to two or more."""

    def merge_shard(partials: pa.Table) -> pa.Table:
        entries = decode_blobs(partials["entries"], np.uint32)[0]
        counts = np.bincount(entries >> 1, 1 + (entries & 1), settings.shard_counters)
        return pa.table(
            {
                "shard": partials["shard"][:1],
                "bits": [np.packbits(counts > 1, bitorder="little").tobytes()],
            }
        )

    return sketches.groupBy("shard").applyInArrow(
        merge_shard, "shard long, bits binary"
    )


def _union_shards(shards: DataFrame, n_shards: int) -> DataFrame:
    """OR together the bitmaps of shards whose indices are equal modulo `n_shards`."""

    def union_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.uint8(0)
        for batch in batches:
            bits = bits | np.bitwise_or.reduce(
                decode_blobs(batch["bits"], np.uint8)[0].reshape(len(batch), -1)
            )
        yield pa.record_batch({"shard": batch["shard"][:1], "bits": [bits.tobytes()]})

    return (
        shards.withColumn("shard", F.col("shard") % n_shards)
        .groupBy("shard")
        .applyInArrow(union_bitmaps, shards.schema)
    )
