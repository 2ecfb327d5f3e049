"""Score documents by similarity to a target corpus using cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models have the same vocabulary, order, smoothing and size: background counts are
scaled to the target total. Each order is smoothed toward the next lower order with a Dirichlet prior:

    p(word | history) = (count(history, word) + prior * p(word | shorter history)) / (count(history) + prior)

Scoring is leave-one-out: a document's own n-grams are subtracted from the counts so they cannot bias its score.

The counts cover every n-gram of every document and stay on the executors. The corpus is encoded in blocks.
Each block sends its distinct n-grams and their counts to shards as packed arrays and receives the global totals,
so a shard sees an n-gram once per block regardless of its frequency. Words and n-grams are identified by 64-bit
hashes. Blocks look up their rare words through the same exchange, so no task holds the full vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    select_keyed_texts,
    get_key_arrays,
    map_batches,
    map_texts,
    work_tables,
)
from emberline.llm.words import (
    ALPHANUMERIC,
    DELTA_ENCODED_SCHEMA,
    GOLDEN_GAMMA,
    TokenizedTexts,
    encode_blobs,
    encode_deltas,
    to_list_array,
    encode_varints,
    lengths_to_bounds,
    decode_blobs,
    decode_deltas,
    decode_varints,
    mix64,
    lookup_indices,
    run_starts,
    run_sums,
)
from emberline.support.workspace import materialize

# Sentinel values used in place of a word hash.
END, UNKNOWN = MARKERS = np.array([1, 2], np.uint64)

# Bytes of text per block, and n-gram occurrences (of a single order) per shard.
BLOCK_BYTES = 4 * 2**20
SHARD_NGRAMS = 2_000_000


@dataclass(frozen=True)
class ModelSettings:
    """N-gram model settings. Words seen fewer than `min_count` times in the whole corpus are treated as unknown."""

    order: int = 2
    min_count: int = 2
    prior: float = 100.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("expected a positive order and prior")


@dataclass(frozen=True)
class _CorpusStats:
    """Settings, corpus sizes and shard count needed by every task. Token and text counts are (target, background)."""

    settings: ModelSettings
    n_ids: int
    n_tokens: np.ndarray
    n_texts: np.ndarray
    n_shards: int


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the key, in_target, n_tokens, target_bits, background_bits and score for each row of `docs`.

    The target corpus is the documents where `in_target` is true; the background is all documents. The bits columns
    are mean losses per token and `score` is their difference, so lower means closer to the target. Tokens are runs
    of letters, digits and non-ASCII characters, with A-Z lowercased, plus an end-of-text token.

    Texts that are null or contain no words have no tokens and null scores. If there is no target text, all scores
    are 0. Duplicate rows are counted separately.
    """
    texts = select_keyed_texts(
        docs, F.coalesce(in_target, F.lit(False)).alias("in_target")
    )
    with work_tables(docs.sparkSession, "lm-scoring") as store:
        blocks = store(
            _build_blocks(texts).withColumn("block", F.monotonically_increasing_id())
        )
        nonempty_docs = blocks.select(F.inline("docs")).filter("n_tokens > 0")
        sizes = nonempty_docs.groupBy("in_target").agg(F.sum("n_tokens"), F.count("*"))
        totals = np.zeros((2, 2))
        for is_target, *size in sizes.collect():
            totals += np.outer(size, [is_target, 1])
        n_shards = int(totals[0, 1]) // SHARD_NGRAMS + 1
        vocab_stats = store(_find_rare_words(blocks, n_shards, settings))
        n_known = vocab_stats.agg(F.sum("n_known")).first()[0] or 0
        rare_words = store(
            vocab_stats.groupBy("block").agg(F.collect_list("rare").alias("rare"))
        )
        blocks_with_rare = blocks.join(rare_words, "block", "left")
        stats = _CorpusStats(settings, len(MARKERS) + n_known, *totals, n_shards)
        return materialize(
            _score_documents(
                blocks_with_rare,
                _aggregate_ngram_counts(blocks_with_rare, stats),
                stats,
            ),
            "lm-scores",
        )


def _build_blocks(texts: DataFrame) -> DataFrame:
    """Dictionary-encode texts as one row per block: keys and lengths in `docs`, distinct `words`, and word `ids`."""

    def encode_block(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        encoded = pa.array(words.hashes).dictionary_encode()
        vocab = encoded.dictionary.to_numpy()
        ids = encoded.indices.to_numpy()
        # Give frequent words the smallest ids, which take fewer bytes as varints.
        by_frequency = np.argsort(-np.bincount(ids))
        fields = get_key_arrays(batch) | {
            "in_target": batch["in_target"],
            "n_tokens": words.counts + (words.counts > 0),
        }
        docs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {
            "docs": to_list_array(docs, np.array([0, len(batch)])),
            "words": encode_blobs(vocab[by_frequency], np.array([0, len(vocab)])),
            "ids": encode_varints(
                np.argsort(by_frequency)[ids], np.array([0, len(ids)])
            ),
        }

    docs_schema = "docs array<struct<doc_id: long, digest: long, in_target: boolean, n_tokens: long>>"
    return map_texts(
        texts, encode_block, f"{docs_schema}, words binary, ids binary", BLOCK_BYTES
    )


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that sorted hashes are also sorted by shard."""
    return (hashes >> np.uint64(33)).astype(np.int64) * n_shards >> 31


def _build_shard_requests(
    blocks: DataFrame, count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Build (block, shard, hashes, counts) rows. `count_fn` returns a block's sorted shards, hashes and counts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            shards, hashes, counts = count_fn(row)
            shard_starts = np.flatnonzero(run_starts(shards))
            bounds = np.append(shard_starts, len(shards))
            yield pa.record_batch(
                {
                    "block": np.full(len(shard_starts), row["block"][0].as_py()),
                    "shard": shards[shard_starts],
                    "hashes": encode_deltas(hashes, bounds),
                    "counts": encode_varints(counts, bounds),
                }
            )

    return map_batches(
        blocks,
        build_requests,
        f"block long, shard long, hashes {DELTA_ENCODED_SCHEMA}, counts binary",
    )


def _find_rare_words(
    blocks: DataFrame, n_shards: int, settings: ModelSettings
) -> DataFrame:
    """Return the rare words per block and shard as (block, rare, n_known). `n_known` sums to the vocabulary size."""

    def count_words(row: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = decode_blobs(row["words"], np.uint64)[0]
        order = np.argsort(words)
        return (
            _assign_shards(words[order], n_shards),
            words[order],
            np.bincount(decode_varints(row["ids"]))[order],
        )

    def find_rare_in_shard(requests: pa.Table) -> pa.Table:
        words, bounds = decode_deltas(requests["hashes"])
        _, inverse = np.unique(words, return_inverse=True)
        is_known = (
            np.bincount(inverse, decode_varints(requests["counts"]))
            >= settings.min_count
        )
        is_rare = ~is_known[inverse]
        n_known = np.zeros(len(requests), np.int64)
        n_known[0] = is_known.sum()
        rare_words = encode_blobs(words[is_rare], lengths_to_bounds(is_rare)[bounds])
        return pa.table(
            {"block": requests["block"], "rare": rare_words, "n_known": n_known}
        )

    requests = _build_shard_requests(blocks.drop("docs"), count_words)
    return requests.groupBy("shard").applyInArrow(
        find_rare_in_shard, "block long, rare binary, n_known long"
    )


class _Block:
    """A decoded block. `ngrams` are distinct and sorted by shard; `slots[k]` maps tokens to (k+1)-gram indices."""

    def __init__(self, row: pa.RecordBatch | pa.Table, stats: _CorpusStats):
        self.docs = row["docs"][0].values
        self.lengths = self.docs.field("n_tokens").to_numpy()
        self.bounds = lengths_to_bounds(self.lengths)
        self.doc_of = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.in_target = self.docs.field("in_target").to_numpy(zero_copy_only=False)[
            self.doc_of
        ]
        self.is_first = run_starts(self.doc_of)
        words = decode_blobs(row["words"], np.uint64)[0]
        rare_words = decode_blobs(
            row["rare"][0].values or pa.array([], pa.binary()), np.uint64
        )[0]
        tokens = np.where(lookup_indices(words, rare_words) < 0, words, UNKNOWN)[
            decode_varints(row["ids"])
        ]
        tokens = np.insert(tokens, np.cumsum(self.lengths[self.lengths > 0] - 1), END)
        self.slots = np.empty((stats.settings.order, len(tokens)), np.int32)
        ngrams, shards = [], []
        hashes = padding_hash = np.zeros(1, np.uint64)
        for order in range(stats.settings.order):
            # Pad the history of each text's first word with END tokens.
            hashes = mix64(
                np.where(self.is_first, padding_hash, np.roll(hashes, 1)) * GOLDEN_GAMMA
                + tokens
            )
            padding_hash = mix64(padding_hash * GOLDEN_GAMMA + END)
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            self.slots[order] = inverse + sum(map(len, ngrams))
            ngrams.append(unique_hashes)
            shards.append(
                order * stats.n_shards + _assign_shards(unique_hashes, stats.n_shards)
            )
        self.ngrams = np.concatenate(ngrams)
        self.shards = np.concatenate(shards)

    def counts(self) -> np.ndarray:
        """Return the (target, background) counts of each n-gram in this block."""
        occurrences = (self.slots[:, self.in_target], self.slots)
        return np.stack(
            [
                np.bincount(indices.ravel(), minlength=len(self.ngrams))
                for indices in occurrences
            ],
            axis=1,
        )

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the count of each token's n-gram within that token's document."""
        _, inverse, counts = np.unique(
            self.doc_of * len(self.ngrams) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]


def _encode_count_pairs(counts: np.ndarray) -> np.ndarray:
    """Encode each of a block's (target, background) count pairs as one small integer. Assumes target <= background."""
    return counts[:, 1] ** 2 + counts[:, 0]


def _decode_count_pairs(encoded: np.ndarray) -> np.ndarray:
    background = np.sqrt(encoded).astype(np.int64)
    return np.stack([encoded - background**2, background], axis=1)


def _aggregate_ngram_counts(blocks: DataFrame, stats: _CorpusStats) -> DataFrame:
    """Return (block, shard, totals) rows with the corpus-wide counts of each block's n-grams in each shard."""

    def count_ngrams(row: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        block = _Block(row, stats)
        return block.shards, block.ngrams, _encode_count_pairs(block.counts())

    def sum_shard_counts(requests: pa.Table) -> pa.Table:
        ngrams, bounds = decode_deltas(requests["hashes"])
        counts = _decode_count_pairs(decode_varints(requests["counts"]))
        _, inverse = np.unique(ngrams, return_inverse=True)
        totals = np.stack(
            [
                np.bincount(inverse, column).astype(np.int64)[inverse]
                for column in counts.T
            ],
            axis=1,
        )
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "totals": encode_varints(totals.ravel(), 2 * bounds),
            }
        )

    return (
        _build_shard_requests(blocks, count_ngrams)
        .groupBy("shard")
        .applyInArrow(sum_shard_counts, "block long, shard long, totals binary")
    )


def _score_documents(
    blocks: DataFrame, totals: DataFrame, stats: _CorpusStats
) -> DataFrame:
    def score_block(row: pa.Table, shard_totals: pa.Table) -> pa.Table:
        block = _Block(row, stats)
        counts = decode_varints(shard_totals.sort_by("shard")["totals"]).reshape(-1, 2)
        in_doc_counts = [
            block.own_counts(ngram_indices) for ngram_indices in block.slots
        ]
        columns = {
            name: block.docs.field(name) for name in (*KEY, "in_target", "n_tokens")
        }
        for model, name in enumerate(("target_bits", "background_bits")):
            bits = run_sums(
                _compute_token_losses(
                    block, counts[:, model], in_doc_counts, model, stats
                ),
                block.bounds,
                np.float64,
            )
            columns[name] = pa.array(
                bits / np.maximum(block.lengths, 1), mask=block.lengths == 0
            )
        return pa.table(columns)

    schema = f"{KEY_COLUMNS}, in_target boolean, n_tokens long, target_bits double, background_bits double"
    losses = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return losses.withColumn("score", F.col("target_bits") - F.col("background_bits"))


def _compute_token_losses(
    block: _Block,
    counts: np.ndarray,
    in_doc_counts: list[np.ndarray],
    model: int,
    stats: _CorpusStats,
) -> np.ndarray:
    """Return each token's loss in bits under the target (0) or background (1) model, leaving out its own document."""
    in_model = block.in_target | bool(model)
    scale = stats.n_tokens[0] / max(stats.n_tokens[model], 1)
    prior = stats.settings.prior
    history_counts = stats.n_tokens[model] - in_model * block.lengths[block.doc_of]
    probabilities = 1 / stats.n_ids
    for order, (ngram_indices, in_doc_count) in enumerate(
        zip(block.slots, in_doc_counts)
    ):
        ngram_counts = np.maximum(
            counts[ngram_indices].astype(np.float64) - in_model * in_doc_count, 0
        )
        # Unigrams use add-one (Laplace) smoothing.
        weight = prior if order else stats.n_ids
        probabilities = (scale * ngram_counts + weight * probabilities) / (
            scale * history_counts + weight
        )
        history_counts = np.where(
            block.is_first, stats.n_texts[model] - in_model, np.roll(ngram_counts, 1)
        )
    return -np.log2(probabilities)
