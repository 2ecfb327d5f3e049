"""Batch text tokenization using a pretrained Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberline.llm.frames import WorkerCachedModel
from emberline.llm.words import (
    TokenizedTexts,
    lengths_to_bounds,
    concat_ranges,
    run_sums,
)

# Each worker caches token IDs for this many words (about 70 MB) before clearing its cache.
CACHE_WORDS = 3_000_000

# Approximate batch size in characters. The tokenizer needs on the order of a hundred bytes per character.
ENCODE_CHARS = 25_000

_SPACING_PROBE = "It's a  test,\tof\r\nspacing:\v12 3\f(and) é ́x. \n\n The end "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> WorkerCachedModel:
    """Broadcast an `Encoder` for the tokenizer file at `path` (a few MB), so executors need no local copy."""
    return WorkerCachedModel(spark, Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Encodes texts as token IDs without adding special tokens.

    If the tokenizer discards whitespace, a text's token IDs are the concatenated IDs of its words. Each distinct word
    is then encoded once per worker and cached, which is many times faster and gives the same result.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets of each text. Null texts produce no tokens."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            token_ids, token_counts = self._encode_each(texts.fill_null("").to_pylist())
            return token_ids, lengths_to_bounds(token_counts)
        words = TokenizedTexts(texts)
        dict_encoded = pa.array(words.hashes).dictionary_encode()
        unique_hashes = dict_encoded.dictionary.to_numpy()
        inverse = dict_encoded.indices.to_numpy()
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse] = np.arange(len(words))
        order = np.argsort(unique_hashes)
        entries = np.empty(len(unique_hashes), np.int64)
        entries[order] = self._entries(unique_hashes[order], words, word_indices[order])
        starts = self._id_bounds[entries]
        token_counts = (self._id_bounds[entries + 1] - starts)[inverse]
        return self._ids[
            concat_ranges(starts[inverse], token_counts)
        ], lengths_to_bounds(run_sums(token_counts, words.bounds))

    def _load(self) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer, self._definition = Tokenizer.from_str(self._definition), None
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab_size(), 2**16) - 1
        )
        self._forget()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._encode_each(parts)[0]
            for parts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._by_word = np.array_equal(full_text_ids, per_word_ids)

    def _forget(self) -> None:
        self._known, self._entry_of = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._id_bounds = np.empty(0, self._id_type), np.zeros(1, np.int32)

    def _entries(
        self, hashes: np.ndarray, words: TokenizedTexts, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return cache entry indices for the sorted, distinct `hashes`, encoding and caching any misses."""
        if len(self._known) > CACHE_WORDS or len(self._ids) > 4 * CACHE_WORDS:
            self._forget()
        positions = np.searchsorted(self._known, hashes)
        is_cached = positions < len(self._known)
        is_cached[is_cached] = self._known[positions[is_cached]] == hashes[is_cached]
        token_ids, token_counts = self._encode_each(
            words.strings(word_indices[~is_cached]).to_pylist()
        )
        entries = np.empty(len(hashes), np.int32)
        entries[is_cached], entries[~is_cached] = self._entry_of[
            positions[is_cached]
        ], len(self._known) + np.arange(len(token_counts))
        self._id_bounds = np.concatenate(
            [self._id_bounds, len(self._ids) + np.cumsum(token_counts)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, token_ids])
        self._known = np.insert(self._known, positions[~is_cached], hashes[~is_cached])
        self._entry_of = np.insert(
            self._entry_of, positions[~is_cached], entries[~is_cached]
        )
        return entries

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batch_ids = np.cumsum([len(text) + 16 for text in texts]) // ENCODE_CHARS
        batch_bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        id_lists = []
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts[start:end], add_special_tokens=False
                )
            ]
        token_ids = pa.array(id_lists, pa.list_(pa.from_numpy_dtype(self._id_type)))
        return token_ids.values.to_numpy(), np.diff(token_ids.offsets.to_numpy())
