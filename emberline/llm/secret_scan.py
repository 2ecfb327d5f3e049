"""Detect credentials in text using three regex rules, plus a conditional random field (CRF) for what they miss.

The CRF assigns a BIO (begin, inside, outside) tag to every token. Its features are the token shape, the
surrounding words and punctuation, and the file type. This lets it distinguish a bearer token from a checksum and
detect private keys that span multiple lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from pathlib import PurePosixPath
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from emberline.llm.frames import WorkerCachedModel, select_keyed_texts
from emberline.llm.spans import (
    Span,
    build_coverage_mask,
    scan_texts,
    collect_training_sample,
)
from emberline.llm.words import (
    NON_ASCII,
    DIGITS,
    GOLDEN_GAMMA,
    LOWER_CASE,
    UPPER_CASE,
    TokenizedTexts,
    byte_class,
    hash_spans,
    mix64,
    run_sums,
)

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "secret"

# Patterns for a value assigned to a credential-like name, a cloud access key ID, and a long hexadecimal string.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED_CHARS = 12

_TOKEN = byte_class(DIGITS + LOWER_CASE + UPPER_CASE + NON_ASCII + b"_+/-")
_ASSIGNMENT_OPERATOR = byte_class(b"=:")
_CLASSES = (LOWER_CASE, UPPER_CASE, DIGITS, b"_-", b"+/", NON_ASCII)
_CLASS_BIT = bytes(
    sum((code in members) << bit for bit, members in enumerate(_CLASSES))
    for code in range(256)
)
_NOT_HEX = byte_class(LOWER_CASE[6:] + UPPER_CASE[6:])
_LENGTH_BIN_EDGES = np.array([3, 6, 9, 12, 16, 20, 28, 36, 48])

# A file is treated as config or code if its ratio of "=" and ":" characters to tokens exceeds this threshold.
CONFIG_RATIO_THRESHOLD = 0.15


@dataclass(frozen=True)
class SecretTagger:
    """Sequence tagger that detects secrets with a trained CRF."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls, examples: DataFrame, sample_rows: int = 4000, seed: int = 42
    ) -> SecretTagger:
        """Train on at most `sample_rows` short passages with columns `text`, `spans` and an optional file `path`."""
        sample = collect_training_sample(examples, sample_rows, seed)
        tokens = TokenizedTexts(sample["text"].combine_chunks(), _TOKEN)
        starts, _ = _get_token_offsets(tokens, np.arange(len(tokens)))
        tags = np.full(len(tokens), OUTSIDE)
        for first, stop, spans in zip(
            tokens.bounds, tokens.bounds[1:], sample["spans"].to_pylist()
        ):
            for span in spans:
                token_indices = first + np.flatnonzero(
                    (starts[first:stop] >= span["start"])
                    & (starts[first:stop] < span["end"])
                )
                tags[token_indices], tags[token_indices[:1]] = INSIDE, BEGIN
        return cls(
            ChainCrf.fit(
                _extract_features(tokens, sample["path"].to_pylist()),
                tags,
                tokens.bounds,
            )
        )

    def tag(self, texts: pa.Array, paths: list[str | None]) -> list[list[Span]]:
        """Return the predicted secret spans per text, merging each BEGIN token with the INSIDE tokens after it."""
        tokens = TokenizedTexts(texts, _TOKEN)
        tags = self.crf.decode(
            self.crf.emissions(_extract_features(tokens, paths)), tokens.bounds
        )
        spans_by_text: list[list[Span]] = [[] for _ in paths]
        tagged_indices = np.flatnonzero(tags)
        for token_idx, start, end in zip(
            tagged_indices, *_get_token_offsets(tokens, tagged_indices)
        ):
            spans = spans_by_text[tokens.text_of[token_idx]]
            if tags[token_idx] == INSIDE and spans and tags[token_idx - 1] != OUTSIDE:
                start = spans.pop().start
            spans.append(Span(MODEL_KIND, int(start), int(end), by_rule=False))
        return spans_by_text


def find_rule_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches. Assignment spans include both name and value."""
    assignments = ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    return [
        *(
            Span("assign", *match.span())
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_CHARS
        ),
        *(Span("access", *match.span()) for match in ACCESS_KEY.finditer(text)),
        *(Span("hex", *match.span()) for match in HEX_STRING.finditer(text)),
    ]


def detect_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    path: Column | None = None,
    redact: bool = False,
) -> DataFrame:
    """Return each input row's key, secret `spans` (kind, start, end, by_rule) and, if `redact`, `redacted` text.

    Offsets are in code points, end exclusive. Spans are sorted by start, then kind. All rule matches are included,
    as are predicted spans that they do not fully cover. `path` is each document's file path, if known.
    Null or empty texts have no spans. Rows are scanned independently, with no shuffle.
    """
    cached_tagger = WorkerCachedModel(docs.sparkSession, tagger)
    kind_order = (*RULE_KINDS, MODEL_KIND).index

    def find_spans(batch: pa.RecordBatch) -> list[list[Span]]:
        spans_by_text = []
        for text, predicted in zip(
            batch["text"].to_pylist(),
            cached_tagger.value.tag(batch["text"], batch["path"].to_pylist()),
        ):
            spans = find_rule_spans(text)
            if predicted:
                covered = build_coverage_mask(len(text), spans)
                spans += [
                    span
                    for span in predicted
                    if not all(covered[span.start : span.end])
                ]
            spans_by_text.append(
                sorted(spans, key=lambda span: (span.start, kind_order(span.kind)))
            )
        return spans_by_text

    return scan_texts(
        select_keyed_texts(
            docs, (F.lit(None) if path is None else path).cast("string").alias("path")
        ),
        find_spans,
        redact,
    )


def _get_token_offsets(
    tokens: TokenizedTexts, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of the tokens at `indices`, relative to their texts."""
    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.content, np.uint8) & 0xC0 == 0x80
    )
    to_char_offsets = lambda offsets: offsets - np.searchsorted(
        continuation_offsets, offsets
    )
    text_starts = to_char_offsets(tokens.text_bounds[tokens.text_of[indices]])
    return (
        to_char_offsets(tokens.starts[indices]) - text_starts,
        to_char_offsets(tokens.ends[indices]) - text_starts,
    )


def _encode_token_shapes(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return coarse (character classes, length) and fine (plus class transition rate, hex flag) token shape codes."""
    classes = np.frombuffer(tokens.content.translate(_CLASS_BIT), np.uint8)
    token_bounds = np.append(tokens.starts, len(classes))
    lengths = tokens.ends - tokens.starts
    class_mask = (
        np.bitwise_or.reduceat(classes, tokens.starts).astype(np.int64)
        if len(tokens)
        else lengths
    )
    transitions = np.append(
        False, (classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0)
    )
    transition_bin = np.minimum(
        5 * run_sums(transitions, token_bounds, np.int32) // lengths, 2
    )
    is_hex = run_sums(tokens.marked(_NOT_HEX), token_bounds, np.int32) == 0
    length_bin = np.searchsorted(_LENGTH_BIN_EDGES, lengths, side="right")
    coarse = class_mask * 4 + length_bin // 3
    return coarse.astype(np.uint64), (
        ((class_mask * 16 + length_bin) * 4 + transition_bin) * 2 + is_hex
    ).astype(np.uint64)


def _extract_features(tokens: TokenizedTexts, paths: list[str | None]) -> np.ndarray:
    """Return hashed features with one row per feature template and one column per token."""
    lowercased = tokens.content.lower()
    starts = tokens.starts
    ends = tokens.ends
    text_starts = tokens.text_bounds[tokens.text_of]
    text_ends = tokens.text_bounds[tokens.text_of + 1]
    remaining = tokens.counts[tokens.text_of] - tokens.places

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        in_bounds = tokens.places >= -offset if offset < 0 else remaining > offset
        return np.where(in_bounds, np.roll(values, -offset), values.dtype.type(0))

    word = hash_spans(lowercased, starts, ends)
    suffix = hash_spans(lowercased, np.maximum(starts, ends - 5), ends)
    prefix = hash_spans(tokens.content, starts, np.minimum(ends, starts + 3))
    sep_before = hash_spans(
        lowercased,
        np.maximum(shift(ends, -1), np.maximum(text_starts, starts - 4)),
        starts,
    )
    sep_after = hash_spans(
        lowercased,
        ends,
        np.minimum(np.where(remaining > 1, shift(starts, 1), text_ends), ends + 2),
    )
    coarse, fine = _encode_token_shapes(tokens)
    is_config = (
        run_sums(tokens.marked(_ASSIGNMENT_OPERATOR), tokens.text_bounds)
        > CONFIG_RATIO_THRESHOLD * tokens.counts
    )
    extensions = np.array(
        [crc32(PurePosixPath(path or "").suffix.lower().encode()) for path in paths],
        np.uint64,
    )
    templates = [
        (coarse,),
        (fine,),
        (word,),
        (prefix, coarse),
        (sep_before,),
        (sep_before, coarse),
        (sep_after, coarse),
        (shift(suffix, -1),),
        (shift(suffix, -1), sep_before),
        (shift(suffix, -2), shift(word, -1)),
        (shift(word, 1),),
        (shift(coarse, -1), coarse, sep_before),
        (is_config[tokens.text_of].astype(np.uint64), coarse),
        (extensions[tokens.text_of],),
    ]
    features = np.empty((len(templates), len(tokens)), np.uint64)
    for row, seed, parts in zip(
        features, mix64(np.arange(1, len(templates) + 1, dtype=np.uint64)), templates
    ):
        row[:] = seed
        for part in parts:
            row *= GOLDEN_GAMMA
            row += part
    return features
