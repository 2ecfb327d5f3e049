"""Vectorized word tokenization, hashing and binary encoding with NumPy, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this many bytes to bound task memory and make good use of the CPU cache.
CHUNK_BYTES = 2**20


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps `members` to 1 and all other bytes to 0."""
    return bytes(code in members for code in range(256))


def all_bytes_but(excluded: bytes) -> bytes:
    """Return all byte values that are not in `excluded`."""
    return bytes(code for code in range(256) if code not in excluded)


DIGITS = b"0123456789"
LOWER_CASE = b"abcdefghijklmnopqrstuvwxyz"
UPPER_CASE = LOWER_CASE.upper()
NON_ASCII = bytes(range(128, 256))

# Byte classes that define a word: anything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_WHITESPACE = byte_class(all_bytes_but(b" \t\n\v\f\r"))
ALPHANUMERIC = byte_class(DIGITS + LOWER_CASE + UPPER_CASE + NON_ASCII)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

DELTA_ENCODED_SCHEMA = "struct<steps: binary, low: binary>"
_RAW_BYTES = 5


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between each pair of adjacent bounds. The last bound must equal `len(values)`."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index among the distinct values in `value_set`, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def encode_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each run of values into one binary value, which Spark transfers much faster than an array."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def decode_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_blobs` into values and bounds."""
    blobs = (
        blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    ).cast(pa.large_binary())
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(content[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.dtype.itemsize


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each run of non-negative, mostly small integers into a blob of varints (7 bits per byte, lowest first)."""
    offsets = lengths_to_bounds(
        1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    )
    content = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        content[positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return encode_blobs(content, offsets[bounds])


def decode_varints(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `encode_varints` into a flat array of values."""
    content = decode_blobs(blobs, np.uint8)[0]
    ends = np.flatnonzero(content < 128)
    values = content[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | content[ends[pending] - offset_from_end] & 127
        )
    return values


def encode_deltas(hashes: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
    """Pack ascending runs of 64-bit hashes, storing the low 40 bits as is and delta-encoding the high bits."""
    high = (hashes >> np.uint64(8 * _RAW_BYTES)).astype(np.int64)
    lengths = np.diff(bounds)
    deltas = np.where(
        concat_ranges(np.zeros_like(lengths), lengths) > 0,
        np.diff(high, prepend=0),
        high,
    )
    low = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_RAW_BYTES].ravel()
    return pa.StructArray.from_arrays(
        [encode_varints(deltas, bounds), encode_blobs(low, _RAW_BYTES * bounds)],
        ["steps", "low"],
    )


def decode_deltas(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_deltas` into hashes and bounds."""
    low, bounds = decode_blobs(pc.struct_field(encoded, "low"), np.uint8)
    bounds = bounds // _RAW_BYTES
    prefix_sums = lengths_to_bounds(decode_varints(pc.struct_field(encoded, "steps")))
    high = (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    ).astype(np.uint64)
    padded = np.pad(low.reshape(-1, _RAW_BYTES), ((0, 0), (0, 8 - _RAW_BYTES)))
    return high << np.uint64(8 * _RAW_BYTES) | padded.view("<u8").ravel(), bounds


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices with about `size` bytes in `column`."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 8
        )
        n_slices = max(round(lengths.sum() / size), 1)
        starts = np.flatnonzero(
            run_starts(
                lengths_to_bounds(lengths)[:-1] * n_slices // max(lengths.sum(), 1)
            )
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


class TokenizedTexts:
    """An Arrow array of texts split into words, where a word is a maximal run of bytes in `word_class`.

    Word `i` is `content[starts[i]:ends[i]]`, and text `t` spans words `bounds[t]` to `bounds[t + 1]` (exclusive).
    `lower` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, word_class: bytes = NON_WHITESPACE, lower: bool = False
    ):
        newline_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        content, self.text_bounds = decode_blobs(newline_terminated, np.uint8)
        self.content = content.tobytes().lower() if lower else content.tobytes()
        edges = np.flatnonzero(np.diff(self.marked(word_class), prepend=False))
        self.edges = edges
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def marked(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the content bytes that match a `byte_class` table."""
        return np.frombuffer(self.content.translate(table), bool)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.bounds[self.text_of]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.content, self.starts, self.ends)

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at `word_indices` as an Arrow string array."""
        if not len(word_indices):
            return pa.array([], pa.string())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.content)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self.edges) - 1, buffers
        )
        return words_and_separators.take(2 * word_indices).cast(pa.string())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every `width`-word shingle that lies within a single text."""
        n_windows = max(len(self) - width + 1, 0)
        hashes = self.hashes[:n_windows]
        for offset in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[offset : offset + n_windows]
        start_indices = np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[width - 1 : width - 1 + n_windows]
        )
        return start_indices, mix64(hashes[start_indices])

    def keyed_by_text(
        self, hashes: np.ndarray, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Salt the `hashes` for `word_indices` with their text index, so they only match within the same text."""
        return hashes + self.text_of[word_indices].astype(np.uint64) * GOLDEN_GAMMA


def hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `content[start:end]`, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    blocks = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += run_sums(
        mix64(mix64(blocks) + offsets.astype(np.uint64)),
        lengths_to_bounds(n_extra_blocks),
        np.uint64,
    )
    return mix64(hashes)
