"""NumPy kernels that build parity sketches of shingle sets for the Jaccard join.

Each shingle is XORed into one 64-bit cell of a sketch. Shingles shared by two sets cancel out, so the Hamming
distance between their sketches (the number of differing cells) is at most the size of their symmetric
difference. Sets are bucketed by size into *bands*, and all sketches in a band have the same length. A set near
the lower bound of its band is also sketched for the band below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from emberline.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_starts,
    run_sums,
)

# Maximum set size in band 0. The limit doubles with each subsequent band.
FIRST_BAND_SIZE = 64

# Sketch cells per shingle by which matching sets in a band can differ. The extra cells let
# a set skip cells that it shares with many other sets, such as those from boilerplate.
CELLS_PER_DIFFERENCE = 1.75

# The low bits of a cell signature encode its band and whether the cell is empty.
BAND_MASK = 0x3F
EMPTY_FLAG = 0x40

# Length in 64-bit words of the compact sketch, which uses one bit per cell.
PARITY_WORDS = 16


@dataclass(frozen=True)
class JaccardSettings:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "expected a positive shingle_words and 50 <= percent <= 100"
            )

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch; set `t` is `shingles[bounds[t]:bounds[t + 1]]`."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingle sets, splitting words on ASCII whitespace and lowercasing A-Z.

        A non-blank text with fewer than `width` words yields a single shingle.
        """
        words = TokenizedTexts(texts, lower=True)
        shingle_starts, hashes = words.shingles(width)
        short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
        word_indices = concat_ranges(
            words.bounds[short_texts], words.counts[short_texts]
        )
        positional_hashes = mix64(
            words.hashes[word_indices] + words.places[word_indices].astype(np.uint64)
        )
        insert_at = np.searchsorted(shingle_starts, words.bounds[short_texts])
        shingle_starts = np.insert(shingle_starts, insert_at, words.bounds[short_texts])
        hashes = np.insert(
            hashes,
            insert_at,
            run_sums(
                positional_hashes,
                lengths_to_bounds(words.counts[short_texts]),
                np.uint64,
            ),
        )
        bounds = np.searchsorted(shingle_starts, words.bounds)
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        is_distinct = run_starts(hashes) | run_starts(words.text_of[shingle_starts])
        return cls(
            hashes[is_distinct], lengths_to_bounds(run_sums(is_distinct, bounds))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def identities(self) -> np.ndarray:
        """Return a content hash of each set."""
        return run_sums(mix64(self.shingles), self.bounds, np.uint64).view(np.int64)

    def parity_bits(self) -> np.ndarray:
        """Return the compact sketches as `PARITY_WORDS` consecutive integers per set. Each shingle flips one bit."""
        n_bits = 64 * PARITY_WORDS
        set_offsets = np.repeat(np.arange(len(self.sizes)) * n_bits, self.sizes)
        bit_indices = set_offsets + (self.shingles.view(np.int64) & (n_bits - 1))
        packed = np.zeros(len(self.sizes) * PARITY_WORDS, np.int64)
        np.bitwise_xor.at(packed, bit_indices >> 6, 1 << (bit_indices & 63))
        return packed

    def sketches(self, settings: JaccardSettings) -> Sketches:
        """Sketch each non-empty set once for every band that could contain a match of equal or smaller size."""
        sizes = self.sizes
        min_band = _assign_bands(-(-sizes * settings.percent // 100))
        max_band = _assign_bands(sizes)
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_indices = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(min_band, n_bands)
        max_sizes = FIRST_BAND_SIZE << bands
        lengths = np.ceil(
            CELLS_PER_DIFFERENCE * (settings.most_differences(max_sizes) + 1)
        ).astype(np.int64)
        max_differences = settings.most_differences(
            np.minimum(sizes[set_indices], max_sizes)
        )

        cell_bounds = lengths_to_bounds(lengths)
        n_shingles = sizes[set_indices]
        shingles = self.shingles[concat_ranges(self.bounds[set_indices], n_shingles)]
        cell_offsets = (
            (shingles >> np.uint64(32)).view(np.int64) * np.repeat(lengths, n_shingles)
        ) >> 32
        cells = np.zeros(cell_bounds[-1], np.uint64)
        np.bitwise_xor.at(
            cells, np.repeat(cell_bounds[:-1], n_shingles) + cell_offsets, shingles
        )

        # Empty cells are identical across sets, so emit them only when too few cells are filled to guarantee a match.
        is_empty = cells == 0
        n_filled = run_sums(~is_empty, cell_bounds)
        is_emitted = ~is_empty | np.repeat(n_filled <= max_differences, lengths)
        positional_hashes = mix64(
            cells
            + concat_ranges(np.ones_like(lengths), lengths).astype(np.uint64)
            * GOLDEN_GAMMA
        ).view(np.int64)
        signatures = (
            positional_hashes & ~(BAND_MASK | EMPTY_FLAG)
            | np.repeat(bands, lengths)
            | is_empty * EMPTY_FLAG
        )
        return Sketches(
            set_indices,
            bands,
            max_differences,
            n_filled,
            signatures[is_emitted],
            lengths_to_bounds(run_sums(is_emitted, cell_bounds)),
        )


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches. Sketch `s` belongs to set `set_of[s]` and has cells `signatures[bounds[s]:bounds[s + 1]]`.

    Equal signatures indicate equal content at the same position in the same band. A matching set in that band
    differs in at most `differences[s]` cells. `n_filled[s]` is the number of non-empty cells.
    """

    set_of: np.ndarray
    bands: np.ndarray
    differences: np.ndarray
    n_filled: np.ndarray
    signatures: np.ndarray
    bounds: np.ndarray


def _assign_bands(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(FIRST_BAND_SIZE << np.arange(40), sizes)
