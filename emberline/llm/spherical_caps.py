"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches unit vectors whose inner product with it meets a threshold, the cap height.
Similar vectors tend to match the same filters. The billions of directions are never materialized: after a random
rotation, each consists of one codeword per block of coordinates. The inner product then decomposes into a sum over
blocks, so all matching directions can be list-decoded block by block, in time proportional to the number of matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from emberline.llm.words import GOLDEN_GAMMA, mix64, concat_ranges

# Shorter vectors are zero-padded so that their blocks remain nearly equal in length.
MIN_DIMENSIONS = 64
MAX_BLOCKS, MAX_WORDS = 5, 256


@dataclass(frozen=True)
class CapSettings:
    """Filter settings for pairs with cosine similarity of at least `min_cosine`, using `codes` independent codes.

    A vector matches `filters_per_code` filters per code on average. Higher `sharpness` gives more, smaller caps,
    which reduces false positives but requires more codes. It is measured in standard deviations: at 0.67, a vector
    matches half the filters of a neighbour at `min_cosine`. With the defaults, over 99.5% of pairs at exactly
    `min_cosine` share a filter, and recall is higher for more similar pairs.
    """

    min_cosine: float = 0.98
    codes: int = 24
    filters_per_code: float = 1.0
    sharpness: float = 0.65
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError("min_cosine must lie between 0 and 1")
        if self.codes < 1 or self.filters_per_code <= 0 or self.sharpness <= 0:
            raise ValueError("codes, filters_per_code and sharpness must be positive")


class CapFilters:
    """Filters for vectors of a fixed dimension. Deterministic given the settings, so each task builds its own copy."""

    def __init__(self, dimensions: int, settings: CapSettings):
        # For a pair at min_cosine with one vector on a cap boundary, sharpness is the other's distance from that
        # boundary in standard deviations.
        slope = settings.sharpness / math.tan(math.acos(settings.min_cosine) / 2)
        padded_dims = max(dimensions, MIN_DIMENSIONS)
        heights, volumes = _cap_volumes(padded_dims)
        target_filters = settings.filters_per_code / np.interp(
            slope / math.hypot(slope, math.sqrt(padded_dims)), heights, volumes
        )
        self.n_blocks = min(
            max(math.ceil(math.log(target_filters, MAX_WORDS)), 1), MAX_BLOCKS
        )
        self.n_words = min(math.ceil(target_filters ** (1 / self.n_blocks)), MAX_WORDS)

        block_size = math.ceil(padded_dims / self.n_blocks)
        heights, volumes = _cap_volumes(block_size * self.n_blocks)
        self.height = np.interp(
            -settings.filters_per_code / self.n_words**self.n_blocks, -volumes, heights
        )
        rng = np.random.default_rng([settings.seed, dimensions])
        self.words = [
            self._random_code(rng, dimensions, block_size)
            for _ in range(settings.codes)
        ]

    def _random_code(
        self, rng: np.random.Generator, dimensions: int, block_size: int
    ) -> np.ndarray:
        """Generate a (block, codeword, coordinate) codebook in input space. One codeword per block sums to a direction."""
        rotation = np.linalg.qr(
            rng.normal(size=(self.n_blocks * block_size, dimensions))
        )[0]
        codebook = rng.normal(size=(self.n_blocks, self.n_words, block_size))
        codebook /= np.linalg.norm(codebook, axis=2, keepdims=True) * math.sqrt(
            self.n_blocks
        )
        return (
            codebook @ rotation.reshape(self.n_blocks, block_size, dimensions)
        ).astype(np.float32)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter ID of every match for a matrix of unit vectors, sorted by row."""
        matches = [
            self.decode_one(vectors.astype(np.float32), codebook)
            for codebook in self.words
        ]
        rows = np.concatenate([rows for rows, _ in matches])
        filter_ids = np.concatenate(
            [
                directions * len(matches) + code
                for code, (_, directions) in enumerate(matches)
            ]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], mix64(filter_ids[order].astype(np.uint64) + GOLDEN_GAMMA)

    def decode_one(
        self, vectors: np.ndarray, codebook: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and matching directions for one code, with codeword indices as base-`n_words` digits.

        The best codeword in each block gives a row's maximum inner product. Its margin over the cap height is the
        row's slack, which any other codeword partly consumes, so every retained candidate leads to a match.
        A row outside all caps is assigned its nearest direction; otherwise its near-duplicates would miss it.
        """
        products = (vectors @ codebook.reshape(-1, vectors.shape[1]).T).reshape(
            len(vectors), self.n_blocks, self.n_words
        )
        max_products = products.max(axis=2)
        slack = np.maximum(max_products.sum(axis=1, dtype=np.float64) - self.height, 0)
        rows = np.arange(len(vectors))
        remaining_slack = slack
        directions = np.zeros(len(vectors), np.int64)
        for block in range(self.n_blocks):
            costs = max_products[:, block, None] - products[:, block]
            candidate_rows, candidate_codewords = np.nonzero(costs <= slack[:, None])
            # Costs are below 2, so a single composite key sorts candidates by row, then by ascending cost.
            sort_keys = (
                4.0 * candidate_rows + costs[candidate_rows, candidate_codewords]
            )
            order = np.argsort(sort_keys)
            starts = np.searchsorted(candidate_rows, rows)
            counts = (
                np.searchsorted(sort_keys[order], 4.0 * rows + remaining_slack, "right")
                - starts
            )
            selected_codewords = candidate_codewords[
                order[concat_ranges(starts, counts)]
            ]
            rows = np.repeat(rows, counts)
            remaining_slack = np.maximum(
                np.repeat(remaining_slack, counts) - costs[rows, selected_codewords], 0
            )
            directions = (
                np.repeat(directions, counts) * self.n_words + selected_codewords
            )
        return rows, directions


def _cap_volumes(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending heights and the fraction of the unit sphere above each."""
    heights = np.linspace(-1, 1, 2**16)
    tail_mass = np.cumsum(((1 - heights**2) ** ((dimensions - 3) / 2))[::-1])[::-1]
    return heights, np.maximum(tail_mass / tail_mass[0], 1e-300)
