"""In-memory k-nearest-neighbour search over a single task's stations, for batches of query points.

Coordinates are converted to unit vectors, so the poles and the antimeridian need no special handling. Bounding
boxes prune most stations, and the remaining candidates are ranked by great-circle distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

EARTH_RADIUS_KM = 6371.0
NEAREST_TYPE = "array<struct<distance_km: double, station_id: bigint>>"

# Distances in km are rounded to this many decimal places so that floating-point error cannot break a true tie.
_DISTANCE_DECIMALS = 10
_CHORD_MARGIN = 1e-9
_MAX_PAIRS = 2**17
_EXPECTED_PAIRS_PER_POINT = 10


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert latitudes and longitudes to unit vectors, with one (x, y, z) row per point."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def great_circle_km(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Compute haversine distances in kilometres."""
    lat_term = np.sin(np.radians(lat_b - lat_a) / 2)
    lon_term = np.sin(np.radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term**2
        + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * lon_term**2
    )
    return np.round(
        2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1))),
        _DISTANCE_DECIMALS,
    )


def chord_upper_bound(distance_km: np.ndarray) -> np.ndarray:
    """Return an upper bound on the unit-sphere chord length for a great-circle distance."""
    return (
        2 * np.sin(np.minimum(distance_km / EARTH_RADIUS_KM, np.pi) / 2) + _CHORD_MARGIN
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def kd_partition(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Bisect the points `depth` times along each node's widest axis; return their order and the leaf offsets."""
    order = positions = np.arange(len(points))
    for level in range(depth + 1):
        nodes = (positions << level) // len(points)
        offsets = np.searchsorted(nodes, np.arange(2**level))
        if level < depth:
            ordered = points[order]
            axes = (
                np.maximum.reduceat(ordered, offsets)
                - np.minimum.reduceat(ordered, offsets)
            ).argmax(axis=1)
            order = order[np.lexsort((ordered[positions, axes[nodes]], nodes))]
    return order, offsets


class BoundingBoxTree:
    """A binary tree of bounding boxes and their point counts. The number of leaves must be a power of two.

    An empty box has inverted bounds: `low` is +inf and `high` is -inf.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, sizes: np.ndarray):
        self._levels = []
        while len(low) > 1:
            self._levels.insert(0, (low, high, sizes))
            low = np.minimum(low[0::2], low[1::2])
            high = np.maximum(high[0::2], high[1::2])
            sizes = sizes[0::2] + sizes[1::2]

    @classmethod
    def around(cls, ordered_points: np.ndarray, offsets: np.ndarray) -> BoundingBoxTree:
        """Build a tree from points ordered by `kd_partition` and their leaf offsets."""
        sizes = np.diff(offsets, append=len(ordered_points))
        return cls(
            np.minimum.reduceat(ordered_points, offsets),
            np.maximum.reduceat(ordered_points, offsets),
            sizes,
        )

    def _squared_gaps(
        self, level: int, nodes: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        low, high, _ = self._levels[level]
        deltas = np.maximum(
            np.maximum(
                low.take(nodes, axis=0) - points, points - high.take(nodes, axis=0)
            ),
            0,
        )
        return np.einsum("ij,ij->i", deltas, deltas)

    def _sure_reaches(
        self, level: int, nodes: np.ndarray, points: np.ndarray, count: int
    ) -> np.ndarray:
        """Bound each search radius by the box's farthest corner, or infinity if it has fewer than `count` points."""
        low, high, sizes = self._levels[level]
        deltas = np.maximum(
            points - low.take(nodes, axis=0), high.take(nodes, axis=0) - points
        )
        return np.where(
            sizes[nodes] >= count,
            np.sqrt(np.einsum("ij,ij->i", deltas, deltas)) + _CHORD_MARGIN,
            np.inf,
        )

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Find each point's home leaf by greedily descending into the nearer child box."""
        nodes = np.zeros(len(points), np.int64)
        for level in range(len(self._levels)):
            nodes *= 2
            nodes += self._squared_gaps(level, nodes + 1, points) < self._squared_gaps(
                level, nodes, points
            )
        return nodes

    def other_leaves_within(
        self, points: np.ndarray, home_leaves: np.ndarray, radii: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the non-home leaves within each point's search radius that may contain its `count` nearest neighbours.

        Points are processed in order, in batches that fit in memory. Each result contains the batch's point
        indices, followed by its candidate (point, leaf) pairs as two parallel index arrays.
        """
        batch_idx = np.arange(len(points))
        radii = radii.copy()
        stack = [(0, batch_idx, batch_idx, np.zeros_like(batch_idx))]
        while stack:
            level, batch_idx, query_idx, nodes = stack.pop()
            if len(query_idx) > _MAX_PAIRS and len(batch_idx) > 1:
                middle = len(batch_idx) // 2
                split_at = np.searchsorted(query_idx, batch_idx[middle])
                stack.append(
                    (level, batch_idx[middle:], query_idx[split_at:], nodes[split_at:])
                )
                stack.append(
                    (level, batch_idx[:middle], query_idx[:split_at], nodes[:split_at])
                )
            elif level < len(self._levels):
                query_idx = query_idx.repeat(2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
                query_points = points.take(query_idx, axis=0)
                # A poor home leaf gives a loose radius. Tightening it is only worth the cost with many candidate pairs.
                if len(query_idx) > _EXPECTED_PAIRS_PER_POINT * len(batch_idx):
                    np.minimum.at(
                        radii,
                        query_idx,
                        self._sure_reaches(level, nodes, query_points, count),
                    )
                in_radius = (
                    self._squared_gaps(level, nodes, query_points)
                    <= radii[query_idx] ** 2
                )
                stack.append(
                    (level + 1, batch_idx, query_idx[in_radius], nodes[in_radius])
                )
            else:
                is_other_leaf = nodes != home_leaves[query_idx]
                yield batch_idx, query_idx[is_other_leaf], nodes[is_other_leaf]


class StationIndex:
    """A spatial index for finding the `count` nearest stations."""

    def __init__(self, stations: pa.Table, count: int):
        stations = stations.sort_by("station_id")
        self._ids, self._lat, self._lon = (
            stations[name].to_numpy() for name in ("station_id", "lat", "lon")
        )
        self.count = min(count, len(self._ids))
        if not self.count:
            return
        points = unit_vectors(self._lat, self._lon)
        order, offsets = kd_partition(
            points, depth=(len(points) // self.count).bit_length() - 1
        )
        self._tree = BoundingBoxTree.around(points[order], offsets)
        # Store the leaves as equal-length rows, padded with points at infinity.
        sizes = np.diff(offsets, append=len(points))
        slots = np.arange(sizes.max())
        self._members = order[np.minimum(offsets[:, None] + slots, len(points) - 1)]
        self._points = np.where(
            (slots < sizes[:, None])[..., None], points[self._members], np.inf
        )

    def _chords(self, leaves: np.ndarray, points: np.ndarray) -> np.ndarray:
        deltas = self._points.take(leaves, axis=0) - points[:, None]
        return np.sqrt(np.einsum("ijk,ijk->ij", deltas, deltas))

    def _finalists(self, query_idx: np.ndarray, chords: np.ndarray) -> np.ndarray:
        """Return the indices of each query's `count` shortest chords, including ties, ordered by query."""
        # Chord lengths are at most 2, so a single composite key sorts by query and then by chord length.
        keys = 4 * query_idx + chords
        order = np.argsort(keys)
        keys, query_idx = keys[order], query_idx[order]
        kth_idx = np.flatnonzero(np.diff(query_idx, prepend=-1)) + self.count - 1
        return order[keys <= keys[kth_idx][query_idx] + _CHORD_MARGIN]

    def search(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest stations' distances and IDs, one row per query point, sorted by distance and then ID."""
        distances = np.empty((len(lat), self.count))
        ids = np.empty((len(lat), self.count), np.int64)
        if not distances.size:
            return distances, ids
        points = unit_vectors(lat, lon)
        home_leaves = self._tree.home_leaves(points)
        # Every leaf has at least `count` stations, so the home leaf gives an upper bound on the search radius.
        radii = (
            np.sort(self._chords(home_leaves, points), axis=1)[:, self.count - 1]
            + _CHORD_MARGIN
        )
        for batch_idx, query_idx, leaves in self._tree.other_leaves_within(
            points, home_leaves, radii, self.count
        ):
            query_idx = np.concatenate([batch_idx, query_idx])
            leaves = np.concatenate([home_leaves[batch_idx], leaves])
            chords = self._chords(leaves, points[query_idx])
            pairs, slots = np.nonzero(chords <= radii[query_idx, None])
            top_k = self._finalists(
                query_idx[pairs] - batch_idx[0], chords[pairs, slots]
            )
            query_idx = query_idx[pairs[top_k]]
            station_idx = self._members[leaves[pairs[top_k]], slots[top_k]]
            dist_km = great_circle_km(
                lat[query_idx],
                lon[query_idx],
                self._lat[station_idx],
                self._lon[station_idx],
            )
            order = np.lexsort((station_idx, dist_km, query_idx))
            nearest = order[
                np.searchsorted(query_idx, batch_idx)[:, None] + np.arange(self.count)
            ]
            distances[batch_idx], ids[batch_idx] = (
                dist_km[nearest],
                self._ids[station_idx[nearest]],
            )
        return distances, ids

    def nearest_lists(
        self, lat: pa.Array | pa.ChunkedArray, lon: pa.Array | pa.ChunkedArray
    ) -> pa.ListArray:
        """Run `search` for Spark, returning one NEAREST_TYPE list per query point (empty where `lat` is null)."""
        lat, lon = lat.to_numpy(zero_copy_only=False), lon.to_numpy(
            zero_copy_only=False
        )
        is_valid = ~np.isnan(lat)
        columns = [
            result.ravel() for result in self.search(lat[is_valid], lon[is_valid])
        ]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["distance_km", "station_id"]),
            is_valid * self.count,
        )
