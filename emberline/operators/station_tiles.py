"""Spatially partitioned nearest-station join for station tables too large for a single task.

Stations are partitioned into tiles of roughly equal size. Each query point is searched in its home tile first,
which bounds the search radius, and then in the few other tiles within that radius.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.draws import draw
from emberline.operators.station_index import (
    NEAREST_TYPE,
    BoundingBoxTree,
    StationIndex,
    to_list_array,
    kd_partition,
    chord_upper_bound,
    unit_vectors,
)
from emberline.schema import SEED
from emberline.support.workspace import materialize, materialized

PLACES_PER_TASK = 500_000

# Allow at most 32,768 tiles to limit the size of the sample, the bounding box tree and all per-tile tables.
_MAX_DEPTH = 15
_SAMPLES_PER_TILE = 32


def _home_tile(tree: BoundingBoxTree) -> Column:
    @F.arrow_udf("bigint")
    def find_home_tile(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return pa.array(tree.home_leaves(unit_vectors(lat.to_numpy(), lon.to_numpy())))

    return find_home_tile("lat", "lon")


def _other_tiles(tree: BoundingBoxTree, radius_km: Column, count: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def find_other_tiles(
        lat: pa.Array, lon: pa.Array, home_tiles: pa.Array, radii_km: pa.Array
    ) -> pa.Array:
        points = unit_vectors(lat.to_numpy(), lon.to_numpy())
        batches = tree.other_leaves_within(
            points, home_tiles.to_numpy(), chord_upper_bound(radii_km.to_numpy()), count
        )
        _, query_idx, tiles = zip(*batches)
        return to_list_array(
            np.concatenate(tiles),
            np.bincount(np.concatenate(query_idx), minlength=len(points)),
        )

    return find_other_tiles("lat", "lon", "_tile", radius_km)


@dataclass(frozen=True)
class StationTiles:
    """Materialized stations with their `_tile` assignments, and the bounding box tree over the tiles."""

    stations: DataFrame
    tree: BoundingBoxTree

    @classmethod
    def build(cls, valid_stations: DataFrame, stations_per_tile: int) -> StationTiles:
        """Derive tile boundaries from a random sample, then assign every station to a tile."""
        with materialized(valid_stations, "stations") as stations:
            total = stations.count()
            depth = min(
                ((total - 1) // stations_per_tile).bit_length(),
                total.bit_length() - 1,
                _MAX_DEPTH,
            )
            sample = (
                stations.orderBy(draw(["station_id"], SEED, "tiles"))
                .limit(_SAMPLES_PER_TILE << depth)
                .toArrow()
            )
            points = unit_vectors(sample["lat"].to_numpy(), sample["lon"].to_numpy())
            order, offsets = kd_partition(points, depth)
            sampled_tree = BoundingBoxTree.around(points[order], offsets)
            tiled = materialize(
                stations.withColumn("_tile", _home_tile(sampled_tree)), "station-tiles"
            )

        lat, lon = "radians(lat)", "radians(lon)"
        axes = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
        bbox_aggs = [
            F.expr(f"{function}({axis})")
            for function in ("min", "max")
            for axis in axes
        ]
        low = np.full((2**depth, 3), np.inf)
        high = np.full((2**depth, 3), -np.inf)
        sizes = np.zeros(2**depth, int)
        for tile, size, *bbox in (
            tiled.groupBy("_tile").agg(F.count("*"), *bbox_aggs).collect()
        ):
            low[tile], high[tile], sizes[tile] = bbox[:3], bbox[3:], size
        return cls(tiled, BoundingBoxTree(low, high, sizes))

    def search(
        self, queries: DataFrame, key: str, count: int, queries_per_task: int
    ) -> DataFrame:
        """Add the `nearest` stations to each query row. Rows must have valid coordinates and a unique `key`."""
        radius_km = f"coalesce(get(nearest, {count - 1}).distance_km, double('inf'))"
        with materialized(
            queries.withColumn("_tile", _home_tile(self.tree)), "places"
        ) as tiled_queries:
            home_matches = self._visit(tiled_queries, key, count, queries_per_task)
            other_tiles = _other_tiles(self.tree, F.expr(radius_km), count)
            home_matches = materialize(
                home_matches.withColumn("_others", other_tiles), "nearest"
            )

        boundary_rows = home_matches.filter("size(_others) > 0")
        cross_tile_queries = boundary_rows.select(
            key, "lat", "lon", F.explode("_others").alias("_tile")
        )
        cross_tile_matches = (
            self._visit(cross_tile_queries, key, count, queries_per_task)
            .groupBy(key)
            .agg(F.flatten(F.collect_list("nearest")).alias("_elsewhere"))
        )
        merged_nearest = F.slice(
            F.sort_array(F.concat("nearest", "_elsewhere")), 1, count
        )
        merged = (
            boundary_rows.join(cross_tile_matches, key)
            .withColumn("nearest", merged_nearest)
            .drop("_elsewhere")
        )
        return (
            home_matches.filter("size(_others) = 0")
            .unionByName(merged)
            .drop("_tile", "_others")
        )

    def _visit(
        self, queries: DataFrame, key: str, count: int, queries_per_task: int
    ) -> DataFrame:
        """Add the `nearest` stations within each row's `_tile`. Skewed tiles are salted and replicated across tasks."""

        def search_tile(tile_queries: pa.Table, stations: pa.Table) -> pa.Table:
            index = StationIndex(stations, count)
            return tile_queries.append_column(
                "nearest", index.nearest_lists(tile_queries["lat"], tile_queries["lon"])
            )

        salt_counts = F.broadcast(
            queries.groupBy("_tile").agg(
                F.ceil(F.count("*") / queries_per_task).alias("_shares")
            )
        )
        salted_queries = queries.join(salt_counts, "_tile").withColumn(
            "_share", F.pmod(F.xxhash64(key), "_shares")
        )
        replicated_stations = self.stations.join(salt_counts, "_tile").selectExpr(
            "_tile AS _copy_of",
            "explode(sequence(0, _shares - 1)) AS _copy_no",
            "station_id",
            "lat",
            "lon",
        )
        schema = salted_queries.withColumn(
            "nearest", F.lit(None).cast(NEAREST_TYPE)
        ).schema.toNullable()
        groups = salted_queries.groupBy("_tile", "_share").cogroup(
            replicated_stations.groupBy("_copy_of", "_copy_no")
        )
        return groups.applyInArrow(search_tile, schema).drop("_share", "_shares")
