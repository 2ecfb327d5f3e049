"""K-nearest-neighbour station search with no distance limit and no cross join.

Stations are broadcast if their count is within a threshold. Otherwise they are partitioned into
spatial tiles, and each location is shuffled to the tiles that may contain its nearest stations.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import has_valid_coordinates
from emberline.operators.station_index import NEAREST_TYPE, StationIndex
from emberline.operators.station_tiles import PLACES_PER_TASK, StationTiles

NEAREST_COUNT = 6

# Corresponds to an index of about 20 MB.
MAX_BROADCAST_STATIONS = 250_000


def with_nearest_stations(
    places: DataFrame,
    key: str,
    stations: DataFrame,
    count: int = NEAREST_COUNT,
    broadcast_stations: int = MAX_BROADCAST_STATIONS,
    places_per_task: int = PLACES_PER_TASK,
) -> DataFrame:
    """Add `nearest`, the distances and ids of the `count` nearest stations with valid coordinates.

    Ties go to the lower id. Rows without valid coordinates get an empty array. `key` must be unique in `places`.
    """
    valid_stations = stations.filter(has_valid_coordinates()).select(
        "station_id", "lat", "lon"
    )
    # Among stations with identical coordinates, only the `count` lowest ids can ever be selected.
    rank_at_location = F.row_number().over(
        Window.partitionBy("lat", "lon").orderBy("station_id")
    )
    candidates = (
        valid_stations.withColumn("_place", rank_at_location)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )
    collected_stations = candidates.limit(broadcast_stations + 1).toArrow()
    if collected_stations.num_rows <= broadcast_stations:
        return _find_nearest_broadcast(places, StationIndex(collected_stations, count))

    tiles = StationTiles.build(
        candidates, stations_per_tile=max(broadcast_stations // 2, 1)
    )
    matched_df = tiles.search(
        places.filter(has_valid_coordinates()), key, count, places_per_task
    )
    return matched_df.unionByName(
        places.filter(~has_valid_coordinates()).withColumn(
            "nearest", F.array().cast(NEAREST_TYPE)
        )
    )


def _find_nearest_broadcast(places: DataFrame, index: StationIndex) -> DataFrame:
    # Spark automatically broadcasts a UDF's closure once it exceeds 1 MB.
    @F.arrow_udf(NEAREST_TYPE)
    def nearest(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return index.nearest_lists(lat, lon)

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters, which would search twice.
    return places.withColumn(
        "nearest",
        nearest.asNondeterministic()(
            F.when(has_valid_coordinates(), F.col("lat")), "lon"
        ),
    )


def mean_distance(nearest_column: str) -> Column:
    """Return the mean distance of the stations in `nearest_column`, or null if there are none."""
    total = F.aggregate(
        f"{nearest_column}.distance_km",
        F.lit(0.0),
        lambda acc, distance: acc + distance,
    )
    return F.try_divide(total, F.size(nearest_column))


def explode_nearest_stations(places: DataFrame, key: str) -> DataFrame:
    """Explode `nearest` into rows of `key`, `station_rank` (one-based), `station_id` and `distance_km`."""
    exploded_df = places.select(key, F.posexplode("nearest").alias("place", "entry"))
    return exploded_df.selectExpr(
        key, "place + 1 AS station_rank", "entry.station_id", "entry.distance_km"
    )
