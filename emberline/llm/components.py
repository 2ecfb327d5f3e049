"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import Store


def connected_components(edges_df: DataFrame, checkpoint: Store) -> DataFrame:
    """Return (node, component) rows for the materialized edge list `edges_df`, which has columns `a` and `b`.

    Each iteration maps every node to the minimum node within two hops, under a new pseudo-random ordering, and drops
    the resulting self-loops. This contracts a star, the typical shape of a duplicate cluster, in one iteration; with
    one hop, the iteration count would grow with its size. A path shrinks to a third of its length per iteration.
    High-degree nodes need only partial aggregates and joins that Spark can split. Each component is identified by
    an arbitrary member node. `checkpoint` truncates the lineage after each step.
    """
    mappings = []
    for seed in count():
        candidates_df = edges_df.select(F.array("a", "b").alias("nodes"), "a", "b")
        neighbours_df = checkpoint(_select_min_neighbours(candidates_df, seed))
        mappings.append(
            checkpoint(
                _select_min_neighbours(
                    _relabel_edges(candidates_df, neighbours_df), seed
                )
            )
        )
        edges_df = checkpoint(
            _relabel_edges(edges_df, mappings[-1]).filter("a != b").distinct()
        )
        if edges_df.isEmpty():
            break
    components_df = mappings.pop()
    while mappings:
        components_df = _relabel_column(mappings.pop(), components_df, "component")
    return checkpoint(components_df)


def merge_components(components_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel `components_df` using `mapping_df`, the assignments computed from edges between its components."""
    return _relabel_column(components_df, mapping_df, "component")


def _select_min_neighbours(candidates_df: DataFrame, seed: int) -> DataFrame:
    """Return (node, component) rows, choosing the `a` or `b` with the lowest seeded hash in rows listing the node."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), end).alias("order"), F.col(end).alias("to")
            )
            for end in "ab"
        )
    )
    exploded_df = candidates_df.select(
        F.explode("nodes").alias("node"), min_endpoint.alias("first")
    )
    return exploded_df.groupBy("node").agg(F.min("first")["to"].alias("component"))


def _relabel_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return _relabel_column(_relabel_column(edges_df, mapping_df, "a"), mapping_df, "b")


def _relabel_column(df: DataFrame, mapping_df: DataFrame, column: str) -> DataFrame:
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("moved_to", column))
        .select(df.columns)
    )
