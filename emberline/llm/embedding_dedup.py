"""Near duplicates among embeddings: a join on spherical-cap filters, verified by exact cosines.

Copies of a vector become one node. Each node is decoded to the filters that it passes, and only nodes that share one
go further. Near copies share dozens, so pairing them filter by filter would meet each pair dozens of times. Instead,
each node joins the cell of its most crowded filter, and it is the cells that are joined on their members' filters.
Two cells are then compared once, in tiles of bounded size, by a matrix product. A tile returns link counts and a
spanning forest, never its pairs.

The members within half the greatest angle of a cell's anchor are its core. They all link, by the triangle inequality,
and are not compared. So a group of very close copies costs time in proportion to its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import connected_components
from emberline.llm.frames import (
    Store,
    broadcast_if_small,
    map_batches,
    unique_column_name,
    work_tables,
)
from emberline.llm.spherical_caps import CapFilters, CapSettings
from emberline.llm.words import to_list_array, lengths_to_bounds
from emberline.support.workspace import materialize

# A tile compares about this many vectors with as many, and a task is sent about this many numbers.
BLOCK_ROWS = 1024
_TASK_NUMBERS = 2**24
_DECODE_ROWS = 2048


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    settings: CapSettings = CapSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per row of (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Two rows can link if their labels are equal and their cosine, in doubles, is at least `min_cosine`. No other pair
    links, and `CapSettings` says how few are missed. `n_links` counts a row's direct links, `component_id` is the
    smallest id that its links reach, and the row is `kept` if that is its own.

    A row links with nothing if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    number. Vectors may have any length, but link only with those of their own. Repeated rows are vectors like any
    other: they link with each other and fare alike. A null id comes last. Other columns are ignored, and no rows give
    no rows. Copies are told by a 64-bit hash, and the result does not depend on the partitioning.
    """
    rows = _with_node_keys(embeddings)
    with work_tables(embeddings.sparkSession, "embedding-dedup") as store:
        nodes = store(_deduplicate_vectors(rows))
        shared = _find_shared_filters(nodes, settings, store)
        members = _assign_cells(nodes, shared, settings, store)
        links = _compare(
            _build_candidate_block_pairs(members, shared, block_rows, store), settings
        ).unionByName(_find_core_edges(members))
        outcomes = broadcast_if_small(
            materialize(_summarize_nodes(nodes, store(links), store), "vector-groups")
        )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", "node")
        .join(outcomes, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def drop_vector_duplicates(
    table: DataFrame, found: DataFrame, id_column: str = "vec_id"
) -> DataFrame:
    """The rows of `table`, with all its columns, but for the ids that `near_duplicate_vectors` has not kept.

    `table` is the embeddings, or what they stand for, such as documents. Rows that share an id, null included, go
    only if none of its vectors is kept, and an id without a vector stays.
    """
    dropped = unique_column_name("dropped")
    ids = (
        found.groupBy(F.col("vec_id").alias(dropped))
        .agg(F.bool_or("kept").alias("kept"))
        .filter("NOT kept")
    )
    losers = broadcast_if_small(materialize(ids.select(dropped), "duplicate-vectors"))
    return table.join(
        losers, F.col(id_column).cast("long").eqNullSafe(F.col(dropped)), "left_anti"
    )


def link_recall(
    embeddings: DataFrame,
    found: DataFrame,
    is_query: Column,
    settings: CapSettings = CapSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """What `near_duplicate_vectors` has missed in `found`: one row of n_queries, found_links, true_links and recall.

    `is_query` is a condition on vec_id. Those rows are compared with all others of their label, block by block and
    without any filter, so the work is their number times the table's. Without true links, the recall is null.
    """
    rows = _with_node_keys(embeddings)
    with work_tables(embeddings.sparkSession, "embedding-recall") as store:
        nodes = store(_deduplicate_vectors(rows))
        queries = store(_deduplicate_vectors(rows.filter(is_query)))
        # A node of no copies adds no links to the other side of its tile.
        tiles = _build_all_block_pairs(
            queries.withColumn("copies", F.lit(0)), nodes, block_rows, store
        )
        reached = (
            _compare(tiles, settings)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_rows"))
            .join(queries, "node")
        )
        true = reached.selectExpr(
            "0L AS n_queries",
            "0L AS found_links",
            "copies * (n_rows - 1) AS true_links",
        )
        counts = true.union(found.filter(is_query).selectExpr("1L", "n_links", "0L"))
        totals = counts.selectExpr(
            *(f"nvl(sum({name}), 0) AS {name}" for name in counts.columns)
        )
        return materialize(
            totals.selectExpr("*", "try_divide(found_links, true_links) AS recall"),
            "link-recall",
        )


def _build_all_block_pairs(
    queries: DataFrame, nodes: DataFrame, block_rows: int, store: Store
) -> DataFrame:
    """Rows (a, b): each block of `queries` with each block of the `nodes` in its space."""

    def in_blocks(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        sizes = broadcast_if_small(
            store(
                rows.groupBy("space").agg(
                    F.ceil(F.count("*") / block_rows).alias("n_blocks")
                )
            )
        )
        blocks = rows.join(sizes, "space").groupBy(
            "space", F.pmod("node", "n_blocks").alias("block")
        )
        return (
            blocks.agg(
                F.collect_list(F.struct("node", "copies", "vector")).alias(name)
            ),
            sizes,
        )

    (asking, _), (blocks, sizes) = in_blocks(queries, "a"), in_blocks(nodes, "b")
    numbers = (
        queries.join(sizes, "space")
        .selectExpr("sum(double(size(vector)) * n_blocks)")
        .first()[0]
        or 0
    )
    visits = asking.join(sizes, "space").withColumn(
        "block", F.expr("explode(sequence(0L, n_blocks - 1))")
    )
    return visits.repartition(
        _estimate_partition_count(nodes, numbers), "space", "block"
    ).join(blocks, ["space", "block"])["a", "b"]


def _estimate_partition_count(df: DataFrame, numbers: float) -> int:
    return max(
        math.ceil(numbers / _TASK_NUMBERS),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """The distinct vectors that can link, each with its number of `copies` and their `first_id`."""
    distinct = rows.filter(F.col("node").isNotNull()).groupBy("node", "space", "vector")
    return distinct.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))


def _with_node_keys(embeddings: DataFrame) -> DataFrame:
    """vec_id, `vector`, the `space` of its label and length, and its `node`, which is null if it cannot link."""
    vector = embeddings["embedding"]
    label = embeddings["label"]
    # NaN is greater than any other number here.
    largest = F.greatest(
        F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
    )
    can_link = (
        label.isNotNull()
        & (largest > 0)
        & (largest < math.inf)
        & F.forall(vector, lambda x: x.isNotNull())
    )
    space = F.xxhash64(label, F.size(vector))
    return embeddings.select(
        embeddings["vec_id"].cast("long").alias("vec_id"),
        vector.alias("vector"),
        space.alias("space"),
        F.when(can_link, F.xxhash64(space, vector)).alias("node"),
    )


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length one, in doubles and one after the other, and their bounds."""
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    bounds = lengths_to_bounds(lengths)
    # Scaling by a power of two loses nothing, and keeps the squares in range.
    values = np.ldexp(
        values,
        -np.repeat(
            np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))[1], lengths
        ),
    )
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, bounds[:-1])), lengths),
        bounds,
    )


def _find_shared_filters(
    nodes: DataFrame, settings: CapSettings, store: Store
) -> DataFrame:
    """Rows (filter, node, crowd) for the filters that a `crowd` of two or more nodes of one space passes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters_for = lru_cache(4)(lambda length: CapFilters(length, settings))
        for batch in (
            batch[at : at + _DECODE_ROWS]
            for batch in batches
            for at in range(0, len(batch), _DECODE_ROWS)
        ):
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths).tolist():
                alike = batch.filter(lengths == length)
                rows, names = filters_for(length).decode(
                    _normalize_vectors(alike["vector"])[0].reshape(-1, length)
                )
                filters = names.view(np.int64) ^ alike["space"].to_numpy()[rows]
                bounds = np.searchsorted(rows, np.arange(len(alike) + 1))
                yield pa.record_batch(
                    {"node": alike["node"], "filters": to_list_array(filters, bounds)}
                )

    decoded = store(
        map_batches(
            nodes.select("node", "space", "vector"),
            decode,
            "node long, filters array<long>",
        )
    )
    postings = decoded.select("node", F.explode("filters").alias("filter"))
    crowded = store(
        postings.groupBy("filter").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return store(postings.join(broadcast_if_small(crowded), "filter"))


def _assign_cells(
    nodes: DataFrame, shared: DataFrame, settings: CapSettings, store: Store
) -> DataFrame:
    """The nodes that share a filter, each with its `cell`, and with its `anchor` node if that cell is a core."""

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        values, bounds = _normalize_vectors(left)
        return pa.array(
            np.add.reduceat(values * _normalize_vectors(right)[0], bounds[:-1])
        )

    homes = shared.groupBy("node").agg(
        F.max(F.struct("crowd", "filter"))["filter"].alias("home")
    )
    housed = store(nodes.join(homes, "node"))
    anchors = housed.groupBy("space", "home").agg(
        F.min("node").alias("anchor"), F.min_by("vector", "node").alias("at")
    )
    half_angle = math.cos(math.acos(settings.min_cosine) / 2) + 1e-12
    placed = housed.join(
        broadcast_if_small(store(anchors), F.size("at") / 8), ["space", "home"]
    ).withColumn(
        "anchor", F.when(cosine("vector", "at") >= half_angle, F.col("anchor"))
    )
    cell = F.xxhash64("space", "home", F.col("anchor").isNull())
    return store(
        placed.select("node", "space", "vector", "copies", "anchor", cell.alias("cell"))
    )


def _find_core_edges(members: DataFrame) -> DataFrame:
    """Rows like those of `_compare`, for the links within each core."""
    cores = members.filter(F.col("anchor").isNotNull())
    sizes = cores.groupBy("anchor").agg(F.sum("copies").alias("size"))
    return cores.join(sizes, "anchor").selectExpr(
        "node", "size - copies AS n_links", "anchor AS root"
    )


def _build_candidate_block_pairs(
    members: DataFrame, shared: DataFrame, block_rows: int, store: Store
) -> DataFrame:
    """Rows (a, b) of two blocks of nodes each, which cover every two cells with a common filter once.

    `b` is null where a block is to be compared with itself.
    """
    sizes = store(
        members.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks"),
            F.sum(F.size("vector")).alias("numbers"),
            (F.count("anchor") > 0).alias("is_core"),
        )
    )
    in_blocks = members.join(broadcast_if_small(sizes), "cell").withColumn(
        "block", F.pmod("node", "n_blocks")
    )
    blocks = in_blocks.groupBy("cell", "block").agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("nodes")
    )

    def side(df: DataFrame, name: str, *common: str) -> DataFrame:
        return df.toDF(
            *(
                column if column in common else f"{column}_{name}"
                for column in df.columns
            )
        )

    reached = store(
        shared.join(members, "node").select("space", "filter", "cell").distinct()
    )
    met = side(reached, "a", "space", "filter").join(
        side(reached, "b", "space", "filter"), ["space", "filter"]
    )
    pairs = met.filter("cell_a <= cell_b").select("cell_a", "cell_b").distinct()
    sized = pairs.join(side(sizes, "a"), "cell_a").join(side(sizes, "b"), "cell_b")
    pairs = store(sized.filter("cell_a < cell_b OR NOT is_core_a"))

    numbers = (
        pairs.selectExpr(
            "sum(double(numbers_a) * n_blocks_b + double(numbers_b) * n_blocks_a)"
        ).first()[0]
        or 0
    )
    tiles = pairs
    n_tasks = _estimate_partition_count(members, numbers)
    for name, first_block in (("a", "0L"), ("b", "IF(cell_a = cell_b, block_a, 0L)")):
        key = [f"cell_{name}", f"block_{name}"]
        tiles = tiles.withColumn(
            key[1], F.expr(f"explode(sequence({first_block}, n_blocks_{name} - 1))")
        )
        tiles = tiles.repartition(n_tasks, *key).join(side(blocks, name), key)
    return tiles.selectExpr(
        "nodes_a AS a", "IF(cell_a = cell_b AND block_a = block_b, NULL, nodes_b) AS b"
    )


def _compare(tiles: DataFrame, settings: CapSettings) -> DataFrame:
    """Rows (node, n_links, root): the rows that a node links with in one tile, and a node that it reaches there."""

    def unpack(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
        node, copies, vectors = block.values.flatten()
        return (
            node.to_numpy(),
            copies.to_numpy(),
            _normalize_vectors(vectors)[0].reshape(len(node), -1),
        )

    def compare(a: pa.ListScalar, b: pa.ListScalar) -> np.ndarray:
        (nodes_a, copies_a, units_a), (nodes_b, copies_b, units_b) = unpack(a), unpack(
            b if b.is_valid else a
        )
        linked = units_a @ units_b.T >= settings.min_cosine
        if not b.is_valid:
            linked = np.triu(linked, 1)
        nodes = np.concatenate([nodes_a, nodes_b])
        n_links = np.concatenate([linked @ copies_b, copies_a @ linked])
        return np.stack([nodes, n_links, nodes[_find_component_roots(linked)]])[
            :, n_links > 0
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate(list(map(compare, batch["a"], batch["b"])), axis=1)
            yield pa.record_batch(list(found), ["node", "n_links", "root"])

    return map_batches(tiles, run, "node long, n_links long, root long")


def _find_component_roots(linked: np.ndarray) -> np.ndarray:
    """For each row and then each linked column of a matrix of links, the first row that it reaches."""
    last = len(linked) - 1
    rows = np.arange(len(linked), dtype=np.int32)
    while True:
        columns = np.where(linked, rows[:, None], last).min(axis=0)
        nearer = np.minimum(rows, np.where(linked, columns, last).min(axis=1))
        if np.array_equal(nearer, rows):
            return np.concatenate([rows, columns])
        np.minimum.at(nearer, rows, nearer.copy())
        rows = nearer[nearer]


def _summarize_nodes(nodes: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Rows (node, n_links, component_id) for the nodes that have links or copies."""
    forest = store(
        links.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        nodes.join(degrees, "node", "left")
        .join(connected_components(forest, store), "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
            "nvl(component, node) AS component",
        )
    )
    linked = store(linked.filter("n_links > 0"))
    names = store(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return linked.join(broadcast_if_small(names), "component").select(
        "node", "n_links", "component_id"
    )
