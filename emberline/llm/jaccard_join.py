"""Group near-duplicate documents using an exact Jaccard similarity join over parity sketches.

1. Texts with identical shingle sets collapse into one *node*, which gets one sketch per size band (`parity_sketch`).
2. Sketches of linked nodes differ in at most `d` cells, so by the pigeonhole principle they agree in one of any
   `d + 1`. A node with more than `d` unshared cells cannot match. The rest are bucketed by their `d + 1` rarest
   cells (prefix filtering), which prevents boilerplate from creating large buckets.
3. Each node is verified against the hubs (representative nodes) of its buckets. This connects a group of
   near-identical documents of any size in linear time.
4. Only pairs that share a bucket and are still in different components remain. They are filtered by size, position
   and the Hamming distance of their short sketches, and the remaining candidates are verified. Buckets that overlap
   heavily, as with pages from one template, are merged so that each pair is compared once.

No link that would change a component is missed, and every link is verified on the full shingle sets. Aggregates are
materialized before being joined back, since Spark only splits skewed keys if it shuffles both sides for the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.components import connected_components, merge_components
from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    Store,
    join_by_key,
    broadcast_if_small,
    select_keyed_texts,
    get_key_arrays,
    map_batches,
    map_texts,
    unique_column_name,
    work_tables,
)
from emberline.llm.parity_sketch import (
    BAND_MASK,
    EMPTY_FLAG,
    PARITY_WORDS,
    JaccardSettings,
    ShingleSets,
)
from emberline.llm.words import (
    encode_blobs,
    to_list_array,
    split_batches,
    decode_blobs,
    mix64,
    run_starts,
)
from emberline.support.workspace import materialize

# Target number of cells per comparison shard, and the bytes of sketches packed at a time for the shuffle.
SHARD_CELLS = 500_000
PARCEL_BYTES = 4 * 2**20

HUBS_PER_NODE = 2

# Another hub round or a bucket merge shuffles every bucket entry several times. Up to this many unresolved pairs
# per entry, it is cheaper to compare them all. The result is the same either way.
PAIRS_PER_ENTRY = 200

# Buckets with more members than this are candidates for merging.
LARGE_BUCKET = 50

# A bucket's unresolved pairs are compared in blocks of about this many members.
PIECE_NODES = 1000

# Sentinel for "some other node" in packed cells. It is the id of the empty set, which has no sketch.
OTHER_NODE = 0


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return the key, n_shingles, component_id, group_size and is_first for each row of `docs`.

    A group is a connected component of the similarity graph; `component_id` is its smallest doc_id and `group_size`
    its row count. `is_first` marks the document with that id, with ties broken by lowest text hash. The similarity
    threshold is inclusive. Null texts and texts without words have an empty shingle set and match nothing, not even
    each other. Null ids sort last, so `component_id` is null only if every id in the group is null.

    `count_links` adds `n_links`, the exact number of other rows that each row matches, which distinguishes chains
    from cliques. This verifies every candidate pair of distinct sets, so the cost is quadratic in group size.
    """
    spark = docs.sparkSession
    with work_tables(spark, "jaccard-join") as store:
        with work_tables(spark, "jaccard-sketches") as sketch_store:
            sketches = sketch_store(_build_sketches(docs, settings))
            doc_nodes = store(
                sketches.filter("is_first_band").select(*KEY, "node", "size")
            )
            buckets = store(_build_prefix_buckets(sketches, sketch_store))
        sets = store(_build_shingle_sets(docs, doc_nodes, buckets, settings, store))
        components = _find_components(buckets, sets, settings, store)
        groups = _summarize_groups(doc_nodes, components, store)
        if count_links:
            link_counts = _count_links(doc_nodes, buckets, sets, settings, store)
            groups = groups.join(link_counts, "node", "left").fillna(0, "n_links")
        return materialize(groups.drop("node"), "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`: its first document, with all columns."""
    groups = find_near_duplicate_groups(docs, settings).filter("group_size > 1")
    key_stats = groups.groupBy(*KEY).agg(
        F.bool_and("is_first").alias("stays"), F.count("*").alias("n_rows")
    )
    affected_keys = materialize(
        key_stats.filter("NOT stays OR n_rows > 1"), "duplicates"
    )
    unaffected = join_by_key(
        docs, broadcast_if_small(affected_keys.select(*KEY)), "left_anti"
    )
    repeated_keys = affected_keys.filter("stays").select(*KEY)
    if repeated_keys.isEmpty():
        return unaffected
    # Among rows with the same id and text, keep the one with the lowest row hash.
    row_col = unique_column_name("row")
    record = F.struct("*")
    repeated_rows = join_by_key(docs, broadcast_if_small(repeated_keys), "left_semi")
    grouped = repeated_rows.groupBy(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    return unaffected.union(
        grouped.agg(
            F.min_by(record, F.xxhash64(F.to_json(record))).alias(row_col)
        ).select(f"{row_col}.*")
    )


def _build_sketches(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build one sketch row per document and band; a document without shingles gets a single row with no cells."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(chunk["text"], settings.shingle_words)
        sketches = sets.sketches(settings)
        empty_indices = np.flatnonzero(sets.sizes == 0)
        zero_pad = lambda values: np.concatenate([values, np.zeros_like(empty_indices)])
        set_indices = np.concatenate([sketches.set_of, empty_indices])
        return {
            name: keys.take(set_indices) for name, keys in get_key_arrays(chunk).items()
        } | {
            "node": sets.identities()[set_indices],
            "size": sets.sizes[set_indices],
            "is_first_band": run_starts(set_indices),
            "band": zero_pad(sketches.bands),
            "differences": zero_pad(sketches.differences),
            "n_filled": zero_pad(sketches.n_filled),
            "cells": encode_blobs(
                sketches.signatures,
                np.pad(sketches.bounds, (0, len(empty_indices)), "edge"),
            ),
        }

    schema = "node long, size long, is_first_band boolean, band long, differences long, n_filled long, cells binary"
    return map_texts(select_keyed_texts(docs), sketch_chunk, f"{KEY_COLUMNS}, {schema}")


def _find_shared_cells(sketches: DataFrame) -> DataFrame:
    """Return (node, signature) for cells that occur in more than one node; the result may contain duplicates.

    Most cells are unique, so they are shuffled as packed blobs and only shared cells are expanded into rows. A
    signature already shared within a chunk needs no global check: one marker is sent to its shard, and its entries
    are sharded by node instead. This avoids skew, as a signature's shard receives one entry for it per chunk, no
    matter how many documents contain it.
    """
    n_shards = (sketches.agg(F.sum("n_filled")).first()[0] or 0) // SHARD_CELLS + 1
    get_shard = (
        lambda values: (
            (mix64(values.view(np.uint64)) >> np.uint64(32)).view(np.int64) * n_shards
        )
        >> 32
    )

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "cells", PARCEL_BYTES):
            chunk = chunk.take(
                np.unique(
                    chunk["node"].to_numpy() + chunk["band"].to_numpy(),
                    return_index=True,
                )[1]
            )
            signatures, offsets = decode_blobs(chunk["cells"], np.int64)
            nodes = np.repeat(chunk["node"].to_numpy(), np.diff(offsets))
            is_shared = _is_shared_signature(signatures, nodes)
            shards = get_shard(np.where(is_shared, nodes, signatures))
            signature_markers = np.stack(
                [get_shard(signatures[is_shared]), signatures[is_shared]], axis=1
            )
            markers = np.unique(
                np.concatenate(
                    [
                        signature_markers,
                        np.stack([shards[is_shared], signatures[is_shared]], axis=1),
                    ]
                ),
                axis=0,
            )
            shards = np.concatenate([shards, markers[:, 0]])
            order = np.argsort(
                shards.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            shard_starts = np.flatnonzero(run_starts(shards[order]))
            pack = lambda *arrays: encode_blobs(
                np.concatenate(arrays)[order], np.append(shard_starts, len(order))
            )
            yield pa.record_batch(
                {
                    "shard": shards[order[shard_starts]],
                    "signatures": pack(signatures, markers[:, 1]),
                    "nodes": pack(nodes, np.full(len(markers), OTHER_NODE)),
                }
            )

    def find_shared_in_shard(shard: pa.Table) -> pa.Table:
        signatures, nodes = (
            decode_blobs(shard[name], np.int64)[0] for name in ("signatures", "nodes")
        )
        is_shared = _is_shared_signature(signatures, nodes) & (nodes != OTHER_NODE)
        return pa.table({"node": nodes[is_shared], "signature": signatures[is_shared]})

    cells = sketches.filter("n_filled > 0").select("node", "band", "cells")
    packed_cells = map_batches(
        cells, pack_by_shard, "shard long, signatures binary, nodes binary"
    )
    return packed_cells.groupBy("shard").applyInArrow(
        find_shared_in_shard, "node long, signature long"
    )


def _is_shared_signature(signatures: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    order = np.argsort(signatures)
    is_run_start = run_starts(signatures[order])
    run_ids = np.cumsum(is_run_start) - 1
    has_multiple_nodes = np.zeros(len(signatures), bool)
    has_multiple_nodes[run_ids[run_starts(nodes[order]) & ~is_run_start]] = True
    is_shared = np.empty(len(signatures), bool)
    is_shared[order] = has_multiple_nodes[run_ids]
    return is_shared


def _build_prefix_buckets(sketches: DataFrame, store: Store) -> DataFrame:
    """Bucket each node by its rarest shared cells, returning (signature, node, size, rank, n_own, previous).

    `rank` is the cell's 0-based position in the node's rarest-first order, counting its `n_own` unshared cells.
    `previous` is the preceding signature in that order.
    """
    by_sketch = _find_shared_cells(sketches).groupBy(
        "node", F.col("signature").bitwiseAND(BAND_MASK).alias("band")
    )
    shared_cells = by_sketch.agg(F.collect_set("signature").alias("shared"))
    sketch_stats = sketches.select(
        "node", "band", "size", "differences", "n_filled"
    ).distinct()
    # An empty cell listed by only one node does not count as unshared, since most nodes list no empty cells.
    n_unshared = F.expr(
        f"n_filled - size(filter(shared, signature -> signature & {EMPTY_FLAG} = 0))"
    )
    candidates = sketch_stats.join(shared_cells, ["node", "band"]).withColumn(
        "n_own", n_unshared
    )
    eligible = store(candidates.filter("n_own <= differences"))
    cells = eligible.select(
        "node",
        "band",
        "size",
        "differences",
        "n_own",
        F.explode("shared").alias("signature"),
    )
    frequencies = store(cells.groupBy("signature").agg(F.count("*").alias("frequency")))
    rarest_first = Window.partitionBy("node", "band").orderBy(
        F.col("signature").bitwiseAND(EMPTY_FLAG), "frequency", "signature"
    )
    ranked = cells.join(frequencies, "signature").withColumns(
        {
            "rank": F.col("n_own") + F.row_number().over(rarest_first) - 1,
            "previous": F.lag("signature").over(rarest_first),
        }
    )
    prefix_cells = ranked.filter("rank <= differences AND frequency > 1")
    return prefix_cells.select("signature", "node", "size", "rank", "n_own", "previous")


def _build_shingle_sets(
    docs: DataFrame,
    doc_nodes: DataFrame,
    buckets: DataFrame,
    settings: JaccardSettings,
    store: Store,
) -> DataFrame:
    """Return (node, shingles, parity) for each bucketed node, computed from one representative document."""
    representatives = doc_nodes.groupBy("node").agg(F.min(F.struct(*KEY)).alias("key"))
    doc_keys = store(
        representatives.join(buckets.select("node").distinct(), "node").select("key.*")
    )
    texts = join_by_key(
        select_keyed_texts(docs),
        broadcast_if_small(doc_keys),
        "left_semi",
        [F.col(name) for name in KEY],
    )

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(chunk["text"], settings.shingle_words)
        return {
            "node": sets.identities(),
            "shingles": to_list_array(sets.shingles.view(np.int64), sets.bounds),
            "parity": to_list_array(
                sets.parity_bits(), PARITY_WORDS * np.arange(len(chunk) + 1)
            ),
        }

    sets = map_texts(
        texts.select("text"),
        shingle_chunk,
        "node long, shingles array<long>, parity array<long>",
    )
    # Duplicate document keys would produce the same node more than once.
    return sets.dropDuplicates(["node"]) if _has_duplicate_keys(doc_nodes) else sets


def _has_duplicate_keys(df: DataFrame) -> bool:
    return not df.groupBy(*KEY).count().filter("count > 1").isEmpty()


def _find_components(
    buckets: DataFrame, sets: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Assign each node in `sets` to a connected component, returning (node, component)."""
    components = sets.select("node", F.col("node").alias("component"))
    entries = buckets.withColumns({"component": F.col("node"), "is_stray": F.lit(True)})

    def verify_and_merge(pairs: DataFrame) -> DataFrame | None:
        links = store(_verify_pairs(pairs, sets, settings))
        return (
            None
            if links.isEmpty()
            else store(merge_components(components, connected_components(links, store)))
        )

    while True:
        merged = verify_and_merge(_build_hub_pairs(entries, store))
        components = merged or components
        entries = store(_get_unresolved_entries(buckets, components, store))
        n_entries, n_pairs = entries.selectExpr(
            "count(*)", "sum(IF(is_stray, n_members, 0))"
        ).first()
        if not n_entries:
            return components
        if merged is None or n_pairs <= PAIRS_PER_ENTRY * n_entries:
            if n_pairs > PAIRS_PER_ENTRY * n_entries:
                entries = store(_merge_overlapping_buckets(entries, components, store))
            return (
                verify_and_merge(_generate_candidate_pairs(entries, sets, settings))
                or components
            )
        buckets = entries.select(buckets.columns)


def _build_hub_pairs(entries: DataFrame, store: Store) -> DataFrame:
    """Pair each node with the hubs that occur most often across its buckets.

    A bucket's hub is the `is_stray` entry with the fewest unshared cells relative to its set size.
    """
    candidate = F.struct(
        (F.col("n_own") / F.col("size")).alias("oddness"), "node", "component"
    )
    hubs = store(
        entries.filter("is_stray")
        .groupBy("signature")
        .agg(F.min(candidate).alias("hub"))
    )
    joined = entries.join(hubs, "signature").filter("component != hub.component")
    pairs = joined.selectExpr(
        "hub.node AS node_a", "hub.component AS a", "node AS node_b", "component AS b"
    )
    pair_counts = pairs.groupBy(pairs.columns).count()
    hub_rank = F.row_number().over(
        Window.partitionBy("node_b").orderBy(F.desc("count"), "node_a")
    )
    return pair_counts.withColumn("choice", hub_rank).filter(
        F.col("choice") <= HUBS_PER_NODE
    )


def _get_unresolved_entries(
    buckets: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return entries of buckets spanning multiple components; `is_stray` flags those outside the bucket's largest."""
    entries = buckets.join(components, "node")
    component_counts = entries.groupBy("signature", "component").count()
    bucket_stats = component_counts.groupBy("signature").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("n_members"),
        F.count("*").alias("n_components"),
    )
    unresolved = entries.join(
        store(bucket_stats.filter("n_components > 1")), "signature"
    )
    return unresolved.select(
        *entries.columns,
        "n_members",
        (F.col("component") != F.col("largest")).alias("is_stray"),
    )


def _merge_overlapping_buckets(
    entries: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Merge buckets from `_get_unresolved_entries` into one per cluster where that leaves fewer pairs to compare.

    A cluster (the `crowd` column) is a set of nodes connected by large buckets. It replaces the buckets that it
    fully contains.
    """
    large_buckets = entries.filter(F.col("n_members") > LARGE_BUCKET)
    min_nodes = store(large_buckets.groupBy("signature").agg(F.min("node").alias("b")))
    edges = store(
        large_buckets.join(min_nodes, "signature")
        .selectExpr("node AS a", "b")
        .distinct()
    )
    clusters = connected_components(edges, store).withColumnRenamed(
        "component", "crowd"
    )
    clustered = entries.join(clusters, "node")
    agg_exprs = F.expr("count(*) = max(n_members) AS is_within"), F.expr(
        "count(*) * count_if(is_stray) AS n_pairs"
    )
    contained = store(
        clustered.groupBy("signature", "crowd").agg(*agg_exprs).filter("is_within")
    )

    members = clustered.groupBy(F.col("crowd").alias("signature"), "node", "size").agg(
        F.min("rank").alias("rank")
    )
    merged = store(_get_unresolved_entries(members, components, store))
    savings = contained.select("crowd", "n_pairs").union(
        merged.filter("is_stray").selectExpr("signature", "-n_members")
    )
    to_merge = store(
        savings.groupBy("crowd")
        .agg(F.sum("n_pairs").alias("saved"))
        .filter("saved > 0")
    )
    unchanged = entries.join(
        store(contained.join(to_merge, "crowd").select("signature")),
        "signature",
        "left_anti",
    )
    replacements = merged.join(
        to_merge, F.col("signature") == F.col("crowd"), "left_semi"
    )
    return unchanged.unionByName(replacements, allowMissingColumns=True)


def _meetings(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the blocked self-join, keyed by `piece`: probes (`is_stray` entries) and all members.

    Each probe is replicated to the blocks up to its own (`home`), so no two probes are compared twice. Blocks of
    non-probe members are numbered from 0 downward, so every probe is replicated to them.
    """
    n_blocks = F.ceil(F.col("n_members") / PIECE_NODES)
    blocked = entries.withColumn(
        "home", F.pmod("node", n_blocks) * F.when(F.col("is_stray"), 1).otherwise(-1)
    )
    probes = blocked.filter("is_stray").withColumn(
        "piece", F.explode(F.sequence(1 - n_blocks, "home"))
    )
    return probes, blocked.withColumn("piece", F.col("home"))


def _generate_candidate_pairs(
    entries: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return same-bucket pairs from different components that pass the size, position and Hamming filters."""
    probes, members = _meetings(entries.join(sets.select("node", "parity"), "node"))
    percent = settings.percent
    max_distance = f"(({100 - percent} * (x.size + y.size)) div {100 + percent})"
    hamming = " + ".join(
        f"bit_count(x.parity[{word}] ^ y.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    join_condition = f"""
        x.signature = y.signature AND x.piece = y.piece
        AND x.component != y.component AND (NOT y.is_stray OR y.home < x.home OR x.node < y.node)
        AND (x.previous IS NULL OR y.previous IS NULL OR x.previous != y.previous)
        AND 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)
        AND greatest(x.rank, y.rank) <= {max_distance} AND {hamming} <= {max_distance}
    """
    # Normalize pair order before deduplicating, since two buckets may emit the same pair reversed.
    endpoints = "struct(x.node, x.component), struct(y.node, y.component)"
    joined = probes.alias("x").join(members.alias("y"), F.expr(join_condition))
    pairs = joined.selectExpr(
        f"least({endpoints}) AS first", f"greatest({endpoints}) AS second"
    )
    return (
        pairs.select("first.*", "second.*")
        .toDF("node_a", "a", "node_b", "b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the components (a, b) of the pairs (node_a, node_b) that meet the Jaccard similarity threshold."""
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(f"node AS node_{side}", f"shingles AS set_{side}"),
            f"node_{side}",
        )
    percent = settings.percent
    is_match = f"{100 + percent}L * size(array_intersect(set_a, set_b)) >= {percent}L * (size(set_a) + size(set_b))"
    return pairs.filter(is_match).select("a", "b")


def _count_links(
    doc_nodes: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    settings: JaccardSettings,
    store: Store,
) -> DataFrame:
    """Return (node, n_links) for non-empty sets, counting other rows of the same node and all rows of linked nodes."""
    row_counts = store(
        doc_nodes.filter("size > 0").groupBy("node").agg(F.count("*").alias("n_rows"))
    )
    bucket_sizes = store(
        buckets.groupBy("signature").agg(F.count("*").alias("n_members"))
    )
    # Treat each node as its own component so that no pair is skipped as already resolved.
    entries = buckets.join(bucket_sizes, "signature").withColumns(
        {"component": F.col("node"), "is_stray": F.lit(True)}
    )
    links = store(
        _verify_pairs(
            _generate_candidate_pairs(store(entries), sets, settings), sets, settings
        )
    )
    directed_links = links.union(links.select("b", "a")).toDF("node", "other")
    neighbors = directed_links.join(
        row_counts.withColumnRenamed("node", "other"), "other"
    ).select("node", "n_rows")
    partial_counts = neighbors.union(row_counts.selectExpr("node", "n_rows - 1"))
    return store(partial_counts.groupBy("node").agg(F.sum("n_rows").alias("n_links")))


def _summarize_groups(
    doc_nodes: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    # A document without shingles forms its own group.
    fallback_id = F.when(
        F.col("size") == 0, F.xxhash64(F.col("doc_id").isNull(), *KEY)
    ).otherwise(F.col("node"))
    members = doc_nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", fallback_id)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_null"), *KEY)
    groups = store(
        members.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("group_size")
        )
    )
    return members.join(groups, "component").select(
        *KEY,
        "node",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == F.col("first")).alias("is_first"),
    )
