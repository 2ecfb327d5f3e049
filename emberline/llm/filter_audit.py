"""Audit what each filter removes from a corpus under every possible filter order.

Each filter is evaluated once per document, producing a bitmask with one bit per failed filter. The metrics for every
order are derived from the document counts per mask, so additional orders add no per-document cost.

One filter detects exact duplicates. A counting Bloom filter rules out texts that are definitely unique, and only
the remaining candidates are shuffled, grouped by full text to find the smallest id for each.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.llm.counting_bloom import BloomSettings, DuplicateBloomFilter
from emberline.llm.frames import (
    KEY,
    Store,
    null_safe_join,
    get_key_columns,
    work_tables,
)
from emberline.support.workspace import materialize

# Seven filters have 5,040 permutations, which yields 35,280 rows per part.
MAX_FILTERS = 7


def standard_filters(text: Column) -> dict[str, Column]:
    """Return failure conditions for short (A), repetitive (B), uppercase-heavy (C) and markup-containing (D) text.

    Null is treated as an empty string.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) < F.size(words) / 2,
        "C": 50 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    labels: DataFrame,
    duplicates: str = "E",
    bloom: BloomSettings = BloomSettings(),
) -> DataFrame:
    """Return the metrics of `compute_order_effects`, with one row per part, filter order and step.

    `filters` maps letters to failure conditions on `docs`; a null condition counts as a pass. An exact-duplicate
    filter is added under the letter `duplicates`. It fails a document if one with a smaller id has the same text,
    even if that one is in another part or removed by another filter.
    `labels` has columns doc_id, quality and toxic; a document is good, or toxic, if any of its labels has a 1 in
    the corresponding column.

    A null text or part is treated as an empty string, and texts are compared in full regardless of length. Repeated
    rows are each counted, but are not duplicates of each other because neither has a smaller id. Null ids sort last
    and match no label. Other columns are ignored, and empty input produces no rows.
    """
    letters = _get_filter_letters(filters, duplicates)
    return compute_order_effects(
        mask_counts(docs, list(filters.values()), part, labels, bloom), letters
    )


def failed_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    duplicates: str = "E",
    bloom: BloomSettings = BloomSettings(),
) -> DataFrame:
    """Return the per-document results behind `audit_filters` as (doc_id, failed, n_rows).

    `failed` holds the letters of the failed filters and is empty if all pass. Edge cases are handled as in
    `audit_filters`, and repeated rows are aggregated into one.
    """
    letters = _get_filter_letters(filters, duplicates)
    failed_letters = (
        F.when(F.col("mask").bitwiseAND(1 << i) != 0, letter)
        for i, letter in enumerate(letters)
    )
    with work_tables(docs.sparkSession, "filter-verdicts") as store:
        masks = _build_failure_masks(
            docs, list(filters.values()), F.lit(""), bloom, store
        )
        result = masks.select(
            "doc_id",
            F.concat_ws("", *failed_letters).alias("failed"),
            F.col("count").alias("n_rows"),
        )
        return materialize(result, "failed-filters")


def rank_orders_by_cost(effects: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Rank the orders from `audit_filters` by total cost across parts, returning (filter_order, cost, rank).

    Every order keeps the same documents, but a filter only incurs cost for the documents that reach it. `costs` maps
    filter letters to per-document costs, defaulting to zero. Rank 1 is the cheapest; ties are broken by filter_order.
    """
    step_letter = F.expr("substr(filter_order, step, 1)")
    n_input = F.col("kept") + F.col("removed")
    filter_costs = (
        F.sum(F.when(step_letter == letter, n_input).otherwise(0)) * float(cost)
        for letter, cost in costs.items()
    )
    order_costs = effects.groupBy("filter_order").agg(
        sum(filter_costs, F.lit(0.0)).alias("cost")
    )
    return order_costs.withColumn(
        "rank", F.row_number().over(Window.orderBy("cost", "filter_order"))
    )


def _get_filter_letters(filters: Mapping[str, Column], duplicates: str) -> list[str]:
    letters = [*filters, duplicates]
    if (
        len(set(letters)) < len(letters)
        or any(len(letter) != 1 for letter in letters)
        or len(letters) > MAX_FILTERS
    ):
        raise ValueError(
            f"expected at most {MAX_FILTERS} filters, each named by a letter of its own"
        )
    return letters


def mask_counts(
    docs: DataFrame,
    failures: Sequence[Column],
    part: Column,
    labels: DataFrame,
    bloom: BloomSettings = BloomSettings(),
) -> DataFrame:
    """Count documents per part and failure mask, returning (part, mask, n_docs, n_good, n_toxic).

    Bit `i` corresponds to `failures[i]`, and the bit after those marks duplicates.
    """
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    with work_tables(docs.sparkSession, "filter-audit") as store:
        masks = _build_failure_masks(docs, failures, part, bloom, store)
        counts = (
            masks.join(doc_labels, "doc_id", "left")
            .groupBy("part", "mask")
            .agg(
                F.sum("count").alias("n_docs"),
                *(
                    F.sum(F.when(F.col(flag), F.col("count")).otherwise(0)).alias(
                        f"n_{flag}"
                    )
                    for flag in ("good", "toxic")
                ),
            )
        )
        return materialize(counts, "mask-counts")


def _build_failure_masks(
    docs: DataFrame,
    failures: Sequence[Column],
    part: Column,
    bloom: BloomSettings,
    store: Store,
) -> DataFrame:
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    bits = (
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures)
    )
    masks = docs.select(
        *(column.alias(name) for column, name in zip(get_key_columns(docs), KEY)),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
        F.when(
            DuplicateBloomFilter.fit(docs, text, bloom).may_repeat(text), text
        ).alias("suspect"),
    )
    return _with_duplicate_bit(store(masks), 1 << len(failures), store)


def _with_duplicate_bit(masks: DataFrame, bit: int, store: Store) -> DataFrame:
    """Return (doc_id, part, mask, count), setting `bit` on all but the smallest id for each `suspect` text."""
    candidates = masks.filter(F.col("suspect").isNotNull())
    first_keys = store(
        candidates.groupBy("digest", "suspect")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(*KEY)
    )
    # Pre-aggregate repeated rows so that no id becomes a hot join key.
    row_counts = masks.groupBy(
        *KEY, "part", "mask", F.col("suspect").isNotNull().alias("is_suspect")
    ).count()
    joined = null_safe_join(
        row_counts, first_keys.withColumn("is_first", F.lit(True)), KEY, "left"
    )
    is_duplicate = F.col("is_suspect") & F.col("is_first").isNull()
    return joined.select(
        "doc_id",
        "part",
        (F.col("mask") + bit * is_duplicate.cast("int")).alias("mask"),
        "count",
    )


def compute_order_effects(counts: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Compute metrics from `mask_counts` per `part`, `filter_order` and 1-based `step`, including zero counts.

    `kept` counts the documents remaining after the step and `removed` those it drops, of which `good_lost` are good
    and `toxic_lost` are toxic. `redundant` counts documents that fail the step's filter but were removed earlier,
    and `unique_fails` those that fail only this filter. `shapley` is the filter's removals summed over all orders,
    i.e. its Shapley value times the number of orders.
    """
    bit_by_letter = {letter: 1 << i for i, letter in enumerate(letters)}
    orders = sql.array(
        f"named_struct('filter_order', {sql.text(''.join(order))}, 'bits', {sql.array(map(bit_by_letter.get, order))})"
        for order in permutations(letters)
    )
    steps = (
        counts.groupBy("part")
        .agg(
            F.collect_list(F.struct("mask", "n_docs", "n_good", "n_toxic")).alias(
                "cells"
            )
        )
        .selectExpr("*", f"inline({orders})")
        .selectExpr("*", "posexplode(bits) AS (place, own)")
        .selectExpr(
            "*",
            "aggregate(slice(bits, 1, place), 0, (mask, next) -> mask | next) AS earlier",
        )
    )

    def sum_if(condition: str, amount: str = "cell.n_docs") -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, {amount}, 0))"

    fails_filter = "(cell.mask & own) != 0"
    removed_at_step = "(cell.mask & (earlier | own)) = own"
    # Among the filters that a document fails, each runs first in an equal share of the orders.
    shapley_weight = f"{math.factorial(len(letters))} DIV bit_count(cell.mask)"
    return steps.selectExpr(
        "part",
        "filter_order",
        "place + 1 AS step",
        f"{sum_if('(cell.mask & (earlier | own)) = 0')} AS kept",
        f"{sum_if(removed_at_step)} AS removed",
        f"{sum_if(f'{fails_filter} AND (cell.mask & earlier) != 0')} AS redundant",
        f"{sum_if('cell.mask = own')} AS unique_fails",
        f"{sum_if(removed_at_step, 'cell.n_good')} AS good_lost",
        f"{sum_if(removed_at_step, 'cell.n_toxic')} AS toxic_lost",
        f"{sum_if(fails_filter, f'cell.n_docs * ({shapley_weight})')} AS shapley",
    )
