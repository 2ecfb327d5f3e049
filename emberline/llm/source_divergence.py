"""Measure term distribution divergence between the sources of each language, and find their distinctive terms.

Texts are deduplicated within each language, retaining a duplicate count per source. Each distinct text is
tokenized once, and its term counts are weighted by the duplicate counts.

The divergence is Pearson's chi-square over smoothed relative frequencies, using integer arithmetic so results are
deterministic. Sources are compared over their language's full vocabulary, but the computation is sparse: terms
missing from one source are aggregated by their count in the other, and only shared terms are processed individually.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import broadcast_if_small, map_batches, work_tables
from emberline.llm.words import (
    NON_ASCII,
    LOWER_CASE,
    TokenizedTexts,
    lengths_to_bounds,
    byte_class,
    split_batches,
    concat_ranges,
    run_starts,
    run_sums,
)
from emberline.support.workspace import materialize

GROUP = ("lang", "source")

_LETTERS = byte_class(LOWER_CASE + NON_ASCII)

# A task aggregates and flushes its buffered counts once they reach this many rows.
_HELD_COUNTS = 1_500_000


@dataclass(frozen=True)
class DivergenceSettings:
    """Divergence settings. A language's vocabulary is the V terms found in at least `min_documents` of its documents.

    A term with `count` of the N in-vocabulary occurrences in a source or language has the scaled relative frequency
    `1 + floor(scale * (count + smoothing) / (N + smoothing * V))`.
    """

    min_documents: int = 3
    smoothing: int = 1
    scale: int = 10**9
    top_terms: int = 200

    def __post_init__(self) -> None:
        if (
            min(self.min_documents, self.smoothing, self.top_terms) < 1
            or not 1 <= self.scale <= 10**9
        ):
            raise ValueError(
                "all settings must be positive, and the scale at most 10**9, so that squares fit a long"
            )

    def share(self, count: str, denominator: str) -> str:
        """Return SQL for the scaled relative frequency. Large counts are cast to decimal to avoid long overflow."""
        smoothed = f"({count} + {self.smoothing}L)"
        long_sql, decimal_sql = (
            f"{value} * {self.scale}L DIV {denominator}"
            for value in (smoothed, f"CAST({smoothed} AS DEC(19))")
        )
        return f"(1 + IF({smoothed} < {2**63 // self.scale - 1}L, {long_sql}, {decimal_sql}))"


def source_divergence(
    docs: DataFrame, settings: DivergenceSettings = DivergenceSettings()
) -> DataFrame:
    """Compute divergence rows (lang, source, part, item, value, rank) from the text, lang and source columns.

    Each term contributes `floor((p - q)**2 / q)`, where p is its relative frequency in the source. In "pair" rows,
    `item` is another source of the language, q is the frequency there, and `value` is the sum over the vocabulary.
    In "term" rows, `item` is a term of the source with p > q, where q is the language-wide frequency; only the
    `top_terms` highest values are returned. Ranks start at 1 within each source and part, ordered by descending
    value, with ties broken by the item's UTF-8 bytes.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased; texts may be of any length. A null text,
    lang or source is treated as an empty string. Sources without terms are still compared, and all values are 0 for
    a language with an empty vocabulary. Every row counts as a document, including duplicates. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(
        [
            F.make_valid_utf8(F.coalesce(docs[name].cast("string"), F.lit(""))).alias(
                name
            )
            for name in (*GROUP, "text")
        ]
    )
    with work_tables(docs.sparkSession, "source-divergence") as store:
        terms = store(
            build_vocabulary(deduplicate_texts(texts), settings.min_documents)
        )
        histogram = store(
            terms.select("lang", F.inline("uses"))
            .groupBy(*GROUP, "n")
            .agg(F.count("*").alias("n_terms"))
        )
        groups = store(
            _compute_group_totals(
                texts.select(*GROUP).distinct(), terms, histogram, settings
            )
        )
        ranked_pairs = _rank_values(
            _score_source_pairs(terms, histogram, broadcast_if_small(groups), settings),
            "pair",
        )
        ranked_terms = _rank_values(
            _score_source_terms(terms, broadcast_if_small(groups), settings), "term"
        )
        return materialize(
            ranked_pairs.unionByName(
                ranked_terms.filter(F.col("rank") <= settings.top_terms)
            ),
            "divergences",
        )


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per distinct (lang, text), with `copies` listing each `source` and its row count `n`.

    Duplicates are counted by SHA-256 digest, separately from the texts. Each task therefore shuffles a text only
    once, and row size grows with the number of sources rather than the number of duplicates.
    """
    hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    duplicate_counts = hashed.groupBy(*GROUP, "digest").agg(F.count("*").alias("n"))
    weights = duplicate_counts.select(
        "lang", "digest", F.struct("source", "n").alias("weight")
    )
    return (
        weights.unionByName(hashed.drop("source"), allowMissingColumns=True)
        .groupBy("digest", "lang")
        .agg(
            F.first("text", ignorenulls=True).alias("text"),
            F.collect_list("weight").alias("copies"),
        )
        .drop("digest")
    )


def build_vocabulary(deduplicated: DataFrame, min_documents: int) -> DataFrame:
    """Return (lang, term, n_docs, n_in_lang, uses) for terms in at least `min_documents` documents of a language.

    `uses` lists each `source` containing the term, with its occurrence count `n`.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(_count_weighted_terms(batch))
            if sum(map(len, buffer)) >= _HELD_COUNTS:
                yield from _aggregate_by_term(buffer)
                buffer = []
        yield from _aggregate_by_term(buffer)

    partial_counts = map_batches(
        deduplicated,
        count_terms,
        "lang string, term string, n_docs long, uses map<string, long>",
    )
    # Shuffle each term once per task, with all its sources. Both aggregations then reuse this partitioning.
    source_counts = partial_counts.repartition("lang", "term").select(
        "*", F.posexplode("uses").alias("place", "source", "n")
    )
    return (
        source_counts.groupBy("term", *GROUP)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("place") == 0, F.col("n_docs"))).alias("n_docs"),
        )
        .groupBy("term", "lang")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n").alias("n_in_lang"),
            F.collect_list(F.struct("source", "n")).alias("uses"),
        )
        .filter(F.col("n_docs") >= min_documents)
    )


def _count_weighted_terms(batch: pa.RecordBatch) -> pa.Table:
    """Return (lang, term, source, n, n_docs) for a batch of deduplicated texts, with dictionary-encoded strings."""
    tokens = TokenizedTexts(batch["text"], _LETTERS, lower=True)
    terms = tokens.strings(np.arange(len(tokens))).dictionary_encode()
    packed_keys, counts = np.unique(
        tokens.text_of << 32 | terms.indices.to_numpy(), return_counts=True
    )
    text_idx = packed_keys >> 32
    term_idx = (packed_keys & 2**32 - 1).astype(np.int32)

    copies = batch["copies"].flatten()
    n_sources = pc.list_value_length(batch["copies"]).to_numpy()
    key_idx = np.repeat(np.arange(len(text_idx)), n_sources[text_idx])
    copy_idx = concat_ranges(
        lengths_to_bounds(n_sources)[text_idx], n_sources[text_idx]
    )
    weights = copies.field("n").to_numpy()[copy_idx]
    return pa.table(
        {
            "lang": batch["lang"].dictionary_encode().take(text_idx[key_idx]),
            "term": pa.DictionaryArray.from_arrays(term_idx[key_idx], terms.dictionary),
            "source": copies.field("source").dictionary_encode().take(copy_idx),
            "n": counts[key_idx] * weights,
            "n_docs": weights,
        }
    )


def _aggregate_by_term(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    """Aggregate tables from `_count_weighted_terms` into one row per language and term."""
    if not sum(map(len, tables)):
        return []
    counts = (
        pa.concat_tables(tables).unify_dictionaries().combine_chunks().to_batches()[0]
    )
    langs, terms, sources = (
        counts[name].indices.to_numpy() for name in ("lang", "term", "source")
    )
    order = np.lexsort((sources, terms, langs))
    is_new_term = run_starts(langs[order]) | run_starts(terms[order])
    is_new_source = is_new_term | run_starts(sources[order])
    term_bounds, source_bounds = (
        np.append(np.flatnonzero(mask), len(order))
        for mask in (is_new_term, is_new_source)
    )
    source_counts = pa.MapArray.from_arrays(
        np.searchsorted(source_bounds, term_bounds),
        counts["source"].take(order[is_new_source]).dictionary_decode(),
        pa.array(run_sums(counts["n"].to_numpy()[order], source_bounds)),
    )
    key_columns = {
        name: counts[name].take(order[is_new_term]).dictionary_decode()
        for name in ("lang", "term")
    }
    n_docs = run_sums(counts["n_docs"].to_numpy()[order], term_bounds)
    return pa.table(key_columns | {"n_docs": n_docs, "uses": source_counts}).to_batches(
        max_chunksize=2**15
    )


def _compute_group_totals(
    groups: DataFrame,
    terms: DataFrame,
    histogram: DataFrame,
    settings: DivergenceSettings,
) -> DataFrame:
    """Return, per source, the language's vocabulary size `n_kept` and the denominators `total` and `lang_total`."""
    lang_totals = terms.groupBy("lang").agg(
        F.count("*").alias("n_kept"), F.sum("n_in_lang").alias("in_lang")
    )
    source_totals = histogram.groupBy(*GROUP).agg(
        F.sum(F.col("n") * F.col("n_terms")).alias("in_source")
    )
    return (
        groups.join(source_totals, list(GROUP), "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
        .selectExpr(
            *GROUP,
            "n_kept",
            f"greatest(in_source + {settings.smoothing} * n_kept, 1) AS total",
            f"greatest(in_lang + {settings.smoothing} * n_kept, 1) AS lang_total",
        )
    )


def _chi_square_term(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _score_source_pairs(
    terms: DataFrame,
    histogram: DataFrame,
    groups: DataFrame,
    settings: DivergenceSettings,
) -> DataFrame:
    """Return (lang, source, item, value) for every ordered pair of sources within a language.

    The baseline treats every vocabulary term as absent from both sources. `histogram`, each source's number of terms
    per occurrence count, corrects each side assuming no overlap. Only shared terms then need individual corrections.
    """
    left = groups.selectExpr(
        *GROUP, "n_kept", "total", f"{settings.share('0', 'total')} AS p0"
    )
    right = left.selectExpr("lang", "source AS item", "total AS item_total", "p0 AS q0")
    p = f"{settings.share('n', 'total')} AS p"
    q = f"{settings.share('m', 'item_total')} AS q"

    def sum_both_directions(
        df: DataFrame, build_expr: Callable[[Callable[[str, str], str]], str]
    ) -> DataFrame:
        """Sum the expression from `build_expr` per pair, for both source-to-item and item-to-source."""
        forward = build_expr(_chi_square_term)
        reverse = build_expr(lambda p, q: _chi_square_term(q, p))
        sums = df.groupBy(*GROUP, "item").agg(
            F.expr(f"sum({forward}) AS there"), F.expr(f"sum({reverse}) AS back")
        )
        return sums.selectExpr(
            "lang",
            "stack(2, source, item, there, item, source, back) AS (source, item, value)",
        )

    baseline = left.join(right, "lang").filter("source < item")
    one_sided = (
        histogram.join(left, list(GROUP))
        .selectExpr("*", p)
        .join(right, "lang")
        .filter("source != item")
    )
    source_terms = (
        terms.selectExpr("lang", "uses", "inline(uses)")
        .join(left, list(GROUP))
        .selectExpr(*GROUP, "uses", "p0", p)
    )
    source_pairs = source_terms.selectExpr(
        *GROUP, "p0", "p", "inline(uses) AS (item, m)"
    ).filter("source < item")
    shared = source_pairs.join(right, ["lang", "item"]).selectExpr("*", q)
    contributions = (
        sum_both_directions(baseline, lambda chi2: f"n_kept * {chi2('p0', 'q0')}"),
        sum_both_directions(
            one_sided,
            lambda chi2: f"n_terms * ({chi2('p', 'q0')} - {chi2('p0', 'q0')})",
        ),
        sum_both_directions(
            shared,
            lambda chi2: f"{chi2('p', 'q')} - {chi2('p', 'q0')} - {chi2('p0', 'q')} + {chi2('p0', 'q0')}",
        ),
    )
    return (
        reduce(DataFrame.union, contributions)
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def _score_source_terms(
    terms: DataFrame, groups: DataFrame, settings: DivergenceSettings
) -> DataFrame:
    """Return (lang, source, item, value) for terms overrepresented in a source relative to its language."""
    source_terms = terms.select("lang", "term", "n_in_lang", F.inline("uses")).join(
        groups, list(GROUP)
    )
    frequencies = source_terms.withColumns(
        {
            "p": F.expr(settings.share("n", "total")),
            "q": F.expr(settings.share("n_in_lang", "lang_total")),
        }
    )
    return frequencies.filter("p > q").selectExpr(
        *GROUP, "term AS item", f"{_chi_square_term('p', 'q')} AS value"
    )


def _rank_values(scores: DataFrame, part: str) -> DataFrame:
    """Rank each source's rows by descending value. A filter on `rank` lets Spark take a top-k before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    )
    return scores.select(
        *GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
