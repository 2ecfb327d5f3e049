"""Remove repeated runs of lines from a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a run of at most `min_lines` lines that meets the line or character threshold. Its fingerprint is its
minimum line hash, so two copies of a run are guaranteed to share one. Fingerprint positions are joined on the
hash, and only repeated fingerprints are expanded in both directions to the windows that selected them. Each such
window is compared with its first occurrence in the corpus, which avoids generating pairs of duplicates.
Overlapping windows together cover the whole repeated run.

Implemented entirely with DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    Store,
    join_by_key,
    null_safe_join,
    broadcast_if_small,
    get_key_columns,
    unique_column_name,
    work_tables,
)
from emberline.support.workspace import materialize

MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class LineDedupSettings:
    """Line deduplication thresholds: a repeated run is deleted if it reaches `min_lines` or `min_chars`.

    The default `min_chars` catches any run of over 50 words, even on a single line.

    `min_documents` adds a document frequency filter: later occurrences of a line found in at least that many
    documents are also deleted, regardless of length. It is disabled by default because in a large corpus it
    removes every common line, such as "}".
    """

    min_lines: int = 3
    min_chars: int = 100
    min_documents: int | None = None

    def __post_init__(self) -> None:
        if any(
            size is not None and size < 1
            for size in (self.min_lines, self.min_chars, self.min_documents)
        ):
            raise ValueError("min_lines, min_chars and min_documents must be positive")


def repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return the key and `line_numbers` (sorted, 1-based) of each document that has lines to delete.

    A line is a duplicate if it is part of a long enough run that also starts at an earlier position, in the same
    document or in one with a smaller id. Ties on id are broken by text hash, and null ids sort last. Lines are
    split on line feeds and trimmed before comparison. Blank lines are preserved, and neither count toward nor
    break a run. Duplicate rows are treated as a single document, not as copies of each other.
    """
    with work_tables(docs.sparkSession, "line-dedup") as store:
        hashed = store(_hash_lines(docs))
        fingerprints = _select_fingerprints(hashed, settings)
        # Materialize the aggregates: Spark only splits skewed join keys when it shuffles both sides for the join.
        repeated_fingerprints = store(
            fingerprints.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        matched = fingerprints.join(repeated_fingerprints, "fingerprint", "left_semi")
        positions = store(
            matched.groupBy(*KEY).agg(F.collect_set("index").alias("indexes"))
        )
        runs = _expand_to_windows(null_safe_join(hashed, positions, KEY), settings)
        windows = store(
            runs.unionByName(_find_boilerplate(hashed, settings, store))
            if settings.min_documents
            else runs
        )
        window_stats = windows.groupBy("window").agg(
            F.min(_place()).alias("first"), F.count("*").alias("n_places")
        )
        duplicates = windows.join(
            store(window_stats.filter("n_places > 1")), "window"
        ).filter(_place() > F.col("first"))
        lines = duplicates.select(*KEY, F.explode("line_numbers").alias("line"))
        by_document = lines.groupBy(*KEY).agg(
            F.sort_array(F.collect_set("line")).alias("line_numbers")
        )
        return materialize(by_document, "repeated-lines")


def delete_repeated_runs(
    docs: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    deleted_column: str | None = None,
) -> DataFrame:
    """Remove the lines found by `repeated_lines` from `text`, preserving all rows and other columns.

    Texts without duplicate lines are unchanged, including null and empty ones. A text whose lines are all
    deleted becomes empty. If given, `deleted_column` is set to the deleted line numbers.
    """
    line_numbers_col = unique_column_name("line_numbers")
    duplicates = broadcast_if_small(
        repeated_lines(docs, settings), 1 + F.size("line_numbers") / 8
    )
    joined = join_by_key(
        docs, duplicates.withColumnRenamed("line_numbers", line_numbers_col), "left"
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(1), F.size(lines)), F.col(line_numbers_col)
        )
        return F.array_join(
            F.transform(retained_numbers, lambda number: F.element_at(lines, number)),
            "\n",
        )

    # Wrap the lines in a one-element array so the text is split once instead of once per line.
    deduped_text = F.transform(F.array(F.split("text", "\n")), drop_duplicate_lines)[0]
    updates = {
        "text": F.when(F.col(line_numbers_col).isNull(), F.col("text")).otherwise(
            deduped_text
        )
    }
    if deleted_column:
        updates[deleted_column] = F.coalesce(line_numbers_col, F.array())
    return joined.withColumns(updates).drop(line_numbers_col)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's key and a `lines` array with the number, hash and length of each non-blank line."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split(docs["text"], "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    lines = F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["chars"] > 0
    )
    return docs.select(
        *(column.alias(name) for column, name in zip(get_key_columns(docs), KEY)),
        lines.alias("lines"),
    )


def _select_fingerprints(hashed: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return (key, index, fingerprint) for each line whose hash is the rightmost minimum of some window."""
    lines = _with_neighbours(
        hashed.withColumn("index", F.explode(F.sequence(F.lit(0), F.size("lines")))),
        settings,
    )
    is_fingerprint = reduce(
        or_,
        (
            _is_window_minimum(offsets, settings)
            for offsets in _get_window_offsets(settings)
        ),
    )
    return lines.filter(is_fingerprint).select(
        *KEY, "index", _line_at_offset(0)["hash"].alias("fingerprint")
    )


def _expand_to_windows(matched: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return (key, window, line_numbers) for each window whose fingerprint is at `indexes`; `window` is a hash."""

    def build_window(offsets: range) -> Column:
        window_hash = F.xxhash64(
            *(_line_at_offset(offset)["hash"] for offset in offsets)
        )
        numbers = F.array(*(_line_at_offset(offset)["number"] for offset in offsets))
        return F.when(
            _is_window_minimum(offsets, settings),
            F.struct(window_hash.alias("window"), numbers.alias("line_numbers")),
        )

    lines = _with_neighbours(
        matched.withColumn("index", F.explode("indexes")), settings
    )
    windows = lines.select(
        *KEY,
        F.explode(F.array(*map(build_window, _get_window_offsets(settings)))).alias(
            "extent"
        ),
    )
    return windows.filter("extent IS NOT NULL").select(*KEY, "extent.*")


def _find_boilerplate(
    hashed: DataFrame, settings: LineDedupSettings, store: Store
) -> DataFrame:
    """Return lines under `min_chars` found in at least `min_documents` documents, in the `_expand_to_windows` schema."""

    def find_frequent_hashes(df: DataFrame) -> DataFrame:
        return store(
            df.groupBy("hash")
            .count()
            .filter(F.col("count") >= settings.min_documents)
            .drop("count")
        )

    short_lines = hashed.select(*KEY, F.inline("lines")).filter(
        F.col("chars") < settings.min_chars
    )
    # Prefilter on occurrence count, which is cheaper than counting distinct documents and rules out most lines.
    candidates = store(
        short_lines.join(find_frequent_hashes(short_lines), "hash", "left_semi")
    )
    boilerplate = candidates.join(
        find_frequent_hashes(candidates.select("hash", *KEY).distinct()),
        "hash",
        "left_semi",
    )
    return boilerplate.select(
        *KEY,
        F.xxhash64("hash").alias("window"),
        F.array("number").alias("line_numbers"),
    )


def _get_window_offsets(settings: LineDedupSettings) -> list[range]:
    """Return the relative offsets of every run of at most `min_lines` lines that contains the current line."""
    return [
        range(-lookback, length - lookback)
        for length in range(1, settings.min_lines + 1)
        for lookback in range(length)
    ]


def _line_at_offset(offset: int) -> Column:
    return F.col(f"step{offset}")


def _with_neighbours(indexed: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Select the key, `index` and the surrounding lines for `_line_at_offset`; out-of-range lines are null."""
    offsets = range(1 - settings.min_lines, settings.min_lines)
    return indexed.select(
        *KEY,
        "index",
        *(
            F.get("lines", F.col("index") + offset).alias(f"step{offset}")
            for offset in offsets
        ),
    )


def _is_window_minimum(offsets: range, settings: LineDedupSettings) -> Column:
    """Check whether the lines at `offsets` form a window whose rightmost minimum hash is at offset 0."""
    current_hash = _line_at_offset(0)["hash"]
    is_minimum = (
        (
            _line_at_offset(offset)["hash"] > current_hash
            if offset > 0
            else _line_at_offset(offset)["hash"] >= current_hash
        )
        for offset in offsets
    )
    n_chars = reduce(
        add, (_line_at_offset(offset)["chars"].cast("long") for offset in offsets)
    )
    return reduce(and_, is_minimum) & (
        F.lit(len(offsets) == settings.min_lines) | (n_chars >= settings.min_chars)
    )


def _place() -> Column:
    return F.struct(
        F.coalesce("doc_id", F.lit(MAX_ID)).alias("doc_id"),
        "digest",
        F.col("line_numbers")[0].alias("line"),
    )
