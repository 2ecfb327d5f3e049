"""Detect benchmark contamination with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains
`needed` of the `m` shingles must contain at least one of any `m - needed + 1`. Only that many shingles are
therefore joined with the corpus, choosing those with the lowest corpus frequency. Length and position filters
prune most candidate pairs, and the rest are verified against the actual words.

The benchmark is never broadcast. Tasks receive a bit filter of bounded size, which drops irrelevant corpus
shingles before the shuffle and does not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    join_by_key,
    null_safe_join,
    broadcast_if_small,
    select_keyed_texts,
    get_key_arrays,
    map_texts,
    work_tables,
)
from emberline.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    lengths_to_bounds,
    concat_ranges,
)
from emberline.support.workspace import materialize

# The bit filter scales with the number of members, from 128 kB to 16 MB.
FILTER_BITS_PER_MEMBER = 1024
FILTER_BITS = (2**20, 2**27)


@dataclass(frozen=True)
class MatchSettings:
    """Parameters for matching benchmark windows against documents.

    A window matches a document span of the same length that has at least `percent` percent of its shingles at the
    same offsets. 100 requires identical words; lower values allow substitutions. An item shorter than
    `window_words` forms a single window, and a window shorter than `shingle_words` forms a single shingle.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.percent <= 100
        ):
            raise ValueError(
                "expected 1 <= shingle_words <= window_words and 0 < percent <= 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the key, n_words, matched `spans` and matched `item_ids` for each row of `docs`.

    `benchmark` has the columns item_id and text. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased. `spans` are the maximal word ranges (start, end; zero-based, end exclusive) covered by window
    matches, and `item_ids` are the distinct items with a matching window, sorted as strings.

    Null and empty texts have no words and never match, on either side. An item with a null id contributes to
    `spans` but is omitted from `item_ids`. Duplicate items count once.
    """
    texts = select_keyed_texts(docs)
    with work_tables(docs.sparkSession, "decontamination") as store:
        item_windows = store(_build_benchmark_windows(benchmark, settings))
        windows = item_windows.drop("item_id").dropDuplicates(["window"])
        widths = [
            row.width for row in item_windows.select("width").distinct().collect()
        ]
        prefixes = store(_select_prefix_shingles(windows, texts, widths, settings))
        candidates = store(
            _find_candidate_matches(
                texts, _broadcast_bit_filter(prefixes), widths, settings
            )
        )
        matches = store(_verify_matches(candidates, prefixes, settings))
        doc_matches = null_safe_join(
            _collect_matched_spans(matches),
            _collect_matched_items(matches, item_windows),
            KEY,
        )
        report = null_safe_join(
            candidates.select(*KEY, "n_words"), doc_matches, KEY, "left"
        )
        non_null_arrays = {
            name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
        }
        return materialize(report.withColumns(non_null_arrays), "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of `docs` that match any benchmark window, preserving all columns."""
    contaminated = (
        find_contamination(docs, benchmark, settings)
        .filter(F.size("spans") > 0)
        .select(*KEY)
    )
    return join_by_key(docs, broadcast_if_small(contaminated), "left_anti")


def _build_benchmark_windows(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return (item_id, words, width, shingles, window) for each sliding window; `window` is a hash of the words."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        item_lengths = words.counts[words.text_of]
        lengths = np.minimum(item_lengths, settings.window_words)
        starts = np.flatnonzero(words.places + lengths <= item_lengths)
        lengths, widths = lengths[starts], np.minimum(
            lengths[starts], settings.shingle_words
        )
        hashes_by_width = np.zeros((settings.shingle_words + 1, len(words)), np.int64)
        for width in np.unique(widths):
            positions, hashes = words.shingles(width)
            hashes_by_width[width, positions] = hashes.view(np.int64)
        n_shingles = lengths - widths + 1
        shingles = hashes_by_width[
            np.repeat(widths, n_shingles), concat_ranges(starts, n_shingles)
        ]
        return {
            "item_id": batch["item_id"].take(words.text_of[starts]),
            "words": to_list_array(
                words.strings(concat_ranges(starts, lengths)),
                lengths_to_bounds(lengths),
            ),
            "width": widths.astype(np.int32),
            "shingles": to_list_array(shingles, lengths_to_bounds(n_shingles)),
        }

    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    windows = map_texts(
        items,
        extract_windows,
        "item_id string, words array<string>, width int, shingles array<long>",
    )
    return windows.withColumn("window", F.xxhash64("words"))


def _broadcast_bit_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a bitmap with a bit set for each value of the `shingle` column, indexed by the value's low bits."""
    target_bits = 1 << (FILTER_BITS_PER_MEMBER * shingles.count()).bit_length()
    n_bits = min(max(target_bits, FILTER_BITS[0]), FILTER_BITS[1])
    bit_indices = shingles.selectExpr(f"pmod(shingle, {n_bits}) AS bit")
    masks = bit_indices.groupBy(F.expr("bit div 64 AS slot")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    mask_table = masks.toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[mask_table["slot"].to_numpy()] = mask_table["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _filter_shingles(
    words: TokenizedTexts, bit_filter: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each shingle that passes the filter, sorted by word index."""
    starts = [np.empty(0, np.int64)]
    shingles = [np.empty(0, np.int64)]
    for width in widths:
        positions, hashes = words.shingles(width)
        bit_indices = hashes.view(np.int64) & (8 * len(bit_filter) - 1)
        passed = np.flatnonzero((bit_filter[bit_indices >> 3] >> (bit_indices & 7)) & 1)
        starts.append(positions[passed])
        shingles.append(hashes[passed].view(np.int64))
    order = np.argsort(np.concatenate(starts), kind="stable")
    return np.concatenate(starts)[order], np.concatenate(shingles)[order]


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int], settings: MatchSettings
) -> DataFrame:
    """Return each window's prefix (its rarest shingles) as (shingle, offset, window, words, width, needed) rows.

    Prefix shingles that do not occur in the corpus are omitted.
    """
    shingles = windows.select(
        "window",
        "words",
        "width",
        F.size("shingles").alias("n_shingles"),
        F.expr(f"(size(shingles) * {settings.percent} + 99) div 100 AS needed"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    bit_filter = _broadcast_bit_filter(shingles)

    def count_shingles(batch: pa.RecordBatch) -> dict:
        _, hashes = _filter_shingles(
            TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True),
            bit_filter.value,
            widths,
        )
        return dict(
            zip(("shingle", "frequency"), np.unique(hashes, return_counts=True))
        )

    counts = map_texts(
        texts.select("text"), count_shingles, "shingle long, frequency long"
    )
    frequencies = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    prefixes = ranked.filter(
        "rank <= n_shingles - needed + 1 AND frequency IS NOT NULL"
    )
    return prefixes.select("shingle", "offset", "window", "words", "width", "needed")


def _find_candidate_matches(
    texts: DataFrame, bit_filter: Broadcast, widths: list[int], settings: MatchSettings
) -> DataFrame:
    """Return each row's key, n_words and candidate prefix shingles (`seen`).

    Each candidate includes the surrounding words that a matching window could cover.
    """
    context_radius = settings.window_words - 1

    def extract_candidates(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        starts, shingles = _filter_shingles(words, bit_filter.value, widths)
        text_indices = words.text_of[starts]
        positions = starts - words.bounds[text_indices]
        n_preceding = np.minimum(positions, context_radius)
        lengths = n_preceding + np.minimum(
            words.counts[text_indices] - positions, context_radius + 1
        )
        contexts = to_list_array(
            words.strings(concat_ranges(starts - n_preceding, lengths)),
            lengths_to_bounds(lengths),
        )
        candidates = pa.StructArray.from_arrays(
            [shingles, positions, contexts], ["shingle", "place", "around"]
        )
        return get_key_arrays(batch) | {
            "n_words": words.counts,
            "seen": to_list_array(candidates, np.searchsorted(starts, words.bounds)),
        }

    candidates_ddl = (
        "seen array<struct<shingle: long, place: long, around: array<string>>>"
    )
    return map_texts(
        texts, extract_candidates, f"{KEY_COLUMNS}, n_words long, {candidates_ddl}"
    )


def _verify_matches(
    candidates: DataFrame, prefixes: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Verify candidates against the window's words, returning one or more (key, window, start, end) rows per match."""
    exploded = candidates.select(*KEY, "n_words", F.inline("seen"))
    pairs = exploded.join(prefixes, "shingle").withColumn(
        "start", F.col("place") - F.col("offset")
    )
    in_bounds = pairs.filter("start >= 0 AND start + size(words) <= n_words")
    span_sql = f"slice(around, int(least(place, {settings.window_words - 1})) - offset + 1, size(words))"
    shingle_match_sql = "i -> slice(stretch, i, width) = slice(words, i, width)"
    match_count_sql = (
        f"size(filter(sequence(1, size(words) - width + 1), {shingle_match_sql}))"
    )
    verified = in_bounds.filter(
        f"exists(array({span_sql}), stretch -> stretch = words OR {match_count_sql} >= needed)"
    )
    return verified.select(
        *KEY, "window", "start", F.expr("start + size(words) AS end")
    )


def _collect_matched_spans(matches: DataFrame) -> DataFrame:
    by_start = Window.partitionBy(*KEY).orderBy("start")
    longest_matches = matches.groupBy(*KEY, "start").agg(F.max("end").alias("end"))
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = longest_matches.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = with_start_flags.withColumn(
        "span", F.count_if("opens").over(by_start)
    )
    spans = with_span_ids.groupBy(*KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _collect_matched_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    items = (
        matches.select(*KEY, "window")
        .distinct()
        .join(item_windows.select("window", "item_id"), "window")
    )
    return items.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
