"""Text span utilities shared by the scanners: reporting, redaction and training example generation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    select_keyed_texts,
    get_key_arrays,
    map_texts,
    deterministic_sample,
)
from emberline.support.small_tables import create_small_table

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)

EXAMPLE_SCHEMA = "text string, path string, spans array<struct<kind: string, start: long, end: long>>"

PASSAGE_CHARS = 240


class Span(NamedTuple):
    """A code point range [`start`, `end`) detected by a rule or a model."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


class Segment(NamedTuple):
    """A segment of a synthetic example. `kind` is its label, or None for non-sensitive text."""

    text: str
    kind: str | None = None


def scan_texts(
    texts: DataFrame,
    find_spans: Callable[[pa.RecordBatch], list[list[Span]]],
    redact: bool,
) -> DataFrame:
    """Apply `find_spans` to `select_keyed_texts` rows; return the key, `spans` and, if `redact`, `redacted` text."""

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans_by_text = find_spans(batch)
        columns = get_key_arrays(batch) | {
            "spans": pa.array(
                [list(map(tuple, spans)) for spans in spans_by_text], _SPANS_ARROW_TYPE
            )
        }
        if redact:
            columns["redacted"] = pa.array(
                map(redacted, batch["text"].to_pylist(), spans_by_text), pa.string()
            )
        return columns

    return map_texts(
        texts,
        scan_batch,
        f"{KEY_COLUMNS}, spans {SPANS_SCHEMA}" + ", redacted string" * redact,
    )


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in `text` with a tag such as <EMAIL>. Overlapping spans are merged under the first tag."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def build_coverage_mask(length: int, spans: Iterable[Span]) -> bytearray:
    """Return a mask with 1 for each code point covered by a span and 0 elsewhere."""
    covered = bytearray(length)
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return covered


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of "kind:start:end"."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int,
    passage_chars: int,
    seed: int,
    build_example: Callable[[Random, str], tuple[str | None, list[Segment]]],
) -> DataFrame:
    """Generate labelled examples (text, path, spans) from an unlabelled corpus.

    `build_example` inserts synthetic values and hard negatives into a passage, and returns a file name and the
    segments. Passages are `passage_chars`-character excerpts at random offsets in at most `n_examples` documents,
    so a model learns to treat the corpus's own prose as negative. These two parameters bound the sample size.
    """
    texts = select_keyed_texts(docs)
    start = 1 + F.pmod("digest", F.greatest(F.length("text") - passage_chars, F.lit(1)))
    excerpts = texts.select(
        *KEY, F.substr("text", start.cast("int"), F.lit(passage_chars)).alias("passage")
    )
    sample = (
        deterministic_sample(excerpts, n_examples, seed, *KEY)
        .toArrow()["passage"]
        .to_pylist()
    )
    # Drop the first and last words, which may be truncated.
    passages = [" ".join(passage.split(" ")[1:-1]) for passage in sample] or [""]
    rng, examples = Random(seed), []
    for i in range(n_examples):
        path, segments = build_example(rng, passages[i % len(passages)])
        spans, position = [], 0
        for segment in segments:
            if segment.kind:
                spans.append(
                    {
                        "kind": segment.kind,
                        "start": position,
                        "end": position + len(segment.text),
                    }
                )
            position += len(segment.text)
        examples.append(("".join(segment.text for segment in segments), path, spans))
    return create_small_table(docs.sparkSession, examples, EXAMPLE_SCHEMA)


def insert_snippets(
    rng: Random,
    passage: str,
    known_spans: Iterable[Span],
    snippets: list[list[Segment]],
) -> list[Segment]:
    """Segment a passage, keeping `known_spans` labelled and inserting snippets at random word boundaries after them."""
    segments, position = [], 0
    for span in sorted(known_spans, key=lambda span: span.start):
        if span.start >= position:
            segments += [
                Segment(passage[position : span.start]),
                Segment(passage[span.start : span.end], span.kind),
            ]
            position = span.end
    words = passage[position:].split(" ")
    insertion_points = sorted(rng.randrange(len(words) + 1) for _ in snippets)
    for snippet, start, end in zip(snippets, [0, *insertion_points], insertion_points):
        separator = Segment(rng.choice("    \n"))
        segments += [
            Segment(" ".join(words[start:end])),
            separator,
            *snippet,
            separator,
        ]
    return [
        *segments,
        Segment(" ".join(words[insertion_points[-1] if insertion_points else 0 :])),
    ]


def fill_template(template: str, value: Segment) -> list[Segment]:
    """Split a template into segments, substituting `value` for the {} placeholder."""
    prefix, suffix = template.split("{}")
    return [Segment(prefix), value, Segment(suffix)]


def random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    """Generate a random string from `alphabet`. `max_length` defaults to `min_length`."""
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def collect_training_sample(examples: DataFrame, n_rows: int, seed: int) -> pa.Table:
    """Collect at most `n_rows` examples. The selected rows and their order are independent of partitioning."""
    return deterministic_sample(
        clean_examples(examples), n_rows, seed, "text", "path", "spans"
    ).toArrow()


def clean_examples(examples: DataFrame) -> DataFrame:
    """Select the example columns, replacing null texts and span lists with empty values. `path` is optional."""
    path = examples["path"] if "path" in examples.columns else F.lit(None)
    return examples.select(
        F.coalesce("text", F.lit("")).alias("text"),
        path.cast("string").alias("path"),
        F.coalesce(F.array_compact("spans"), F.array()).alias("spans"),
    )
