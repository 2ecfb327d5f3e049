"""Small synthetic test corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.support.small_tables import create_small_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "n_words",
    "kept",
    "node",
    "count",
    "line",
    "lines",
    "line_numbers",
    "good",
    "spans",
    "path",
    "host",
    "length",
    "offset",
    "piece",
    "ids",
    "score",
    "in_target",
    "size",
    "window",
    "component_id",
    "part",
    "speaker",
)

_SYLLABLES = "ba do ki lu mer nas op qui ren sta tho vel wim zu é ñor ül".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, n_words: int, words_per_line: int = 25) -> str:
    """Generate synthetic sentences, wrapped at `words_per_line` words."""
    words = [word + "." * (rng.random() < 0.1) for word in generate_words(rng, n_words)]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = Random(first_id)
    duplicate_text = generate_text(rng, 70)
    long_line = " ".join(generate_words(rng, 60_000))
    texts = [
        None,
        "",
        " \t\n\r\n",
        "x",
        "Émile ÉMILE \U0001f525 \x00",
        "y" * 300_000,
        long_line,
        generate_text(rng, 40_000, 3),
    ]
    rows = list(enumerate(texts, first_id))
    rows += [(first_id + 20, duplicate_text)] * 2 + [
        (first_id + 20, generate_text(rng, 60)),
        (first_id + 21, None),
        (first_id + 21, None),
    ]
    return [
        *rows,
        (None, generate_text(rng, 80)),
        (None, None),
        (-5, generate_text(rng, 55)),
        (2**63 - 2, generate_text(rng, 55)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal ones."""
    docs_df = create_small_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return docs_df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_tables(spark: SparkSession, data_dir: Path, **tables: DataFrame) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def spaced_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Lowercase A-Z and tokenize into runs of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `tests.support.rows`."""
    return sorted(rows, key=repr)
