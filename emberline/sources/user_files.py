"""Read user-supplied CSV files, which may have arbitrary columns and line endings or be malformed.

Each file is validated independently by its content, regardless of size. Valid files keep all their rows, and
malformed files yield none. As usual in Spark, files whose names start with "_" or "." are not treated as data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions import code_pages, csv_fields
from emberline.operators.records import MAX_RECORD_BYTES, join_quoted_lines
from emberline.operators.text_lines import with_fields
from emberline.sources.text_files import read_whole_files
from emberline.support.workspace import materialize

# Error messages by fault code, in order of precedence.
FAULT_MESSAGES = {
    "unreadable": "the file is not plain text, or has a line that is too long",
    "empty": "the file has nothing but blank lines",
    "not_utf8": "the file is not encoded as UTF-8",
    "unclosed_quote": "the file ends inside a quoted field",
    "record_too_long": "a quoted field runs on for too long",
}


class BrokenFileError(ValueError):
    """Raised when the input files cannot be read as a single table."""


class UserFiles(NamedTuple):
    """Read result: `files` has every file's `path` and `fault`, and `records` has the records of the valid files."""

    files: DataFrame
    records: DataFrame


def read_user_files(
    spark: SparkSession,
    path: str,
    id_col: str,
    multi_line: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    code_page: str | None = None,
) -> UserFiles:
    """Read the CSV files under `path` as (`id_col`, `line_no`, `line`) records, with IDs in path order.

    Records may be terminated by any mix of LF, CR and CRLF. With `multi_line`, line breaks in quoted fields are
    preserved exactly, and only files with such fields are shuffled to reassemble their records. Without it, every
    line is a record, and an unclosed quote or invalid UTF-8 byte affects only that line.

    If `code_page` is given (e.g. "cp1252"), files containing any invalid UTF-8 are decoded entirely with it. This
    fallback does not apply to files containing NUL bytes, such as UTF-16 files.
    """
    if code_page:
        decode_expr = code_pages.decode_bytes("line", code_page)
        has_bad_encoding = F.expr("not_utf8 AND has_zero_byte")
    else:
        decode_expr = "make_valid_utf8(line)"
        has_bad_encoding = F.col("not_utf8") & F.lit(multi_line)
    files_df, raw_lines = read_whole_files(spark, path, id_col, max_record_bytes)
    lines = raw_lines.filter(~has_bad_encoding).withColumn(
        "line", F.expr(f"IF(not_utf8, {decode_expr}, line)")
    )
    records = lines.select(id_col, "line_no", "line")
    quote_fault = F.lit(None).cast("string")
    if multi_line and not files_df.filter("opens_quotes").isEmpty():
        merged, malformed = join_quoted_lines(
            lines.filter("opens_quotes"), id_col, max_record_bytes=max_record_bytes
        )
        records = lines.filter("NOT opens_quotes").select(records.columns).union(merged)
        files_df = files_df.join(malformed, id_col, "left")
        quote_fault = F.col("fault")
    fault = (
        F.when(~F.col("readable"), "unreadable")
        .when(~F.col("has_text"), "empty")
        .when(has_bad_encoding, "not_utf8")
        .otherwise(quote_fault)
    )
    return UserFiles(
        files_df.select(id_col, "path", fault.alias("fault")),
        materialize(records, "file-records"),
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    code_page: str | None = None,
) -> tuple[list[str], DataFrame]:
    """Return the header and ordered rows (as strings) of a CSV file or a directory of files sharing one header.

    The header is a file's first non-blank record; column names may be empty or duplicated. Raises BrokenFileError
    if a file is malformed, if the headers differ (ignoring case), or if every file is empty.
    """
    files_df, records = read_user_files(
        spark, path, "file_id", multi_line, code_page=code_page
    )
    if malformed_file := files_df.filter("fault != 'empty'").orderBy("file_id").first():
        raise BrokenFileError(
            f"{malformed_file.path}: {FAULT_MESSAGES[malformed_file.fault]}"
        )
    records = records.filter(f"NOT {csv_fields.is_blank('line')}")
    first_records = records.groupBy("file_id").agg(
        F.min(F.struct("line_no", "line")).alias("first")
    )
    headers = materialize(
        with_fields(first_records.select("file_id", "first.*")), "file-headers"
    )
    header_groups = headers.groupBy(
        F.transform("fields", lambda name: F.lower(name))
    ).agg(F.min_by("fields", "file_id"))
    variants = [names for _, names in header_groups.take(2)]
    if len(variants) != 1:
        raise BrokenFileError(
            f"{path}: {'the files have different headers' if variants else FAULT_MESSAGES['empty']}"
        )
    data_rows = records.join(headers, ["file_id", "line_no"], "left_anti").orderBy(
        "file_id", "line_no"
    )
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS _{index}"
        for index in range(len(variants[0]))
    )
    return variants[0], with_fields(data_rows).selectExpr(*field_exprs)
