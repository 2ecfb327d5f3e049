"""Tests for malformed, unusually formatted and late-arriving user uploads. All test data is synthetic."""

import csv
import io
import random
import re
from dataclasses import replace

import pytest

from emberline.functions import csv_fields
from emberline.operators import uploads
from emberline.operators.labelling import SEVERITY_CONFIG_ALL_FEATURES, Labeller
from emberline.operators.records import join_quoted_lines
from emberline.plans.score import (
    read_result_records,
    score_csv,
    score_upload_folder,
    score_uploads,
)
from emberline.sources.models import load_model, save_model
from emberline.sources.tables import read_table
from emberline.streaming.uploads import UploadResults
from tests.odd_tables import HEADER, make_csv_line
from tests.support import rows

LINES = [
    (1, 1, HEADER),
    (1, 2, make_csv_line()),
    (1, 3, "junk"),
    (1, 4, make_csv_line(prcp_sum_0="")),
    (2, 1, "name,city"),
    (2, 2, "bob,paris"),
]


def make_lines_df(spark, lines):
    return spark.createDataFrame(lines, "upload_id bigint, line_no bigint, line string")


@pytest.fixture(scope="module")
def medians_dir(spark, small_dir, model, tmp_path_factory):
    """Save a model that includes imputation medians and return its directory."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    labeller = Labeller.fit(
        read_table(spark, small_dir, "fire_weather"), SEVERITY_CONFIG_ALL_FEATURES
    )
    save_model(spark, replace(model, labeller=labeller), model_dir)
    return model_dir


def test_invalid_rows_are_not_imputed_or_scored_in_batch_or_preview(
    spark, medians_dir, descriptions, tmp_path
):
    scored_df = score_uploads(
        make_lines_df(spark, LINES), medians_dir, descriptions, str(tmp_path)
    ).lines
    for result_df in (
        scored_df,
        uploads.preview_predictions(
            make_lines_df(spark, LINES), load_model(spark, medians_dir)
        ),
    ):
        assert rows(
            result_df.selectExpr("upload_id", "line_no", "predicted_class IS NULL")
        ) == [(1, 2, False), (1, 3, True), (1, 4, True)]
    assert [path.suffix for path in (tmp_path / "files").rglob("part-*")] == [".csv"]


def test_invalid_rows_are_not_imputed_or_scored_in_streaming(
    spark, medians_dir, tmp_path
):
    results = UploadResults(spark, str(tmp_path))
    results.add_batch(make_lines_df(spark, LINES), 0, load_model(spark, medians_dir))
    outcomes = [
        row[2]
        for row in rows(results.lines().select("upload_id", "line_no", "outcome"))
    ]
    assert outcomes[0] in "ABCDEFG" and outcomes[1:] == [
        "unscored",
        "unscored",
        "refused",
    ]


def test_batch_carries_forward_only_lines_awaiting_header(spark, model, tmp_path):
    results = UploadResults(spark, str(tmp_path))
    read_pending_lines = lambda batch_id: rows(
        spark.read.parquet(f"{tmp_path}/parked/batch={batch_id}").select(
            "upload_id", "line_no"
        )
    )
    for batch_id, lines in enumerate(
        [[LINES[2], LINES[5]], [LINES[0]], [LINES[3], LINES[4]]]
    ):
        results.add_batch(make_lines_df(spark, lines), batch_id, model)
    assert [read_pending_lines(batch_id) for batch_id in range(3)] == [
        [(1, 3), (2, 2)],
        [(2, 2)],
        [],
    ]
    assert rows(results.tally()) == [(1, "unscored", 2), (2, "refused", 1)]


def test_score_csv_preserves_quoted_newlines_and_duplicate_column_names(
    spark, small_dir, descriptions, tmp_path
):
    header = ["note", *HEADER.split(","), "temp_mean_0", "note"]
    record = ['two\nlines, "quoted"', *make_csv_line().split(","), "junk", "x"]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, record])
    score_csv(
        spark, str(tmp_path / "in.csv"), small_dir, descriptions, str(tmp_path / "out")
    )
    (output_path,) = (tmp_path / "out").rglob("part-*.csv")
    output_header, output_record = csv.reader(
        output_path.open(encoding="utf-8", newline="")
    )
    assert output_header == [*header, *uploads.PREDICTION_NAMES]
    assert output_record[: len(record)] == record and output_record[
        len(record)
    ] in list("ABCDEFG")


@pytest.fixture
def small_tasks(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
def test_score_csv_preserves_record_order_across_partitions(
    spark, small_dir, descriptions, tmp_path, small_tasks, line_end
):
    records = [
        [f'note {number},\n"more"', "", *make_csv_line().split(",")]
        for number in range(200)
    ]
    with open(tmp_path / "in.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["note", "gap", *HEADER.split(",")], [], *records]
        )
    score_csv(
        spark, str(tmp_path / "in.csv"), small_dir, descriptions, str(tmp_path / "out")
    )
    paths = sorted((tmp_path / "out").rglob("part-*.csv"))
    output_records = [
        record
        for path in paths
        for record in list(csv.reader(path.open(encoding="utf-8", newline="")))[1:]
    ]
    assert [record[: len(records[0])] for record in output_records] == records
    assert all(record[len(records[0])] in list("ABCDEFG") for record in output_records)
    assert len(paths) > 1


@pytest.mark.parametrize("lines_per_piece", [2, 1000])
def test_records_match_csv_reader_regardless_of_chunk_boundaries(
    spark, lines_per_piece
):
    rng = random.Random(7)
    fields = [
        "",
        "plain",
        '5" pipe',
        '"a,b"',
        '"a\nb"',
        '"\n\n"',
        '"a\r\nb"',
        '"\r"',
        '"x""\n""y"',
        '"\n,""\n"',
        '""',
    ]

    def make_record():
        return ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\r"])

    csv_texts = ["".join(make_record() for _ in range(12)) for _ in range(20)]
    lines = [
        (upload_id, line_no, *line)
        for upload_id, text in enumerate([*csv_texts, f'{csv_texts[0]}x,"open\n\n'])
        for line_no, line in enumerate(
            re.findall(r"([^\r\n]*)(\r\n?|\n)", text), start=1
        )
    ]
    lines_df = spark.createDataFrame(
        lines, "upload_id bigint, line_no bigint, line string, ending string"
    )
    records_df, malformed_df = join_quoted_lines(lines_df, "upload_id", lines_per_piece)
    assert rows(malformed_df) == [(len(csv_texts), "unclosed_quote")]
    expected = [
        (upload_id, *numbered_record)
        for upload_id, text in enumerate(csv_texts)
        for numbered_record in enumerate(
            csv.reader(io.StringIO(text, newline="")), start=1
        )
    ]
    assert (
        sorted(
            rows(
                records_df.selectExpr(
                    "upload_id", "line_no", csv_fields.split_line("line")
                )
            )
        )
        == expected
    )


def test_score_upload_folder_scores_multiline_csv_files_independently(
    spark, small_dir, descriptions, tmp_path
):
    columns = HEADER.split(",")
    values = make_csv_line().split(",")
    note = ' größer,\r\n\n"火" '
    records_by_file = {
        "a.csv": [
            ["two\nlines", *columns, columns[0]],
            [note, *values, "junk"],
            [" x ", "", *values[1:], "1"],
        ],
        "b.csv": [columns[::-1], values[::-1]],
        "c.csv": [columns[2:], values[2:]],
    }
    (tmp_path / "in").mkdir()
    for name, records in records_by_file.items():
        with open(tmp_path / "in" / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(records)
    report_df = score_upload_folder(
        spark, str(tmp_path / "in"), small_dir, descriptions, str(tmp_path / "out")
    )
    assert rows(
        report_df.select("upload_id", "missing_columns", "rows", "rows_scored")
    ) == [(1, [], 2, 1), (2, [], 1, 1), (3, columns[:2], 0, 0)]
    (output_path,) = (tmp_path / "out" / "files" / "upload_id=1").rglob("part-*.csv")
    header, scored, unscored = csv.reader(
        output_path.open(encoding="utf-8", newline="")
    )
    assert [
        record[: -len(uploads.PREDICTION_NAMES)]
        for record in (header, scored, unscored)
    ] == records_by_file["a.csv"]
    assert rows(read_result_records(spark, str(tmp_path / "out"))) == [
        (1, 1, scored),
        (1, 2, unscored),
        (2, 1, values[::-1] + scored[-len(uploads.PREDICTION_NAMES) :]),
    ]
