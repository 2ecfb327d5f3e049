"""Tests for directories containing empty or malformed files. All data is synthetic and deliberately corrupted."""

import csv
import gzip
import io
import json
import random
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from emberline.functions import csv_fields
from emberline.plans.score import count_result_classes, score_csv, score_upload_folder
from emberline.sources.text_files import write_named_files
from emberline.sources.user_files import BrokenFileError, read_user_files
from tests.odd_tables import HEADER, make_csv_line
from tests.support import rows, settings

LINES = [HEADER, *(make_csv_line(temp_mean_0=str(number)) for number in range(100))]
SMALL_BLOCKS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 0,
}


def write_files(directory, contents):
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def collect_by_file_name(df):
    return {unquote(Path(row.path).name): row for row in df.collect()}


def test_many_small_files_use_few_listing_tasks_and_balanced_partitions(
    spark, tmp_path
):
    sc = spark.sparkContext
    cores = spark.sparkContext.defaultParallelism
    for number in range(20 * cores + 40):
        write_files(
            tmp_path / str(number),
            {"rows.csv": "1,2\n" * (20_000 if number < 6 else 1)},
        )
    sc.setJobGroup("many-files", "reading many small files")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        _, records = read_user_files(spark, str(tmp_path), "file_id")
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many-files"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < 20 * cores + 40
    assert all(
        last == count
        for _, last, count in rows(
            records.groupBy("file_id").agg(F.max("line_no"), F.count("*"))
        )
    )
    rows_per_file = [
        count for _, count in records.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 120_034 + 20 * cores and max(
        rows_per_file
    ) < 0.7 * sum(rows_per_file)
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_reports_every_file_status_and_scores_only_valid_files(
    spark, small_dir, descriptions, tmp_path
):
    valid = {
        "lf.csv": "\n".join(LINES),
        "crlf.csv": "\r\n".join([*LINES, ""]),
        "cr é%20[1].csv": "\r".join(LINES),
    }
    rejected = {
        "no bytes.csv": ("", "empty"),
        "mark.csv": ("\ufeff", "empty"),
        "blank.csv": (" \r\n\t\n\r", "empty"),
        "open.csv": ("\n".join([*LINES[:3], '"oops', *LINES[3:]]), "unclosed_quote"),
        "open and large.csv": (
            "\r".join([HEADER, '1,"oops', *["1,2"] * 540_000]),
            "unclosed_quote",
        ),
        "open header.csv": ('"name', "unclosed_quote"),
        "other.csv": ("name,city\nbob,paris", "missing_columns"),
        "packed.csv.gz": (gzip.compress(valid["lf.csv"].encode()), "unreadable"),
        "not packed.csv.gz": (valid["lf.csv"], "unreadable"),
    }
    input_dir = write_files(
        tmp_path / "in",
        valid | {name: content for name, (content, _) in rejected.items()},
    )
    score_upload_folder(
        spark, input_dir, small_dir, descriptions, str(tmp_path / "out")
    )

    report = collect_by_file_name(spark.read.parquet(str(tmp_path / "out" / "report")))
    statuses = dict.fromkeys(valid, "accepted") | {
        name: status for name, (_, status) in rejected.items()
    }
    assert {name: row.status for name, row in report.items()} == statuses
    for name, row in report.items():
        assert (row.accepted, row.reason is None) == (name in valid,) * 2
        assert row.rows == row.rows_scored == (100 if name in valid else 0)
    assert report["other.csv"].reason == f"the header lacks {HEADER.replace(',', ', ')}"

    results = {
        path.parts[-3]: path.read_bytes() for path in (tmp_path / "out").rglob("*.csv")
    }
    assert set(results) == {f"upload_id={report[name].upload_id}" for name in valid}
    assert len(set(results.values())) == 1
    counts = count_result_classes(spark, str(tmp_path / "out")).collect()
    assert [
        (row.data_rows, row.scored_rows, sum(row.class_counts)) for row in counts
    ] == [(100, 100, 100)] * 3


def test_records_match_python_csv_reader_across_line_endings_and_sizes(spark, tmp_path):
    rng = random.Random(5)

    def make_csv(
        endings,
        fields=("", "é", '"a,b"', '"a\nb"', '"\r"', '"a\r\n\r\nb"', '5" pipe'),
        count=400,
    ):
        return "".join(
            ",".join(rng.choices(fields, k=3)) + rng.choice(endings)
            for _ in range(count)
        )

    valid = {
        "lf": make_csv(["\n"]),
        "crlf": make_csv(["\r\n"]),
        "cr": make_csv(["\r"]),
        "mixed": make_csv(["\n", "\r", "\r\n"]).rstrip(),
        "cr, far from any feed": make_csv(["\r"], ["plain", '"a\rb"'])
        + 'x,"one\nfeed"\r'
        + make_csv(["\r"], ["plain"]),
        "just short enough": "x" * 499 + "\ny",
    }
    malformed = {
        "long line": ("a\n" + "x" * 500 + "\nb\n", "unreadable"),
        "only a long line": ("x" * 9000, "unreadable"),
        "closed too late": ('a\n"' + "x\n" * 300 + '"\nb\n', "record_too_long"),
        "never closed": ('a\r"' + "x\r" * 3000, "unclosed_quote"),
    }
    input_dir = write_files(
        tmp_path / "in",
        valid | {name: content for name, (content, _) in malformed.items()},
    )
    with settings(spark, SMALL_BLOCKS_CONF):
        files, records = read_user_files(
            spark, input_dir, "file_id", max_record_bytes=500
        )
    files = collect_by_file_name(files)
    expected_faults = dict.fromkeys(valid) | {
        name: fault for name, (_, fault) in malformed.items()
    }
    assert {name: row.fault for name, row in files.items()} == expected_faults
    assert sorted(
        rows(records.selectExpr("file_id", "line_no", csv_fields.split_line("line")))
    ) == sorted(
        (files[name].file_id, *record)
        for name, content in valid.items()
        for record in enumerate(csv.reader(io.StringIO(content, newline="")), start=1)
    )


def test_single_line_mode_isolates_unclosed_quotes_and_invalid_bytes(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": b'a\n"oops\r\xff\xfe\xfd\r\nc'})
    files, records = read_user_files(spark, input_dir, "file_id", multi_line=False)
    assert files.first().fault is None
    assert [line for _, _, line in rows(records)] == ["a", '"oops', "�" * 3, "c"]


def test_rerun_removes_previous_results(spark, small_dir, descriptions, tmp_path):
    def score_and_count_outputs(name, contents):
        input_dir = write_files(tmp_path / name, contents)
        report = score_upload_folder(
            spark, input_dir, small_dir, descriptions, str(tmp_path / "out")
        )
        assert report.count() == len(contents)
        return len(list((tmp_path / "out").rglob("*.csv")))

    assert (
        score_and_count_outputs("first", {"a.csv": "\n".join(LINES), "b.csv": HEADER})
        == 2
    )
    assert score_and_count_outputs("second", {}) == 0


@pytest.mark.parametrize(
    ("content", "reason"),
    [("\n \n", "blank lines"), (f'{HEADER}\n"oops\n1', "quoted field")],
)
def test_score_csv_raises_on_malformed_file(
    spark, small_dir, descriptions, tmp_path, content, reason
):
    input_dir = write_files(tmp_path / "in", {"mine.csv": content})
    with pytest.raises(BrokenFileError, match=f"mine.csv: .*{reason}"):
        score_csv(
            spark,
            f"{input_dir}/mine.csv",
            small_dir,
            descriptions,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_write_named_files_writes_manifest_and_rejects_path_traversal(spark, tmp_path):
    out_dir = tmp_path / "odd é %20 name"
    text_df = (
        spark.range(50)
        .selectExpr("id", "id % 2 AS file", "concat('é', id, '\\r') AS text")
        .repartition(3)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        write_named_files(
            text_df, ["file"], F.expr("concat('in/', file, '.csv')"), "id", str(out_dir)
        )
    expected = {
        f"in/{file}.csv": "".join(
            f"é{number}\r" for number in range(file, 50, 2)
        ).encode()
        for file in (0, 1)
    }
    assert {
        f"in/{path.name}": path.read_bytes() for path in (out_dir / "in").iterdir()
    } == expected
    manifest = [
        json.loads(line)
        for path in out_dir.glob("_manifest-*.json")
        for line in path.read_text().splitlines()
    ]
    assert {entry["name"]: entry["bytes"] for entry in manifest} == {
        name: len(text) for name, text in expected.items()
    }

    with pytest.raises(Exception, match="not a plain path"):
        write_named_files(
            text_df, ["file"], F.lit("../outside.csv"), "id", str(out_dir)
        )
    assert (
        not (tmp_path / "outside.csv").exists() and not (out_dir / "_SUCCESS").exists()
    )
