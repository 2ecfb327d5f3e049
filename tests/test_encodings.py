"""Tests for non-UTF-8 user files, using Python's decoders as the reference. All data is synthetic."""

import csv
import io

import pytest

from emberline import cli
from emberline.functions import code_pages, csv_fields
from emberline.plans.score import score_upload_folder
from emberline.sources.user_files import read_user_files
from tests.odd_tables import HEADER, make_csv_line
from tests.support import rows, settings
from tests.test_broken_files import SMALL_BLOCKS_CONF, collect_by_file_name, write_files

NOTE = "café – 5 €"
CSV_WITH_NOTE = f'{HEADER},note\r\n{make_csv_line()},"{NOTE}\r\n{NOTE}"\r\n'


@pytest.mark.parametrize(
    "code_page", ["cp1252", "latin-1", "cp1251", "mac_roman", "cp874"]
)
def test_decoding_matches_python_for_every_byte(spark, code_page):
    raw_df = spark.createDataFrame([(bytes(range(256)),)], "raw binary")
    expected = "".join(
        bytes([byte]).decode(code_page, "ignore") or chr(byte) for byte in range(256)
    )
    assert (
        raw_df.selectExpr(code_pages.decode_bytes("string(raw)", code_page)).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-16", "shift_jis", "cp037", "hex", "no such thing"]
)
def test_validate_code_page_rejects_unsupported_encodings(encoding):
    with pytest.raises(ValueError, match=encoding):
        code_pages.validate_code_page(encoding)


def test_rejects_only_non_utf8_files(spark, small_dir, descriptions, tmp_path):
    contents = {
        encoding: CSV_WITH_NOTE.encode(encoding)
        for encoding in ("utf-8-sig", "cp1252", "utf-16")
    }
    contents["cut short"] = f"{CSV_WITH_NOTE}{make_csv_line()},風".encode()[:-1]
    contents["own replacement mark"] = CSV_WITH_NOTE.replace("é", "�")
    input_dir = write_files(tmp_path / "in", contents)
    report = collect_by_file_name(
        score_upload_folder(
            spark, input_dir, small_dir, descriptions, str(tmp_path / "out")
        )
    )
    accepted = dict.fromkeys(["utf-8-sig", "own replacement mark"], ("accepted", 1))
    expected = dict.fromkeys(contents, ("not_utf8", 0)) | accepted
    assert {
        name: (row.status, row.rows_scored) for name, row in report.items()
    } == expected
    assert len(list((tmp_path / "out").rglob("*.csv"))) == len(accepted)


def test_invalid_utf8_in_last_block_triggers_code_page_fallback_for_whole_file(
    spark, tmp_path
):
    # The first field is ambiguous: its cp1252 bytes are also valid UTF-8 for é.
    prefix = 'Ã©,"two\nlines"\r' * 300 + "plain,text\n" * 300
    texts = {"legacy": (prefix + NOTE, "cp1252"), "modern": (prefix + NOTE, "utf-8")}
    contents = {name: text.encode(encoding) for name, (text, encoding) in texts.items()}
    input_dir = write_files(tmp_path / "in", contents | {"wide": NOTE.encode("utf-16")})
    with settings(spark, SMALL_BLOCKS_CONF):
        files, records = read_user_files(
            spark, input_dir, "file_id", code_page="cp1252"
        )
    files = collect_by_file_name(files)
    assert {name: row.fault for name, row in files.items()} == {
        "legacy": None,
        "modern": None,
        "wide": "not_utf8",
    }
    assert sorted(
        rows(records.selectExpr("file_id", "line_no", csv_fields.split_line("line")))
    ) == sorted(
        (files[name].file_id, *record)
        for name, (text, _) in texts.items()
        for record in enumerate(csv.reader(io.StringIO(text, newline="")), start=1)
    )


def test_cli_transcodes_legacy_file_to_utf8(spark, small_dir, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"mine.csv": CSV_WITH_NOTE.encode("cp1252")}
    )
    cli.main(
        [
            "score",
            input_dir,
            small_dir,
            str(tmp_path / "out"),
            "--code-page",
            "windows-1252",
        ]
    )
    (output_path,) = (tmp_path / "out").rglob("*.csv")
    (row,) = csv.DictReader(io.StringIO(output_path.read_bytes().decode(), newline=""))
    assert row["note"] == f"{NOTE}\r\n{NOTE}" and row["predicted_class"]
