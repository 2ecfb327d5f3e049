"""Tests that split directories are written in a single scan and replaced atomically."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from emberline.schema import FEATURES, FIRE_ID, LABEL, SPLIT, SPLITS
from emberline.sources.splits import FORMATS, read_splits, write_splits
from emberline.sources.tables import read_table
from emberline.support import files
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return read_table(spark, small_dir, "fire_splits").select(
        *FEATURES, LABEL, FIRE_ID, SPLIT
    )


@pytest.mark.parametrize("format", FORMATS)
def test_each_format_round_trips_and_scans_input_once(
    spark, prepared, tmp_path, format
):
    without_val_df = prepared.filter("split != 'val'")
    rows_read = spark.sparkContext.accumulator(0)
    counted_df = without_val_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        prepared.schema,
    )
    write_splits(counted_df, str(tmp_path), format=format)
    assert rows_read.value == without_val_df.count()
    assert all(list((tmp_path / split).glob(f"part-*.{format}")) for split in SPLITS)
    assert_same_rows(read_splits(spark, str(tmp_path)), without_val_df, tolerance=0)


def test_split_overwrite_is_atomic_on_failure(spark, prepared, tmp_path, monkeypatch):
    def make_run_df(run_id):
        return prepared.withColumn(FIRE_ID, F.lit(run_id).cast("bigint"))

    def is_stored(run_id):
        split_counts = (
            df.groupBy(SPLIT, FIRE_ID).count()
            for df in (read_splits(spark, str(tmp_path)), make_run_df(run_id))
        )
        return rows(next(split_counts)) == rows(next(split_counts))

    write_splits(make_run_df(-1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_splits(
            make_run_df(-2).filter("assert_true(split != 'test', 'stopped') IS NULL"),
            str(tmp_path),
        )
    assert is_stored(-1)

    original_move = files.move
    for failing_move in range(2 * len(SPLITS)):
        write_splits(make_run_df(-3), str(tmp_path))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            move_counter = count()
            patch.setattr(
                files,
                "move",
                lambda *args: (
                    1 / 0
                    if next(move_counter) == failing_move
                    else original_move(*args)
                ),
            )
            write_splits(make_run_df(failing_move), str(tmp_path))
        assert is_stored(failing_move)


def test_rejects_unsupported_format(prepared, tmp_path):
    with pytest.raises(ValueError, match="csv, parquet, orc"):
        write_splits(prepared, str(tmp_path), format="xlsx")
