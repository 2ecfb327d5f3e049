"""Tests for snapshots, keyed tables, model persistence and the work directory."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from emberline.operators.labelling import SEVERITY_CONFIG_ALL_FEATURES, Labeller
from emberline.plans.ingest import MergeReport, create_weather_table, merge_deliveries
from emberline.queries.ingestion_sql import DELIVERED_WEATHER, MERGED_WEATHER
from emberline.queries.scoring import model_save_and_reload
from emberline.schema import FIRE_ID
from emberline.sources.models import (
    load_model,
    load_scaler,
    save_and_reload,
    save_model,
)
from emberline.sources.snapshots import Snapshots
from emberline.sources.tables import read_table
from emberline.support import files
from emberline.support.small_tables import collect_small
from emberline.support.workspace import materialized, new_work_folder_path
from tests.support import assert_same_rows, rows, run_sql


def entries(spark, *pairs):
    return spark.createDataFrame(pairs, "key int, version int")


def test_list_names_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b}"
    folder.mkdir()
    assert (
        files.list_names(spark, str(folder))
        == files.list_names(spark, str(tmp_path / "absent"))
        == []
    )
    for name in ("x,", "y}", "z z"):
        (folder / name).touch()
    assert files.list_names(spark, f"{folder}/") == ["x,", "y}", "z z"]


def test_snapshot_publish_rejects_conflicting_write(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path))
    version, snapshot = store.head()
    assert snapshot is None
    store.publish({"writer": 1}, after=version)
    with pytest.raises(FileExistsError):
        store.publish({"writer": 2}, after=version)
    assert store.latest() == {"writer": 1}


def test_merge_deliveries_is_incremental_and_idempotent(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "weather_lines")
    table = create_weather_table(
        read_table(spark, odd_dir, "fire_weather"), str(tmp_path)
    )
    initial_files = set(table.read().inputFiles())
    for (file_id,) in sorted(lines_df.select("file_id").distinct().collect()):
        merge_deliveries(table, lines_df.filter(F.col("file_id") == file_id))
    assert initial_files <= set(table.read().inputFiles())
    assert_same_rows(table.read(), run_sql(MERGED_WEATHER, odd_dir))

    delivered = run_sql(DELIVERED_WEATHER, odd_dir)
    assert merge_deliveries(table, lines_df) == MergeReport(
        delivered.num_rows, delivered[FIRE_ID].null_count
    )
    assert_same_rows(table.read(), run_sql(MERGED_WEATHER, odd_dir))


def test_merge_without_valid_lines_leaves_table_unchanged(spark, small_dir, tmp_path):
    weather_df = read_table(spark, small_dir, "fire_weather")
    table = create_weather_table(weather_df, str(tmp_path))
    lines_df = spark.createDataFrame(
        [(1, 1, "header"), (1, 2, "1,2,3")],
        "file_id bigint, line_no bigint, line string",
    )
    assert merge_deliveries(table, lines_df) == MergeReport(1, 1)
    assert merge_deliveries(table, lines_df.limit(0)) == MergeReport(0, 0)
    assert rows(table.read().groupBy("origin").count()) == [
        ("kept", weather_df.count())
    ]


def test_saved_model_overwrites_previous_and_imputes_missing_values(
    spark, small_dir, model, tmp_path
):
    weather_df = read_table(spark, small_dir, "fire_weather")
    save_model(
        spark,
        replace(model, scaler=replace(model.scaler, means=(0.0,) * 15)),
        str(tmp_path),
    )
    labeller = Labeller.fit(weather_df, SEVERITY_CONFIG_ALL_FEATURES)
    save_and_reload(spark, replace(model, labeller=labeller), str(tmp_path))

    assert load_scaler(spark, str(tmp_path)) == model.scaler
    result_df = load_model(spark, str(tmp_path)).transform(weather_df, fill_gaps=True)
    expected_df = model.transform(labeller.imputer.transform(weather_df))
    assert rows(result_df.select(FIRE_ID, "probabilities")) == rows(
        expected_df.select(FIRE_ID, "probabilities")
    )


def test_model_round_trip_requires_only_scaler_and_layer_tables(
    spark, small_dir, tmp_path
):
    for name in ("model_scaler", "model_layers"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert model_save_and_reload(spark, str(tmp_path)).count() == 5


def test_collect_small_enforces_row_limit(spark):
    assert collect_small(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(10**12), 3, "rows")


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with materialized(spark.range(3), "example") as materialized_df:
        assert (
            materialized_df.count() == 3
            and len(list(checkpoint_dir.glob("example-*"))) == 1
        )
    assert not list(checkpoint_dir.glob("example-*"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder_path(cluster_session, "example")
