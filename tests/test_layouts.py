"""Tests that results are independent of core count and input file layout."""

from contextlib import contextmanager

import pytest
from pyspark import SparkContext

from emberline.learning.baselines import fit_forest, predict_with_forest
from emberline.operators.splitting import filter_split
from emberline.plans.prepare import prepare_splits
from emberline.schema import FEATURES, FIRE_ID
from emberline.sources.csv_files import write_csv
from emberline.sources.splits import read_splits
from emberline.sources.tables import read_table
from tests.support import rows, settings


@pytest.fixture
def on_two_clusters(spark, monkeypatch):
    """Provide a runner that calls `job(n_files)` on simulated 2-core and 11-core clusters and returns both results."""

    @contextmanager
    def simulate_cluster(cores):
        with monkeypatch.context() as patch:
            patch.setattr(SparkContext, "defaultParallelism", cores)
            with settings(
                spark,
                {
                    "spark.sql.shuffle.partitions": cores,
                    "spark.sql.leafNodeDefaultParallelism": cores,
                },
            ):
                yield

    def run(job):
        results = []
        for cores, n_files in ((2, 1), (11, 7)):
            with simulate_cluster(cores):
                results.append(job(n_files))
        return results

    return run


def round_trip_parquet(n_files, df, directory):
    df.repartition(n_files).write.parquet(f"{directory}/{n_files}")
    return df.sparkSession.read.parquet(f"{directory}/{n_files}")


def test_forest_predictions_are_independent_of_partitioning(
    spark, small_dir, tmp_path, on_two_clusters
):
    def fit_and_predict(n_files):
        splits = round_trip_parquet(
            n_files, read_table(spark, small_dir, "fire_splits"), tmp_path
        )
        return rows(
            predict_with_forest(
                fit_forest(filter_split(splits, "train"), depth=4),
                filter_split(splits, "test"),
            )
        )

    small_cluster_rows, large_cluster_rows = on_two_clusters(fit_and_predict)
    assert small_cluster_rows == large_cluster_rows


def test_prepared_splits_are_independent_of_partitioning(
    spark, odd_dir, tmp_path, on_two_clusters
):
    def run_prepare(n_files):
        weather = read_table(spark, odd_dir, "fire_weather").select(*FEATURES, FIRE_ID)
        write_csv(weather.repartition(n_files), f"{tmp_path}/raw{n_files}")
        prepare_splits(spark, f"{tmp_path}/raw{n_files}", f"{tmp_path}/splits{n_files}")
        return rows(read_splits(spark, f"{tmp_path}/splits{n_files}"))

    small_cluster_rows, large_cluster_rows = on_two_clusters(run_prepare)
    assert small_cluster_rows == large_cluster_rows
