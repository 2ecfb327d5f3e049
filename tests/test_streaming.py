"""Tests that streaming job output is independent of arrival order, micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from emberline.queries import stations_sql, streams, streams_sql
from emberline.sources.snapshots import Snapshots
from emberline.sources.tables import read_table, stream_table
from emberline.streaming import requests
from emberline.streaming.control import read_keyed_table
from emberline.streaming.uploads import UploadResults
from tests.support import assert_same_rows, rows, run_sql

JOBS = {
    streams.score_request_stream: ("score_requests", streams_sql.REQUEST_PREDICTIONS),
    streams.stream_early_warnings: ("score_requests", streams_sql.EARLY_WARNINGS),
    streams.stream_daily_class_counts: (
        "score_requests",
        streams_sql.DAILY_CLASS_COUNTS,
    ),
    streams.stream_latest_site_risk: ("score_requests", streams_sql.LATEST_SITE_RISK),
    streams.stream_request_drift: ("score_requests", streams_sql.REQUEST_DRIFT),
    streams.stream_label_deliveries: ("weather_lines", streams_sql.DELIVERY_LABELS),
    streams.stream_station_day_upsert: ("station_reports", streams_sql.STATION_DAYS),
    streams.stream_score_uploads: ("upload_lines", streams_sql.UPLOAD_OUTCOMES),
}


class FileArrivalSimulator:
    """Simulate one table's files arriving one at a time in a copy of a data directory."""

    def __init__(self, source_dir, table_name, folder):
        self.data_dir = str(folder / "data")
        self.output_dir = str(folder / "output")
        shutil.copytree(
            source_dir,
            self.data_dir,
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        self._waiting = sorted(Path(source_dir, f"{table_name}.parquet").iterdir())
        self._inbox = Path(self.data_dir, f"{table_name}.parquet")
        self._inbox.mkdir()

    def deliver(self):
        shutil.copy(self._waiting.pop(), self._inbox)

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash between writing output and committing the checkpoint."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            Path(self.output_dir, "checkpoint", "commits", name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarts_and_batch_replays_are_idempotent(spark, odd_dir, tmp_path, job):
    table_name, reference_sql = JOBS[job]
    simulator = FileArrivalSimulator(odd_dir, table_name, tmp_path)
    for batch_id in range(3):
        simulator.deliver()
        result_df = job(spark, simulator.data_dir, simulator.output_dir)
        simulator.forget_commit(batch_id)
    assert_same_rows(result_df, run_sql(reference_sql, odd_dir))


@pytest.mark.parametrize(
    "job",
    [streams.stream_daily_class_counts, streams.stream_score_uploads],
    ids=lambda job: job.__name__,
)
def test_failure_before_publish_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    table_name, reference_sql = JOBS[job]
    simulator = FileArrivalSimulator(odd_dir, table_name, tmp_path)
    simulator.deliver()
    rows_before_failure = rows(job(spark, simulator.data_dir, simulator.output_dir))
    simulator.deliver()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshots, "publish", lambda *_: 1 / 0)
        job(spark, simulator.data_dir, simulator.output_dir)
    if job is streams.stream_score_uploads:
        assert (
            rows(UploadResults(spark, simulator.output_dir).tally())
            == rows_before_failure
        )
    else:
        assert (
            rows(read_keyed_table(spark, simulator.output_dir)) == rows_before_failure
        )
    simulator.deliver()
    assert_same_rows(
        job(spark, simulator.data_dir, simulator.output_dir),
        run_sql(reference_sql, odd_dir),
    )


def test_interval_triggered_job_processes_backlog_in_multiple_batches(
    spark, odd_dir, model, tmp_path
):
    stream_df = stream_table(spark, odd_dir, "score_requests", step_bytes=1)
    query = requests.start_early_warnings(
        stream_df, model, str(tmp_path), interval="1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_same_rows(
        read_keyed_table(spark, str(tmp_path)),
        run_sql(streams_sql.EARLY_WARNINGS, odd_dir),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_medians_and_label_thresholds_are_not_refitted_on_restart(
    spark, odd_dir, small_dir, tmp_path
):
    simulator = FileArrivalSimulator(odd_dir, "weather_lines", tmp_path)
    for _ in range(3):
        simulator.deliver()
        result_df = streams.stream_label_deliveries(
            spark, simulator.data_dir, simulator.output_dir
        )
        shutil.copyfile(
            f"{small_dir}/fire_weather.parquet",
            f"{simulator.data_dir}/fire_weather.parquet/more.parquet",
        )
    assert_same_rows(result_df, run_sql(streams_sql.DELIVERY_LABELS, odd_dir))


def test_rejected_uploads_are_recorded_with_missing_columns(spark, odd_dir, tmp_path):
    streams.stream_score_uploads(spark, odd_dir, str(tmp_path))
    results = UploadResults(spark, str(tmp_path))
    assert dict(rows(results.refusals()))[5] == ["temp_mean_0"]
    expected_df = read_table(spark, odd_dir, "upload_lines").filter(
        "line_no > 1 AND trim(line) != ''"
    )
    assert rows(results.lines().select(expected_df.columns)) == rows(expected_df)


def test_station_features_match_full_rebuild_after_each_batch_and_replay(
    spark, odd_dir, tmp_path
):
    simulator = FileArrivalSimulator(odd_dir, "station_reports", tmp_path)
    for batch_id in range(3):
        simulator.deliver()
        result_df = streams.stream_station_features(
            spark, simulator.data_dir, simulator.output_dir
        )
        assert_same_rows(
            result_df, run_sql(stations_sql.STORED_STATION_FEATURES, simulator.data_dir)
        )
        simulator.forget_commit(batch_id)
    store = Snapshots(spark, f"{simulator.output_dir}/table")
    head_before_replay = store.head()
    streams.stream_station_features(spark, simulator.data_dir, simulator.output_dir)
    assert (
        store.head() == head_before_replay
        and len(head_before_replay[1]["pending"]) == 2
    )
