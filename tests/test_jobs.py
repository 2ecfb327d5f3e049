"""End-to-end tests for the batch jobs and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from emberline import cli
from emberline.operators.labelling import SEVERITY_CONFIG
from emberline.plans import train
from emberline.plans.prepare import prepare_splits
from emberline.plans.profile import profile_splits
from emberline.queries.ingestion_sql import DELIVERED_WEATHER
from emberline.queries.profiling_sql import HIGHLY_CORRELATED_PAIRS, SPLITS_PROFILE
from emberline.queries.splitting_sql import TRAIN_SCALER
from emberline.schema import FEATURES, FIRE_ID, LABEL, SCORE, SPLIT, SPLIT_PERCENT
from emberline.sources.csv_files import write_csv
from emberline.sources.models import load_labeller
from emberline.sources.splits import read_splits, write_splits
from emberline.sources.tables import read_table
from emberline.sources.text_files import write_line_files
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def split_folders(spark, medium_dir, tmp_path_factory):
    splits_dir = str(tmp_path_factory.mktemp("splits"))
    write_splits(read_table(spark, medium_dir, "fire_splits"), splits_dir)
    return splits_dir


def test_prepare_imputes_labels_and_splits_all_rows(spark, medium_dir, tmp_path):
    write_line_files(
        read_table(spark, medium_dir, "weather_lines"), "file_id", str(tmp_path / "raw")
    )
    out_dir = tmp_path / "prepared"
    (out_dir / "train").mkdir(parents=True)
    (out_dir / "train" / "part-left-by-a-stopped-run.csv").write_text("stale\n1\n")
    report = prepare_splits(spark, str(tmp_path / "raw"), str(out_dir))

    raw = run_sql(DELIVERED_WEATHER, medium_dir)
    labeller = load_labeller(spark, str(out_dir / "labeller"))
    for feature, median in labeller.imputer.medians.items():
        values = np.sort(raw[feature].drop_null())
        assert median == values[(len(values) - 1) // 2]
    prepared = read_splits(spark, str(out_dir))
    expected = labeller.transform(spark.createDataFrame(raw))
    assert_same_rows(
        prepared.drop(SPLIT), expected.select(*FEATURES, LABEL, FIRE_ID), tolerance=0
    )

    scores = np.sort(SEVERITY_CONFIG.with_score(prepared).toPandas()[SCORE].dropna())
    assert np.searchsorted(scores, report.boundaries) / len(scores) == pytest.approx(
        np.arange(8) / 7, abs=0.011
    )
    assert report.rows_per_split == dict(rows(prepared.groupBy(SPLIT).count()))
    for split, percent in SPLIT_PERCENT.items():
        assert abs(
            report.rows_per_split[split] - raw.num_rows * percent / 100
        ) <= 2 * np.sqrt(raw.num_rows)
    assert report.rows_loaded == sum(report.rows_per_class.values()) == raw.num_rows
    assert (
        json.loads((out_dir / "report.json").read_text())["missing_after_filling"] == 0
    )

    first_run = rows(prepared)
    assert prepare_splits(spark, str(tmp_path / "raw"), str(out_dir)) == report
    assert rows(read_splits(spark, str(out_dir))) == first_run


@pytest.mark.parametrize(
    ("tables", "classes"), [("medium_dir", "ABCDEFG"), ("odd_dir", "ABCEFG")]
)
def test_profile_matches_reference_sql(spark, request, tables, classes, tmp_path):
    data_dir = request.getfixturevalue(tables)
    write_splits(read_table(spark, data_dir, "fire_splits"), str(tmp_path / "splits"))
    profile = profile_splits(spark, str(tmp_path / "splits"), str(tmp_path / "profile"))
    assert_same_rows(profile.as_one_table(), run_sql(SPLITS_PROFILE, data_dir))
    assert_same_rows(profile.strong_pairs, run_sql(HIGHLY_CORRELATED_PAIRS, data_dir))
    assert profile.classes_present() == list(classes)


def test_profiling_rejects_splits_with_missing_values(spark, small_dir, tmp_path):
    splits = read_table(spark, small_dir, "fire_splits").replace(
        0.0, None, ["prcp_sum_0"]
    )
    write_splits(splits, str(tmp_path / "splits"))
    with pytest.raises(Exception, match="a feature is missing"):
        profile_splits(spark, str(tmp_path / "splits"), str(tmp_path / "profile"))


def test_scaler_job_requires_only_train_split(spark, odd_dir, tmp_path):
    write_splits(
        read_table(spark, odd_dir, "fire_splits"),
        str(tmp_path / "splits"),
        splits=["train"],
    )
    scaler = train.fit_scaler(spark, str(tmp_path / "splits"), str(tmp_path / "scaler"))
    expected = run_sql(TRAIN_SCALER, odd_dir).sort_by("feature_no").to_pydict()
    assert (scaler.features, scaler.row_count) == (FEATURES, expected["row_count"][0])
    assert scaler.means + scaler.scales == pytest.approx(
        expected["mean"] + expected["scale"]
    )


def test_cli_runs_end_to_end_from_raw_files_to_predictions(
    spark, small_dir, tmp_path, capsys
):
    def run_cli(command):
        cli.main(command.format(work=tmp_path, data=small_dir).split())
        return capsys.readouterr().out

    run_cli("build-features {data} {work}/built")
    assert "bad_number" not in run_cli("quarantine {work}/built/csv {work}/checked")
    run_cli("prepare {work}/built/csv {work}/splits --exact --max-files 1")
    assert "wspd_mean_20" in run_cli("profile {work}/splits {work}/profile")
    run_cli("fit-scaler {work}/splits {work}/scaler")
    assert "weighted" in run_cli(
        "train {work}/splits {work}/run --max-epochs 2 --hidden-units 8"
    )
    run_cli("score {work}/splits/test {work}/run/model {work}/scored --classes {data}")
    assert "prob_G" in next(Path(tmp_path, "scored").rglob("part-*.csv")).read_text()
    assert "splits/val/part-" in run_cli(
        "score-uploads {work}/splits/val {work}/run/model {work}/uploads"
    )
    assert "confidence" in run_cli("predict {work}/run/model --temp-mean-0 35")
    run_cli("answer-requests {data} {work}/run/model {work}/answers")
    assert not spark.read.parquet(f"{tmp_path}/answers/table").isEmpty()
    assert "class_name" in run_cli("query class_weights {data}")

    write_csv(spark.range(1), f"{tmp_path}/unusable")
    with pytest.raises(SystemExit):
        run_cli("score {work}/unusable {work}/run/model {work}/scored")
    assert "missing columns: temp_mean_0, prcp_sum_0" in capsys.readouterr().err
