"""Tests for scoring tables, files and uploads, and for evaluating predictions. Edge-case CSV data is synthetic."""

import csv

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.functions.classes import confidence, cross_entropy, decode, argmax_class
from emberline.operators import evaluation, uploads
from emberline.operators.scoring import Classifier, MissingColumnsError, score_table
from emberline.operators.text_lines import filter_data_lines
from emberline.plans.score import score_archive, score_csv, score_record, score_uploads
from emberline.queries import risk
from emberline.schema import FEATURES, FIRE_ID, LABEL
from emberline.sources.tables import read_table
from tests.odd_tables import HEADER, VALID_FIELDS, make_csv_line
from tests.support import rows, settings


def read_csv_output(directory):
    return [
        record
        for path in sorted(directory.rglob("part-*"))
        for record in csv.reader(path.open(encoding="utf-8", newline=""))
    ]


def test_derives_class_confidence_and_loss_from_probabilities(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4, 0.0],), (None,)], "p array<double>")
    actual = df.select(
        argmax_class("p"),
        confidence("p"),
        cross_entropy("p", F.lit(3)),
        decode(argmax_class("p") + 6),
    )
    assert rows(actual) == [
        (1, 0.4, pytest.approx(-np.log(1e-7)), None),
        (None, None, None, None),
    ]


def test_prediction_depends_only_on_row_features(spark, small_dir, model):
    df = read_table(spark, small_dir, "fire_splits")
    expected = rows(model.transform(df).select(FIRE_ID, "probabilities"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        reordered = df.select(df.columns[::-1]).drop(LABEL).repartition(5)
        assert (
            rows(model.transform(reordered).select(FIRE_ID, "probabilities"))
            == expected
        )


def test_probabilities_sum_to_one_for_extreme_values_and_are_null_for_missing_values(
    spark, model
):
    df = spark.createDataFrame(
        [[value] * 15 for value in (1e30, -1e30, 0.0, float("nan"), None)],
        ", ".join(f"{f} double" for f in FEATURES),
    )
    *finite, with_nan, with_null = (
        row.probabilities for row in model.transform(df).collect()
    )
    assert np.sum(finite, axis=1) == pytest.approx(1)
    assert with_nan is None and with_null is None
    assert model.transform(df.limit(0)).collect() == []


def test_scoring_preserves_all_input_columns(spark, small_dir, model, descriptions):
    df = read_table(spark, small_dir, "fire_splits").withColumns(
        {"confidence": F.lit("mine"), "a.b": F.lit(1)}
    )
    scored = score_table(df, model, descriptions)
    assert scored.columns == [*df.columns, *uploads.PREDICTION_NAMES]
    assert scored.first().confidence == "mine"


def test_scoring_fails_fast_and_lists_all_missing_features(
    spark, small_dir, model, descriptions
):
    df = (
        read_table(spark, small_dir, "fire_splits")
        .drop("wspd_mean_20")
        .withColumnRenamed("prcp_sum_0", "PRCP_SUM_0")
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        score_table(df, model, descriptions)
    assert exc_info.value.columns == ["prcp_sum_0", "wspd_mean_20"]


def test_classifier_rejects_mismatched_layer_shapes(model):
    with pytest.raises(ValueError, match="as many inputs"):
        Classifier(model.scaler, model.layers[1:])


def test_score_csv_preserves_input_text_and_appends_predictions(
    spark, small_dir, model, descriptions, tmp_path
):
    note = ' é, "quoted" '
    with open(tmp_path / "in.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                ["note", *FEATURES[::-1]],
                [note, *VALID_FIELDS[::-1]],
                ["007", "NA", *VALID_FIELDS[1:]],
            ]
        )
    score_csv(
        spark, str(tmp_path / "in.csv"), small_dir, descriptions, str(tmp_path / "out")
    )
    header, valid_row, invalid_row = read_csv_output(tmp_path / "out")
    prediction = score_record(
        spark, dict(zip(FEATURES, map(float, VALID_FIELDS))), model, descriptions
    )
    assert header == ["note", *FEATURES[::-1], *uploads.PREDICTION_NAMES]
    assert valid_row[:18] == [
        note,
        *VALID_FIELDS[::-1],
        prediction.predicted_class,
        prediction.class_description,
    ]
    assert list(map(float, valid_row[18:])) == list(prediction[3:])
    assert invalid_row[:2] == ["007", "NA"] and invalid_row[16:] == [""] * 9


def test_score_record_defaults_to_zero_and_rejects_unknown_features(
    spark, model, descriptions
):
    assert score_record(spark, {}, model, descriptions) == score_record(
        spark, dict.fromkeys(FEATURES, 0.0), model, descriptions
    )
    with pytest.raises(ValueError, match="tmp_mean_0"):
        score_record(spark, {"tmp_mean_0": 1.0}, model, descriptions)


def test_uploads_are_scored_or_rejected(spark, small_dir, descriptions, tmp_path):
    files = {
        1: [
            f'"a, ""b""",{HEADER}',
            f'"風, ""x""",{make_csv_line()}',
            "",
            "short,1",
            f"long,{make_csv_line()},surplus",
        ],
        2: [
            HEADER.replace("temp_mean_0", "Temp_mean_0").replace(",wspd_mean_180", ""),
            make_csv_line(),
        ],
        3: [HEADER],
    }
    lines = [
        (upload, line_no, line)
        for upload, text in files.items()
        for line_no, line in enumerate(text, start=1)
    ]
    result = score_uploads(
        spark.createDataFrame(lines, "upload_id bigint, line_no bigint, line string"),
        small_dir,
        descriptions,
        str(tmp_path),
    )
    assert rows(result.report) == [
        (1, True, [], 3, 2),
        (2, False, ["temp_mean_0", "wspd_mean_180"], 0, 0),
        (3, True, [], 0, 0),
    ]

    header, quoted_row, short_row, long_row = read_csv_output(
        tmp_path / "files" / "upload_id=1"
    )
    assert header == ['a, "b"', *FEATURES, *uploads.PREDICTION_NAMES]
    assert (
        quoted_row[:16] == ['風, "x"', *VALID_FIELDS] and quoted_row[17] in descriptions
    )
    assert short_row == ["short", "1", *[""] * 23]
    assert long_row == ["long", *quoted_row[1:]]
    assert read_csv_output(tmp_path / "files" / "upload_id=2") == []
    assert read_csv_output(tmp_path / "files" / "upload_id=3") == [
        [*FEATURES, *uploads.PREDICTION_NAMES]
    ]


def test_header_shuffle_join_matches_broadcast_join(spark, odd_dir):
    lines = read_table(spark, odd_dir, "upload_lines")
    headers = uploads.read_headers(lines).select("upload_id", "places")
    shuffle_joined = uploads.join_headers(
        filter_data_lines(lines), headers, broadcast_headers=0
    )
    assert rows(shuffle_joined) == rows(
        uploads.join_headers(filter_data_lines(lines), headers)
    )


def test_archive_output_preserves_class_descriptions(spark, small_dir, model, tmp_path):
    texts = [
        f' {name}, "{name}" \\ ≥ ${{spark.master}}\nsecond line ' for name in "ABCDEFG"
    ]
    scored = score_archive(
        read_table(spark, small_dir, "fire_weather"), model, texts, str(tmp_path)
    )
    assert rows(
        scored.select("predicted_class", "class_description").distinct()
    ) == list(zip("ABCDEFG", texts))
    assert read_csv_output(tmp_path)[0] == [
        FIRE_ID,
        *FEATURES,
        "filled_count",
        *uploads.PREDICTION_NAMES,
    ]


def test_evaluation_handles_class_with_no_predictions(spark):
    scored = spark.createDataFrame(
        [(0, 0), (0, 0), (1, 0), (0, 2)], f"{LABEL} int, predicted_index int"
    )
    report = {
        name: metrics
        for name, *metrics in evaluation.classification_report(
            scored, names="ABC"
        ).collect()
    }
    assert report == {
        "A": pytest.approx([2 / 3, 2 / 3, 2 / 3, 3]),
        "B": [0, 0, 0, 1],
        "C": [0, 0, 0, 0],
        "accuracy": [None, None, 0.5, 4],
        "macro": pytest.approx([2 / 9, 2 / 9, 2 / 9, 4]),
        "weighted": [0.5, 0.5, 0.5, 4],
    }
    cells = {
        true_class + predicted_class: metrics
        for true_class, predicted_class, *metrics in evaluation.confusion_matrix(
            scored, names="ABC"
        ).collect()
    }
    assert (len(cells), cells["BA"], cells["BB"], cells["CC"]) == (
        9,
        [1, 1.0],
        [0, 0.0],
        [0, None],
    )


def test_zero_climate_shift_leaves_classes_unchanged(spark, small_dir):
    cells = risk.climate_shift_transitions(
        spark, small_dir, warming=0, rain_factor=1, wind_factor=1
    ).collect()
    assert all(
        (cell.row_count > 0) == (cell.base_class == cell.shifted_class)
        for cell in cells
    )
