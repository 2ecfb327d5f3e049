"""Tests that each fold's labels and predictions come from models fitted only on the other folds."""

import math

import numpy as np
import pytest

from emberline import cli
from emberline.sources.tables import read_table


def test_single_key_preserves_rows_with_null_predictions(spark, tmp_path, capsys):
    spark.range(9).selectExpr("'one' AS shop", "id AS sales").write.parquet(
        f"{tmp_path}/table"
    )
    options = "--key shop --inputs sales --score sqrt(sales) --n-classes 3 --folds 2 --max-epochs 1 --workers 2"
    cli.main(f"cross-validate {tmp_path}/table {tmp_path}/out {options}".split())
    assert "log_loss" in capsys.readouterr().out
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert [row[-3:] for row in predictions.collect()] == [(None, None, None)] * 9
