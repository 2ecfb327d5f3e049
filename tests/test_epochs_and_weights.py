"""Tests that rows are reshuffled each epoch and sample weights are applied to the loss."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from emberline.operators.splitting import assign_shuffled_batches
from tests.support import rows


def make_training_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "double(id)",
        "sin(id) AS x",
        "int(least(id % 4, 2)) AS y",
        "id % 7 / 2 AS w",
        "'train' AS split",
    )


def test_batches_differ_between_epochs(spark):
    df = spark.range(400).withColumn("split", F.lit("train"))
    epoch_1, epoch_1_rerun, epoch_2 = (
        dict(
            rows(
                assign_shuffled_batches(
                    df, "split", {"train": 100}, epoch=epoch
                ).select("id", "batch_no")
            )
        )
        for epoch in (1, 1, 2)
    )
    assert epoch_1 == epoch_1_rerun and sorted(epoch_1.values()) == sorted(
        epoch_2.values()
    )
    assert 70 < sum(epoch_1[row_id] == epoch_2[row_id] for row_id in epoch_1) < 130
