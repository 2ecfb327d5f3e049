"""Tests that packing training rows bounds the row count per task, regardless of Spark's partition sizes."""

from pyspark.sql import functions as F
from emberline.operators.keys import number_duplicates
from tests.support import rows, settings


def test_explicit_task_count_preserves_duplicate_numbering_and_balances_rows(spark):
    edge_case_expr = "array(float(0), float('-0.0'), float('nan'), NULL)[int(id % 4)]"
    df = spark.range(0, 1600, 1, 3).selectExpr(
        "IF(id % 5 = 0, NULL, 'a') AS kind",
        f"IF(id < 400, {edge_case_expr}, float(id)) AS `x.y`",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        numbered = number_duplicates(df, copies_per_task=64, tasks=12)
        assert rows(numbered.selectExpr("string(struct(*))")) == rows(
            number_duplicates(df, copies_per_task=64).selectExpr("string(struct(*))")
        )
        unique_rows = (
            numbered.withColumn("task", F.spark_partition_id())
            .toPandas()
            .query("`x.y` >= 400")
        )
    assert (
        unique_rows.task.nunique() == 12
        and unique_rows.task.value_counts().max() < 1.4 * 100
    )
