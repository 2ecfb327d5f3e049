"""Transfer small tables, such as fitted parameters, between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str | StructType
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table; raise ValueError if it has more than `max_rows` rows."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return table
