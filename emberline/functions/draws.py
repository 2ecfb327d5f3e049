"""Pseudo-random values hashed from row content, so they are deterministic across retries and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions import sql

DRAW_BITS = 63


def draw(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Hash `columns` to a uniform non-negative bigint. Different salts or seeds give independent values."""
    columns_sql = ", ".join(map(sql.identifier, columns))
    return F.expr(
        f"shiftrightunsigned(xxhash64({sql.text(salt)}, {int(seed)}L, {columns_sql}), 1)"
    )


def uniform(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Hash `columns` to a uniform double between 0 and 1."""
    return draw(columns, seed, salt) / float(2**DRAW_BITS)
