"""Feature standardization using statistics from the training split."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.operators.profiling import compute_moments
from emberline.schema import FEATURES


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales. The order of `features` defines the model's input order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    row_count: int | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Compute means and population standard deviations in one scan. Constant features get a scale of 1."""
        moments = sorted(
            compute_moments(train_df, features).collect(), key=lambda row: row.column_no
        )
        if not moments or not all(row.value_count for row in moments):
            raise ValueError("cannot fit a scaler to a feature without values")
        if not all(math.isfinite(row.mean + (row.std or 0)) for row in moments):
            raise OverflowError("a feature's values are too large to standardize")
        return cls(
            tuple(features),
            tuple(row.mean for row in moments),
            tuple(
                row.std * math.sqrt(1 - 1 / row.value_count) if row.std else 1.0
                for row in moments
            ),
            max(row.value_count for row in moments),
        )

    def formulas(self) -> list[str]:
        """Return the SQL expression that standardizes each feature in double precision."""
        return [
            f"(({sql.identifier(feature)} - {sql.double(mean)}) / {sql.double(scale)})"
            for feature, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardized values. Supports streaming DataFrames."""
        return df.withColumns(dict(zip(self.features, map(F.expr, self.formulas()))))

    def packed(self, element_type: str = "float") -> Column:
        """Return the standardized features as an array in model input order, regardless of column order."""
        return F.expr(
            sql.array(
                f"CAST({expression} AS {element_type})"
                for expression in self.formulas()
            )
        )
