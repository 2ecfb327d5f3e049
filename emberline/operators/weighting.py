"""Post-stratification weights that match a sample's distribution to a target population.

Labelled data rarely has the same distribution as the data seen at inference time. Both tables are grouped into the
same strata, and each labelled row is weighted by the ratio of its stratum's population share to its sample share.
Training and evaluation accept these weights as a column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.support.workspace import materialize

WEIGHT = "weight"

# Each stratum is only a few numbers, so this limits the broadcast to a few megabytes.
MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True, eq=False)
class StratumWeights:
    """Per-stratum `weights` for a sample, normalized to a mean of 1 over its `sample_rows`.

    Weighting cannot compensate for strata missing from the sample. `covered_share` is the fraction of the population
    in sampled strata, or None for an empty population. If coverage is zero, all weights are 0.
    """

    stratum: Column
    weights: DataFrame
    n_strata: int
    sample_rows: int
    covered_share: float | None

    @classmethod
    def fit(
        cls, sample: DataFrame, population: DataFrame, strata: Sequence[Column]
    ) -> StratumWeights:
        """Fit weights from row counts by `strata`, which must resolve on both tables. Null is a valid key value."""
        stratum = F.struct(
            *(expr.alias(f"_{index}") for index, expr in enumerate(strata))
        )
        combined = sample.select(
            stratum.alias("_stratum"), F.lit(True).alias("sampled")
        ).union(population.select(stratum, F.lit(False)))
        count_exprs = F.expr("count_if(sampled) AS sample_rows"), F.expr(
            "count_if(NOT sampled) AS population_rows"
        )
        counts = materialize(combined.groupBy("_stratum").agg(*count_exprs), "strata")
        n_strata, sample_rows, covered_rows, population_rows = counts.selectExpr(
            "count_if(sample_rows > 0)",
            "nvl(sum(sample_rows), 0)",
            "nvl(sum(population_rows) FILTER (WHERE sample_rows > 0), 0)",
            "sum(population_rows)",
        ).first()
        weight = (
            F.col("population_rows")
            / F.col("sample_rows")
            * (sample_rows / max(covered_rows, 1))
        )
        weights = counts.filter("sample_rows > 0").withColumn("_weight", weight)
        return cls(
            stratum,
            weights,
            n_strata,
            sample_rows,
            covered_rows / population_rows if population_rows else None,
        )

    def transform(
        self,
        df: DataFrame,
        output_col: str = WEIGHT,
        broadcast_strata: int = MAX_BROADCAST_STRATA,
    ) -> DataFrame:
        """Set `output_col` to each row's weight, or 0 if its stratum was missing from the sample or population.

        Up to `broadcast_strata` strata are broadcast to avoid a shuffle. Above that, only the largest are broadcast and
        the rest use a shuffle join. Each shuffled stratum has at most 1 / `broadcast_strata` of the sample's rows.
        """
        keyed = df.withColumn("_stratum", self.stratum)
        columns = ("_stratum", "_weight")
        if self.n_strata <= broadcast_strata:
            joined = keyed.join(
                F.broadcast(self.weights.select(*columns)), "_stratum", "left"
            )
        else:
            is_large = F.col("sample_rows") > self.sample_rows // broadcast_strata
            large_strata, small_strata = (
                self.weights.filter(cond).select(*columns)
                for cond in (is_large, ~is_large)
            )
            remaining = keyed.join(
                F.broadcast(large_strata), "_stratum", "left_anti"
            ).join(small_strata, "_stratum", "left")
            joined = keyed.join(F.broadcast(large_strata), "_stratum").unionByName(
                remaining
            )
        return joined.withColumn(output_col, F.coalesce("_weight", F.lit(0.0))).drop(
            *columns
        )
