"""Severity score: a day's heat, drought and wind relative to the preceding 180-day baseline.

The formulas are SQL strings, so they can be stored alongside the medians and class thresholds fitted with them.
"""

from __future__ import annotations

from collections.abc import Iterable

from emberline.functions import sql

# Avoids division by zero when the baseline is zero, such as after 180 days without rain.
BASELINE_EPSILON = 1e-6

# Weights of heat, drought and wind in the score.
HEAT_WEIGHT = 0.40
DROUGHT_WEIGHT = 0.35
WIND_WEIGHT = 0.25


def anomaly(current: str, baseline: str) -> str:
    """Return SQL for a value minus its baseline."""
    return f"({current} - {baseline})"


def baseline_ratio(
    current: str, baseline: str, epsilon: float = BASELINE_EPSILON
) -> str:
    """Return SQL for the ratio of a value to its baseline plus `epsilon`. A zero divisor yields null."""
    return f"try_divide({current}, {baseline} + {sql.double(epsilon)})"


def weighted_score(terms: Iterable[tuple[str, float]]) -> str:
    """Return SQL for the left-to-right weighted sum of (expression, weight) pairs, without normalizing or clipping."""
    return " + ".join(f"{sql.double(weight)} * ({term})" for term, weight in terms)


COMPONENTS = {
    "temp_anomaly": anomaly("temp_mean_0", "temp_mean_180"),
    "drought_ratio": baseline_ratio("prcp_sum_0", "prcp_sum_180"),
    "wind_hazard": baseline_ratio("wspd_mean_0", "wspd_mean_180"),
}
SCORE_INPUTS = (
    "temp_mean_0",
    "prcp_sum_0",
    "wspd_mean_0",
    "temp_mean_180",
    "prcp_sum_180",
    "wspd_mean_180",
)
SCORE_FORMULA = weighted_score(
    [
        (COMPONENTS["temp_anomaly"], HEAT_WEIGHT),
        (f"1 - {COMPONENTS['drought_ratio']}", DROUGHT_WEIGHT),
        (COMPONENTS["wind_hazard"], WIND_WEIGHT),
    ]
)
