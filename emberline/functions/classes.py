"""Column expressions for class indexes and class probability arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.schema import CLASS_NAMES, PROBABILITY_FLOOR


def decode(index: str | Column, labels: Sequence[str] = CLASS_NAMES) -> Column:
    """Map a zero-based index to its label (the class letter by default), or null if it is out of range."""
    return F.get(F.expr(sql.array(map(sql.text, labels))), index)


def argmax_class(probabilities: str | Column) -> Column:
    """Return the index of the highest probability. Ties resolve to the lowest index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def confidence(probabilities: str | Column) -> Column:
    """Return the probability of the most likely class."""
    return F.array_max(probabilities)


def probability_columns(
    probabilities: str, class_names: Sequence[str] = CLASS_NAMES
) -> list[Column]:
    """Expand a probability array into one `prob_<class name>` column per class."""
    return [
        F.expr(
            f"{sql.identifier(probabilities)}[{index}] AS {sql.identifier('prob_' + name)}"
        )
        for index, name in enumerate(class_names)
    ]


def cross_entropy(probabilities: str | Column, label: str | Column) -> Column:
    """Return the negative log probability of the true class, clipped to stay finite, or null for an unscored row."""
    probability = F.get(probabilities, label)
    return -F.log(
        F.when(probability < PROBABILITY_FLOOR, PROBABILITY_FLOOR).otherwise(
            probability
        )
    )
