"""Builders for SQL expression strings.

Expressions repeated for every feature are written as SQL strings because Spark parses each in one call,
whereas the equivalent `Column` needs a JVM round trip per operator.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a full-precision double literal. SQL would parse a bare 0.4 as a decimal."""
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def text(value: str) -> str:
    """Return an escaped string literal. ${name} is also escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def array(items: Iterable[object]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(map(str, items))})"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Replace a missing `value` with `default`. Null, NaN and infinity count as missing throughout the library."""
    return f"IF(abs({value}) <= {double(sys.float_info.max)}, {value}, {default})"


def is_missing(value: str) -> str:
    """Check whether `value` is null, NaN or infinite. The result is never null."""
    return f"({value} IS NULL OR abs({value}) > {double(sys.float_info.max)})"


def missing_count(columns: Iterable[str]) -> str:
    """Count the missing values across `columns` in each row."""
    return (
        "("
        + " + ".join(f"int({is_missing(identifier(column))})" for column in columns)
        + ")"
    )
