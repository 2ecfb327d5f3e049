"""Geospatial expressions on `lat` and `lon` columns, in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_Z_ORDER_BITS = 24


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are present and in range. Never returns null."""
    return F.expr("coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false)")


def z_order() -> Column:
    """Return a Z-order sort key that roughly preserves spatial locality, or null for missing or invalid coordinates."""
    max_cell_index = 2**_Z_ORDER_BITS - 1
    lat_cell = f"bigint((lat + 90) / 360 * {max_cell_index})"
    lon_cell = f"bigint((lon + 180) / 360 * {max_cell_index})"
    # Parsing a number's binary digits in base 4 moves them to every second bit, ready for interleaving.
    spread_bits = "bigint(conv(bin({}), 4, 10))".format
    return F.when(
        has_valid_coordinates(),
        F.expr(f"{spread_bits(lat_cell)} * 2 + {spread_bits(lon_cell)}"),
    )
