"""Amounts published with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def parse_decimal_comma(c: str | Column, precision: int = 15, scale: int = 2) -> Column:
    """Read decimal-comma text as ``decimal(precision, scale)``.

    Every ',' becomes '.', surrounding spaces are ignored and the value is rounded half away from zero.
    Text that is not a number (a thousands separator gives two dots) or that overflows reads as NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.replace(col, F.lit(","), F.lit("."))).try_cast(DecimalType(precision, scale))


def is_parse_failure(c: str | Column, precision: int = 15, scale: int = 2) -> Column:
    """True for a published amount that is present but does not read as a number."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & parse_decimal_comma(col, precision, scale).isNull()
