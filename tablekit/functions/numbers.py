"""Numeric column expressions: price bands, amounts and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(col, width: int) -> Column:
    """Fixed-width band truncated toward zero: width 1000 maps 4999 to 4000 and -1500 to -1000.

    ``%`` keeps the sign of the dividend, so ``x - x % w`` truncates toward zero, unlike
    ``floor``. The result keeps the input's integer type; null stays null.
    """
    c = _col(col)
    return c - c % F.lit(width)


def amount(price, *quantities) -> Column:
    """Unit price times the summed quantities, in 64-bit integers (no 32-bit wrap-around)."""
    total = None
    for q in quantities:
        q64 = _col(q).cast("long")
        total = q64 if total is None else total + q64
    return _col(price).cast("long") * total


def text_to_long(col) -> Column:
    """Trimmed text read as an integer (``007`` is 7); null when it is not one."""
    return F.trim(_col(col)).try_cast("long")


def text_to_double(col) -> Column:
    """Text without surrounding white space read as a plain decimal number (``4900.0``); null for any
    other text, such as ``1,900``, ``12d``, ``NaN`` or empty text."""
    text = F.btrim(_col(col), F.lit(" \t\n\r\x0b\x0c"))
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
