"""Column expressions: missing values, rounding and the two derived features.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it as pandas does; other values pass."""
    return F.nanvl(_col(c), F.lit(None).cast(T.DoubleType()))


def is_missing(c: str | Column, numeric: bool = True) -> Column:
    """True for null, and for NaN when the column is numeric."""
    col = _col(c)
    if numeric:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round halves to the even neighbour, as Python's ``round`` does."""
    return F.bround(_col(c), scale)


def row_total(*cols: str | Column) -> Column:
    """Sum of the columns; null when any part is null."""
    parts = [_col(c) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def bmi(weight: str | Column = "Weight", height: str | Column = "Height") -> Column:
    """Body mass index from kilograms and centimetres, unrounded.

    Null when either input is null or the height is 0.
    """
    h = _col(height)
    return F.try_divide(_col(weight), h * h) * F.lit(10000.0)
