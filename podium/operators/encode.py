"""One-hot encoding of a categorical column into 0/1 integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot(df: DataFrame, col: str, categories: Sequence[str], drop: bool = True) -> DataFrame:
    """Replace ``col`` by one column ``<col>_<value>`` per category, in sorted order, put last.

    Each holds 1 where the value equals the category and 0 otherwise; null
    gives all zeros. Categories are passed in, so the output schema does not
    depend on the data and no pass over it is needed to find them.
    """
    new = [F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{col}_{v}")
           for v in sorted(categories)]
    keep = [c for c in df.columns if c != col] if drop else list(df.columns)
    return df.select(*keep, *new)
