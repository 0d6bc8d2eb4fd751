"""Joins to dimension tables on their natural keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], null_safe: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Join ``df`` to ``dim`` on equal natural-key columns; ``null_safe`` ones match null to null.

    Dimensions are read from files, so Spark knows their size and ships the small
    ones to the tasks by itself.  The dimension's copies of the key columns are
    dropped from the result.
    """
    renamed = dim.select(*[F.col(c).alias(f"_d_{c}") if c in on else F.col(c) for c in dim.columns])
    conds = [
        (df[c].eqNullSafe(renamed[f"_d_{c}"]) if c in null_safe else df[c] == renamed[f"_d_{c}"]) for c in on
    ]
    joined = df.join(renamed, reduce(lambda a, b: a & b, conds), how)
    return joined.drop(*[f"_d_{c}" for c in on])
