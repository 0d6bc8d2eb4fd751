"""Dense surrogate keys assigned in a distributed way.

Rows are range-partitioned on the ordering columns, sorted, and written once.
Each task's rows are one file, in order, so a row's key is the number of rows in
earlier files plus its place in its own.  Counts and rows come from the same
files: however large the dimension, no key repeats and none is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import run_dir


def with_dense_keys(df: DataFrame, order_cols: Sequence[str], key_col: str, start: int = 1) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... in ascending order of ``order_cols`` (nulls last).

    ``order_cols`` must be unique per row (distinct combinations), so that the
    order is total.
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    path = run_dir(df.sparkSession, "keys")
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One row per file: the running total is tiny and safe to compute in one task.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    key = (F.col("_before") + F.col("_place") + start).cast("int")
    return rows.join(before, "_file").withColumn(key_col, key).drop("_file", "_place", "_before")
