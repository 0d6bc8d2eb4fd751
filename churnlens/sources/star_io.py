"""Writing and importing the star schema's seven tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.schemas import DIMENSION_KEYS, DIM_SCHEMAS, STAR_TABLES, TABLE_SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, cast to the declared types."""
    schema = TABLE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, root: str, table: str, fmt: str = "parquet") -> str:
    """Write one star table under ``root/<table>`` in ``fmt`` (parquet, orc or csv), replacing it."""
    path = f"{root.rstrip('/')}/{table}"
    writer = conform(df, table).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.format(fmt).save(path)
    return path


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one star table with its declared schema; a missing table is an error."""
    path = f"{root.rstrip('/')}/{table}"
    if fmt == "csv":
        return spark.read.schema(TABLE_SCHEMAS[table]).option("header", True).option("mode", "FAILFAST").csv(path)
    return conform(spark.read.format(fmt).load(path), table)


def write_star_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> None:
    """Write all seven tables, dimensions first, so a reader never sees a fact without its dimensions."""
    for table in [t for t in STAR_TABLES if t != "fact_customer_churn"] + ["fact_customer_churn"]:
        write_table(tables[table], root, table, fmt)


#: Bits of each key that the layout's order looks at.
KEY_BITS = 4


def interleaved(columns: Sequence[str], cuts: Sequence[Sequence[int]]) -> Column:
    """One number from the bits of several keys in turn, the highest bits first.

    ``cuts`` part each key's rows into 2 ** ``KEY_BITS`` ranges of about equal
    size; a range's number gives the bits.  Rows that are close in the result are
    close in every key.
    """
    ranges = [sum([(F.col(c) > cut).cast("int") for cut in own], F.lit(0)) for c, own in zip(columns, cuts, strict=True)]
    picked = [
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(1).cast("long"), bit * len(columns) + place)
        for place, number in enumerate(reversed(ranges))
        for bit in range(KEY_BITS)
    ]
    return reduce(Column.bitwiseOR, picked)


def write_fact_layout(
    fact: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("churn_flag", "revenue_segment"),
    sort_by: Sequence[str] = tuple(DIMENSION_KEYS.values()),
    tasks: int | None = None,
) -> None:
    """Write the fact partitioned for the common filters, its rows in an order that serves a filter on any dimension key.

    An order by one key after the other only helps filters on the first.  Here
    rows are ranged and sorted by the interleaved bits of all keys, so every file
    and row group holds a small range of each, and the statistics let a scan skip
    the others.  Many customers with equal keys are still dealt out over several
    of the ``tasks`` (as many as Spark's shuffles have if None).
    """
    rows = conform(fact, "fact_customer_churn")
    shares = [i / 2**KEY_BITS for i in range(1, 2**KEY_BITS)]
    cuts = rows.agg(*[F.percentile_approx(c, shares) for c in sort_by]).first()
    order = [*map(F.col, partition_by), interleaved(sort_by, [own or [0] for own in cuts]), F.xxhash64("customer_id")]
    ranged = rows.repartitionByRange(tasks, *order) if tasks else rows.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order[:-1]).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read a laid-out fact back, restoring the declared types of the partition columns."""
    return conform(spark.read.parquet(path), "fact_customer_churn")


__all__ = ["conform", "write_table", "read_table", "write_star_tables", "write_fact_layout", "read_fact_layout", "STAR_TABLES", "DIM_SCHEMAS"]
