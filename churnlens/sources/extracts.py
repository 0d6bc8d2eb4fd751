"""Landed customer extracts and dashboard account records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.schemas import ACCOUNT_SCHEMA, EXPORT_SCHEMA, EXTRACT_SCHEMA


#: Quotes are doubled inside quoted text, so backslashes, line breaks and spaces stay as they are.
CSV_FORMAT = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: Records in a file that is written.  Quoted text may hold line breaks, so one task reads a whole file.
CSV_RECORDS = 500_000
#: What the CSV reader takes a blank field for before it makes it null: a code point that no text contains.
BLANK = "\ufdd0"


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Landed extract rows (Parquet) with the declared export schema plus landing columns."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(path)


def read_access_grants(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("role string, attribute string, allowed_value string").parquet(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed export CSV read by position into the 21 typed export columns.

    TotalCharges stays text; a malformed line fails the read instead of being dropped.
    """
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_FORMAT, nullValue=BLANK, emptyValue="", mode="FAILFAST").csv(path)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV in the export's format, every column as text exactly as written."""
    return spark.read.options(**CSV_FORMAT, nullValue=BLANK, emptyValue="", mode="FAILFAST").csv(path)


#: Text of whole numbers, and of numbers with decimals.
INTEGER, DECIMAL = r"^-?[0-9]+\z", r"^-?[0-9]+(\.[0-9]+)?\z"


def column_profile(table: DataFrame) -> DataFrame:
    """The type that all values of each text column fit, and what the column holds.

    A column is ``integer`` or ``decimal`` only if every value is such a number.
    Each value counts once, however often it occurs, after copies are dropped
    in the tasks that read them.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("value")) for i, c in enumerate(table.columns, 1)])
    counts = table.select(F.inline(cells)).groupBy("position", "column_name", "value").agg(F.count("*").alias("rows"))
    value, known = F.col("value"), F.col("value").isNotNull()
    fits = [F.coalesce(F.bool_and(value.rlike(pattern)), F.lit(False)) for pattern in (INTEGER, DECIMAL)]
    return counts.groupBy("position", "column_name").agg(
        F.when(fits[0], "integer").when(fits[1], "decimal").otherwise("text").alias("inferred_type"),
        F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).alias("non_null_values"),
        F.count("value").alias("distinct_values"),
        F.when(~fits[1], F.max(F.length("value"))).alias("longest_value"),
        F.coalesce(F.max(F.length(F.regexp_extract("value", r"^-?([0-9]+)", 1))), F.lit(0)).alias("digits"),
        F.coalesce(F.max(F.length(F.regexp_extract("value", r"\.([0-9]+)\z", 1))), F.lit(0)).alias("decimals"),
    )


def read_export_csv_inferred(spark: SparkSession, path: str, profile: DataFrame | None = None) -> DataFrame:
    """The same CSV with the column types that :func:`column_profile` finds in all values, as an exploration would load it.

    Numbers too long for Spark's decimals stay text.
    """
    table = read_text_csv(spark, path)
    found = {row["column_name"]: row for row in (profile or column_profile(table)).collect()}  # one row for each column

    def typed(name: str) -> Column:
        column = found.get(name)
        if column is None or column["inferred_type"] == "text" or column["digits"] + column["decimals"] > 38:
            return F.col(name)
        whole = column["inferred_type"] == "integer"
        kind = "long" if whole and column["digits"] <= 18 else f"decimal({column['digits'] + column['decimals']},{column['decimals']})"
        return F.col(name).cast(kind).alias(name)

    return table.select(*[typed(c) for c in table.columns])


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write export columns as a headed CSV folder (the inverse of :func:`read_export_csv`).

    Every value reads back unchanged: text is quoted, so an empty text is ``""``
    and a missing value is nothing at all.
    """
    writer = df.select(*EXPORT_SCHEMA.fieldNames()).write.mode("overwrite").option("maxRecordsPerFile", CSV_RECORDS)
    writer.options(**CSV_FORMAT, nullValue="", emptyValue='""').csv(path)
