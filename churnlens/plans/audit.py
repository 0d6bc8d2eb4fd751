"""Landing audits of the raw extract batches and revenue quartile cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import cleaning as C
from churnlens.operators.versions import row_hash
from churnlens.plans.warehouse import CURRENT_CUSTOMERS_CTE_SQL, STAR_CTE_SQL, Star, extracts_path, star_of
from churnlens.schemas import EXTRACT_COLUMNS
from churnlens.session import run_dir
from churnlens.sources.extracts import read_extracts

LATE_AFTER_DAYS = 2


def batch_audit_of(extracts: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing batch: rows, distinct rows, customers, late rows, blank and unparseable total charges.

    Exact copies are first collapsed with their multiplicity (combined
    map-side), so the per-batch counts read each distinct row once.  Rows of one
    customer and batch are told apart by a 64-bit hash of all columns, so only
    narrow rows are shuffled.  A row is late when its batch day is
    ``late_after_days`` or more after the UTC day it was exported.
    """
    batch_day = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    export_day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int"))
    tc = F.col("TotalCharges")
    flags = extracts.select(
        "batch_id",
        "customerID",
        row_hash(*EXTRACT_COLUMNS).alias("_row"),
        (F.datediff(batch_day, export_day) >= late_after_days).alias("_late"),
        C.is_blank(tc).alias("_blank"),
        (~C.is_blank(tc) & ~C.is_plain_number(tc)).alias("_bad"),
    )
    flagged = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("_copies"))

    def copies_if(flag: str):
        return F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0)).cast("long")

    return flagged.groupBy("batch_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct("customerID").cast("long").alias("customers"),
        copies_if("_late").alias("late_rows"),
        copies_if("_blank").alias("blank_total_charges"),
        copies_if("_bad").alias("bad_total_charges"),
    )


def extract_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch: rows, distinct rows, customers, late rows, blank and unparseable total charges."""
    return batch_audit_of(read_extracts(spark, extracts_path(data_dir)))


def quartile_cuts_of(fact: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartile cuts of monthly charges, one row per quartile 1..3.

    Exact cuts interpolate linearly between the two nearest ranks; Spark's
    exact percentile keeps one counter per distinct amount, so memory follows
    the number of distinct charges.  ``exact=False`` uses a bounded-memory
    sketch whose cuts are input values with rank error at most 1 / ``accuracy``.
    """
    qs = [0.25, 0.5, 0.75]
    mc = F.col("monthly_charges").cast("double")
    cuts = F.percentile(mc, qs) if exact else F.percentile_approx(mc, qs, accuracy)
    agg = fact.where(F.col("monthly_charges").isNotNull()).agg(cuts.alias("cuts"))
    return agg.select(F.posexplode("cuts").alias("pos", "monthly_charges_cut")).select(
        (F.col("pos") + 1).cast("int").alias("quartile"), F.col("monthly_charges_cut").cast("double")
    )


def revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartile cuts of the loaded customers' monthly charges."""
    return quartile_cuts_of(star_of(spark, data_dir).fact)


def revenue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile cuts of monthly charges from a bounded-memory sketch (rank error below 1 percent)."""
    return quartile_cuts_of(star_of(spark, data_dir).fact, exact=False)


SLICERS = ["contract_type", "gender", "internet_service"]
#: Size of a quantile sketch: a rank is off by far less than a hundredth of the customers, also after merging.
SKETCH_SIZE = 1000


def write_charge_sketches(star: Star, path: str) -> None:
    """Write a mergeable summary of monthly charges for each combination of slicer values."""
    charges = F.col("monthly_charges").cast("double")
    segments = star.view(*SLICERS).groupBy(*SLICERS)
    segments.agg(F.count("*").alias("customers"), F.kll_sketch_agg_double(charges, SKETCH_SIZE).alias("charges")).write.mode("overwrite").parquet(path)


def charge_quartiles_of(sketches: DataFrame) -> DataFrame:
    """Approximate quartiles of monthly charges for every choice of the slicers, null for a slicer that is off.

    Each choice merges the stored summaries of its segments; the customers aren't read.
    """
    choices = sketches.cube(*SLICERS).agg(F.sum("customers").alias("customers"), F.kll_merge_agg_double("charges").alias("charges"))
    cuts = [
        F.struct(F.lit(q).alias("quartile"), "customers", F.kll_sketch_get_quantile_double("charges", F.lit(q / 4)).alias("monthly_charges_cut"))
        for q in (1, 2, 3)
    ]
    return choices.where("customers > 0").select(*SLICERS, F.inline(F.array(*cuts)))


def charge_quartiles_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers pay under any choice of the report's slicers, from stored summaries."""
    path = run_dir(spark, "charge-sketches")
    write_charge_sketches(star_of(spark, data_dir), path)
    return charge_quartiles_of(spark.read.parquet(path))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

EXTRACT_BATCH_AUDIT_SQL = r"""
WITH d AS (SELECT *, count(*) AS copies FROM subscriber_extracts GROUP BY ALL)
SELECT batch_id, sum(copies) AS rows, count(*) AS distinct_rows, count(DISTINCT customerID) AS customers,
  coalesce(sum(copies) FILTER (strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE
    - CAST(timezone('UTC', exported_at) AS DATE) >= 2), 0) AS late_rows,
  coalesce(sum(copies) FILTER (TotalCharges IS NULL OR trim(TotalCharges, ' ') = ''), 0) AS blank_total_charges,
  coalesce(sum(copies) FILTER (TotalCharges IS NOT NULL AND trim(TotalCharges, ' ') <> ''
    AND NOT regexp_full_match(trim(TotalCharges, ' '), '-?[0-9]+(\.[0-9]{0,2})?')), 0) AS bad_total_charges
FROM d GROUP BY batch_id"""

REVENUE_QUARTILES_SQL = "WITH " + STAR_CTE_SQL + """,
c AS (SELECT quantile_cont(monthly_charges::DOUBLE, [0.25, 0.5, 0.75]) AS cuts FROM star WHERE monthly_charges IS NOT NULL)
SELECT q AS quartile, cuts[q] AS monthly_charges_cut FROM c, range(1, 4) t(q)"""


def late_batch_impact_of(extracts: DataFrame, screened: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing batch: its late rows, and how many of them are still a customer's current version.

    A late row is current when it is the top version of a non-conflicting
    customer; the rest were superseded by newer exports and changed nothing.
    Rows join the current versions on (customer, export time, batch), a key
    that spreads even a customer with very many versions over many tasks.
    """
    batch_day = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    export_day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int"))
    late = extracts.where(F.datediff(batch_day, export_day) >= late_after_days).select(
        "customerID", "exported_at", "batch_id"
    )
    tops = screened.where(~F.col("conflicting")).select(
        "customerID", "exported_at", F.col("batch_id").alias("_top_batch"), F.lit(True).alias("_current")
    )
    joined = late.join(
        tops, (late["customerID"] == tops["customerID"]) & (late["exported_at"] == tops["exported_at"])
        & (late["batch_id"] == tops["_top_batch"]), "left"
    )
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("late_rows"),
        F.count_if(F.coalesce(F.col("_current"), F.lit(False))).cast("long").alias("late_rows_current"),
        F.count_distinct(F.when(F.col("_current"), late["customerID"])).cast("long").alias("customers_current"),
    )


def late_batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlens.plans.warehouse import screened_customers

    return late_batch_impact_of(read_extracts(spark, extracts_path(data_dir)), screened_customers(spark, data_dir))


LATE_BATCH_IMPACT_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + """,
late AS (SELECT customerID, exported_at, batch_id FROM subscriber_extracts
         WHERE strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE - CAST(timezone('UTC', exported_at) AS DATE) >= 2)
SELECT l.batch_id, count(*) AS late_rows, count(c.customerID) AS late_rows_current,
  count(DISTINCT c.customerID) AS customers_current
FROM late l LEFT JOIN current_customers c
  ON c.customerID = l.customerID AND c.exported_at = l.exported_at AND c.batch_id = l.batch_id
GROUP BY l.batch_id"""
