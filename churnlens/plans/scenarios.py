"""What-if tables: one row per scenario parameter value.

Each aggregates the star once to one row of inputs for each group, and spreads
that row over the parameter values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.measures import evaluate_measures
from churnlens.plans.warehouse import STAR_CTE_SQL, Star, star_of


def churn_reduction_savings_of(star: Star, rates: tuple[float, ...] = (0.10,), by: list[str] | tuple = (), filters=None) -> DataFrame:
    """Monthly revenue saved if churn falls by each fraction: revenue at risk × reduction, for each group of ``by``."""
    at_risk = evaluate_measures(star, ["monthly_revenue_at_risk"], by, filters)
    steps = at_risk.select("*", F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("reduction_rate"))
    saving = F.col("monthly_revenue_at_risk").cast("double") * F.col("reduction_rate")
    return steps.select(*by, "reduction_rate", saving.alias("monthly_saving"))


def conversion_revenue_saved_of(star: Star, max_pct: int = 50, filters=None, by: list[str] | tuple = ()) -> DataFrame:
    """Revenue saved by converting a share of month-to-month customers to one-year contracts, for each group of ``by``.

    M, the month-to-month churners' monthly charges, and R, the one-year churn
    rate, replace any contract-type slicer or grouping.
    """
    inputs = evaluate_measures(star, ["month_to_month_revenue_at_risk", "churn_rate_one_year"], by, filters)
    steps = inputs.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_pct))).alias("conversion_pct"))
    at_risk, stay = F.col("month_to_month_revenue_at_risk").cast("double"), F.lit(1.0) - F.col("churn_rate_one_year")
    return steps.select(*by, "conversion_pct", (at_risk * F.col("conversion_pct") / F.lit(100.0) * stay).alias("revenue_saved"))


def churn_reduction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue saved if churn fell by 10 percent."""
    return churn_reduction_savings_of(star_of(spark, data_dir))


def conversion_revenue_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue saved by converting 0 to 50 percent of month-to-month customers to one-year contracts."""
    return conversion_revenue_saved_of(star_of(spark, data_dir))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

CHURN_REDUCTION_SAVINGS_SQL = "WITH " + STAR_CTE_SQL + """
SELECT 0.10::DOUBLE AS reduction_rate, sum(monthly_charges) FILTER (churn_flag = 1)::DOUBLE * 0.10 AS monthly_saving FROM star"""

CONVERSION_REVENUE_SAVED_SQL = "WITH " + STAR_CTE_SQL + """,
m AS (SELECT sum(monthly_charges) FILTER (churn_flag = 1 AND contract_type = 'Month-to-month')::DOUBLE AS m,
        coalesce(count_if(churn_flag = 1 AND contract_type = 'One year') / nullif(count_if(contract_type = 'One year'), 0), 0) AS r
      FROM star)
SELECT CAST(p AS INTEGER) AS conversion_pct, m * p / 100.0 * (1 - r) AS revenue_saved FROM m, range(0, 51) t(p)"""
