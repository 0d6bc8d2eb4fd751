"""The executive overview page: all of its visuals and its title from one pass over the customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.reports import slice_star
from churnlens.plans.warehouse import STAR_CTE_SQL, Star, star_of

#: The page's slicers, with the values selected by default.
SLICERS = {"contract_type": ["Month-to-month", "One year"], "gender": ["Female"], "internet_service": ["Fiber optic", "DSL"]}
#: What each visual shows, over categories of one attribute; the first two always appear.
VISUALS = {
    "Cards": (None, ["Total Customers", "Churn Rate %", "Monthly Revenue At Risk", "Annual Revenue At Risk"]),
    "Header": (None, ["Selected Segment Title"]),
    "Churn by Contract Type": ("contract_type", ["Churn Rate %"]),
    "Revenue at Risk Share": ("contract_type", ["Monthly Revenue At Risk"]),
    "Retained vs Churned": ("tenure_band", ["Total Retained", "Total Churned"]),
    "KPI Trend by Tenure": ("tenure_months", ["Churn Rate %"]),
}


def overview_page_of(star: Star, slicers: Mapping[str, Sequence] = SLICERS) -> DataFrame:
    """One row for each visual, category and measure under the slicers; the header's title is a ``caption``.

    Customers are counted by the attributes that the visuals use.  These few
    counts are then added up for each category of each visual.
    """
    by = ["contract_type", "tenure_band", "tenure_months"]
    lost = F.col("churn_flag") == 1
    counts = slice_star(star, {c: list(v) for c, v in slicers.items()}).view(*by).groupBy(*by).agg(
        F.count("*").alias("n"), F.count_if(lost).alias("k"), F.sum(F.when(lost, F.col("monthly_charges"))).alias("at_risk")
    )
    places = [
        F.struct(F.lit(v).alias("visual"), (F.col(a).cast("string") if a else F.lit("")).alias("category")) for v, (a, _) in VISUALS.items()
    ]
    nobody = star.fact.sparkSession.range(1).select(F.inline(F.array(*places[:2])), F.lit(0).alias("n"), F.lit(0).alias("k"))
    spread = counts.select("*", F.inline(F.array(*places))).unionByName(nobody, allowMissingColumns=True)
    sums = spread.groupBy("visual", "category").agg(
        F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum("at_risk").cast("double").alias("at_risk"),
        F.min("contract_type").alias("contract"), F.max("contract_type").alias("last"),
    )
    n, k, at_risk = F.col("n"), F.col("k"), F.col("at_risk")
    values = {
        "Total Customers": n, "Total Churned": k, "Total Retained": n - k, "Churn Rate %": F.coalesce(F.try_divide(k, n), F.lit(0.0)),
        "Monthly Revenue At Risk": at_risk, "Annual Revenue At Risk": at_risk * 12, "Selected Segment Title": F.lit(None),
    }
    only = F.when(F.col("contract") == F.col("last"), F.col("contract"))
    caption = F.when(F.col("visual") == "Header", F.concat(F.lit("Contract: "), F.coalesce(only, F.lit("Multiple"))))
    measures = [
        F.when(F.col("visual") == v, F.struct(F.lit(m).alias("measure"), values[m].cast("double").alias("value")))
        for v, (_, shown) in VISUALS.items()
        for m in shown
    ]
    rows = sums.select("visual", "category", caption.alias("caption"), F.inline(F.array_compact(F.array(*measures))))
    return rows.select("visual", "category", "measure", "value", "caption")


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visual and the title of the overview page under contract, gender and internet slicers."""
    return overview_page_of(star_of(spark, data_dir))


# ---------------------------------------------------------------- expected result as SQL (DuckDB)

OVERVIEW_PAGE_SQL = "WITH " + STAR_CTE_SQL + """,
page AS (
  SELECT * FROM star WHERE contract_type IN ('Month-to-month', 'One year') AND gender = 'Female' AND internet_service IN ('Fiber optic', 'DSL')
),
cards AS (
  SELECT count(*) AS n, count_if(churn_flag = 1) AS k, sum(monthly_charges) FILTER (churn_flag = 1)::DOUBLE AS r,
    count(DISTINCT contract_type) AS types, any_value(contract_type) AS only_type FROM page
)
SELECT 'Cards' AS visual, '' AS category, 'Total Customers' AS measure, n::DOUBLE AS value, NULL AS caption FROM cards
UNION ALL SELECT 'Cards', '', 'Churn Rate %', coalesce(k / nullif(n, 0), 0), NULL FROM cards
UNION ALL SELECT 'Cards', '', 'Monthly Revenue At Risk', r, NULL FROM cards
UNION ALL SELECT 'Cards', '', 'Annual Revenue At Risk', r * 12, NULL FROM cards
UNION ALL SELECT 'Header', '', 'Selected Segment Title', NULL, 'Contract: ' || CASE WHEN types = 1 THEN only_type ELSE 'Multiple' END FROM cards
UNION ALL SELECT 'Churn by Contract Type', contract_type, 'Churn Rate %', count_if(churn_flag = 1) / count(*), NULL FROM page GROUP BY contract_type
UNION ALL SELECT 'Revenue at Risk Share', contract_type, 'Monthly Revenue At Risk', sum(monthly_charges) FILTER (churn_flag = 1)::DOUBLE, NULL
  FROM page GROUP BY contract_type
UNION ALL SELECT 'Retained vs Churned', tenure_band, 'Total Retained', count_if(churn_flag = 0), NULL FROM page GROUP BY tenure_band
UNION ALL SELECT 'Retained vs Churned', tenure_band, 'Total Churned', count_if(churn_flag = 1), NULL FROM page GROUP BY tenure_band
UNION ALL SELECT 'KPI Trend by Tenure', tenure_months::VARCHAR, 'Churn Rate %', count_if(churn_flag = 1) / count(*), NULL
  FROM page GROUP BY tenure_months"""
