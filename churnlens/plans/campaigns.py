"""Whom to contact in each retention campaign, and where a month-to-month campaign pays most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.plans.measures import evaluate_measures
from churnlens.plans.warehouse import STAR_CTE_SQL, Star, star_of


def campaigns() -> dict[str, Column]:
    """The five campaigns, and which of the retained customers each one fits."""
    protected = (F.col("online_security") == "Yes") & (F.col("tech_support") == "Yes")
    return {
        "Contract Upgrade Campaign": F.col("contract_type") == "Month-to-month",
        "Auto-Pay Adoption": ~F.col("is_auto_pay"),
        "Early Intervention": F.col("tenure_band") == "0-12 Mo",
        "Fiber Optic Retention": (F.col("internet_service") == "Fiber optic") & ~F.coalesce(protected, F.lit(False)),
        "Senior Citizen Segment": F.col("senior_citizen") == 1,
    }


def retention_campaign_targets_of(star: Star) -> DataFrame:
    """One row for each campaign and customer it fits; customers of equal monthly charges share a ``contact_rank``.

    Ranks come from the number of customers at each charge, which are few values
    however many customers a campaign has.  No task sorts a whole campaign.
    """
    view = star.view("contract_type", "is_auto_pay", "tenure_band", "internet_service", "online_security", "tech_support", "senior_citizen")
    fitting = F.array_compact(F.array(*[F.when(fits, name) for name, fits in campaigns().items()]))
    targets = view.where("churn_flag = 0").select(F.explode(fitting).alias("campaign"), "customer_id", "monthly_charges")
    above = Window.partitionBy("campaign").orderBy(F.desc("monthly_charges")).rowsBetween(Window.unboundedPreceding, -1)
    charges = targets.groupBy("campaign", "monthly_charges").agg(F.count("*").alias("customers"))
    ranks = charges.select("campaign", "monthly_charges", (1 + F.coalesce(F.sum("customers").over(above), F.lit(0))).alias("contact_rank"))
    return targets.join(ranks, ["campaign", "monthly_charges"]).select("campaign", "customer_id", "monthly_charges", "contact_rank")


def retention_campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to contact in each of the five retention campaigns, highest monthly charges first."""
    return retention_campaign_targets_of(star_of(spark, data_dir))


#: Share of churn that a campaign avoids, and share of customers that it converts.
REDUCTION = 0.10
CONVERSION = 0.10


def retention_opportunity_segments_of(star: Star) -> DataFrame:
    """Revenue at risk, priority and both what-if savings of month-to-month customers by internet service and payment method."""
    by = ["internet_service", "payment_method"]
    measures = ["total_customers", "monthly_revenue_at_risk", "revenue_at_risk_share", "churn_rate_one_year"]
    segments = evaluate_measures(star, measures, by, {"contract_type": lambda c: c == "Month-to-month"})
    at_risk = F.col("monthly_revenue_at_risk").cast("double")
    largest = Window.orderBy(F.desc(F.coalesce("monthly_revenue_at_risk", F.lit(0))))  # one row for each segment
    return segments.select(
        *by,
        F.col("total_customers").alias("customers"),
        "monthly_revenue_at_risk",
        "revenue_at_risk_share",
        F.rank().over(largest).alias("priority_rank"),
        (at_risk * REDUCTION).alias("reduction_saving"),
        (at_risk * CONVERSION * (1 - F.col("churn_rate_one_year"))).alias("conversion_saving"),
    )


def retention_opportunity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a month-to-month campaign pays most: revenue at risk, priority and what-if savings by segment."""
    return retention_opportunity_segments_of(star_of(spark, data_dir))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

RETENTION_CAMPAIGN_TARGETS_SQL = "WITH " + STAR_CTE_SQL + """,
retained AS (SELECT * FROM star WHERE churn_flag = 0),
targets AS (
  SELECT 'Contract Upgrade Campaign' AS campaign, customer_id, monthly_charges FROM retained WHERE contract_type = 'Month-to-month'
  UNION ALL SELECT 'Auto-Pay Adoption', customer_id, monthly_charges FROM retained WHERE NOT is_auto_pay
  UNION ALL SELECT 'Early Intervention', customer_id, monthly_charges FROM retained WHERE tenure_band = '0-12 Mo'
  UNION ALL SELECT 'Fiber Optic Retention', customer_id, monthly_charges FROM retained
    WHERE internet_service = 'Fiber optic' AND (online_security IS DISTINCT FROM 'Yes' OR tech_support IS DISTINCT FROM 'Yes')
  UNION ALL SELECT 'Senior Citizen Segment', customer_id, monthly_charges FROM retained WHERE senior_citizen = 1
)
SELECT *, rank() OVER (PARTITION BY campaign ORDER BY monthly_charges DESC) AS contact_rank FROM targets"""

RETENTION_OPPORTUNITY_SEGMENTS_SQL = "WITH " + STAR_CTE_SQL + """,
one_year AS (
  SELECT internet_service, payment_method, sum(churn_flag) / count(*) AS rate FROM star WHERE contract_type = 'One year' GROUP BY ALL
),
segments AS (
  SELECT internet_service, payment_method, count(*) AS customers, sum(monthly_charges) FILTER (churn_flag = 1) AS at_risk
  FROM star WHERE contract_type = 'Month-to-month' GROUP BY ALL
)
SELECT s.internet_service, s.payment_method, customers, at_risk AS monthly_revenue_at_risk,
  coalesce(at_risk::DOUBLE / nullif((SELECT sum(monthly_charges) FROM star), 0), 0) AS revenue_at_risk_share,
  rank() OVER (ORDER BY coalesce(at_risk, 0) DESC) AS priority_rank,
  at_risk::DOUBLE * 0.10 AS reduction_saving, at_risk::DOUBLE * 0.10 * (1 - coalesce(rate, 0)) AS conversion_saving
FROM segments s LEFT JOIN one_year o ON o.internet_service = s.internet_service AND o.payment_method = s.payment_method"""
