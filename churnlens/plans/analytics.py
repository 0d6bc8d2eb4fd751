"""The ten warehouse analytic queries over the star.

Each query joins the fact to only the dimensions it needs (broadcast, size
checked), aggregates once with map-side partial aggregation, and rounds in
integers for exact half-up results.  Results are one row per group, so the
final sorts and top-k limits act on small data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.formatting import cents, mean_cents_half_up, pct_half_up
from churnlens.plans.warehouse import STAR_CTE_SQL, Star, star_of

def churned() -> Column:
    return F.col("churn_flag") == 1


def retained() -> Column:
    return F.col("churn_flag") == 0


def churn_parts() -> list[Column]:
    """Additive parts every churn summary is built from."""
    mc = F.col("monthly_charges")
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(churned()).alias("_churned"),
        F.sum(F.when(churned(), mc)).alias("_at_risk"),
        F.sum(mc).alias("_revenue"),
        F.sum(cents(mc)).alias("_mc_cents"),
        F.count(mc).alias("_mc_n"),
    ]


def at_risk(c: str = "_at_risk") -> Column:
    return F.col(c).cast("decimal(18,2)")


def _pct() -> Column:
    return pct_half_up("_churned", "_n")


def executive_parts() -> list[Column]:
    """Additive parts of the executive summary, over ``monthly_charges``, ``churn_flag`` and ``clv_score``."""
    mc, clv = F.col("monthly_charges"), F.col("clv_score")
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(churned()).alias("_churned"),
        F.sum(F.when(churned(), mc)).alias("_at_risk"),
        F.sum(F.when(churned(), cents(mc))).alias("_c_cents"),
        F.count(F.when(churned(), mc)).alias("_c_n"),
        F.sum(F.when(retained(), cents(mc))).alias("_r_cents"),
        F.count(F.when(retained(), mc)).alias("_r_n"),
        F.sum(F.when(churned(), cents(clv))).alias("_clv_cents"),
        F.count(F.when(churned(), clv)).alias("_clv_n"),
    ]


def executive_summary(parts: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the executive KPIs from each row of :func:`executive_parts`."""
    return parts.select(
        *keep,
        F.col("_n").cast("long").alias("total_customers"),
        F.col("_churned").cast("long").alias("total_churned"),
        _pct().alias("churn_rate_pct"),
        at_risk().alias("monthly_revenue_at_risk"),
        (at_risk() * 12).cast("decimal(18,2)").alias("annual_revenue_at_risk"),
        mean_cents_half_up("_c_cents", "_c_n").alias("avg_churned_arpu"),
        mean_cents_half_up("_r_cents", "_r_n").alias("avg_retained_arpu"),
        mean_cents_half_up("_clv_cents", "_clv_n").alias("avg_churned_clv"),
    )


def executive_kpis_of(star: Star) -> DataFrame:
    return executive_summary(star.fact.agg(*executive_parts()))


def churn_by_contract_of(star: Star) -> DataFrame:
    g = star.view("contract_type", "contract_risk").groupBy("contract_type", "contract_risk").agg(*churn_parts())
    return g.select(
        "contract_type",
        "contract_risk",
        F.col("_n").cast("long").alias("customer_count"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        at_risk().alias("monthly_rev_at_risk"),
    ).orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("contract_type"), F.asc_nulls_last("contract_risk"))


def _top_groups(star: Star, keys: list[str], k: int) -> DataFrame:
    g = star.view(*keys).groupBy(*keys).agg(*churn_parts())
    out = g.select(
        *keys,
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
    )
    order = [F.desc_nulls_last("churn_rate_pct")] + [F.asc_nulls_last(c) for c in keys]
    return out.orderBy(*order).limit(k)


def churn_by_internet_addons_of(star: Star, k: int = 20) -> DataFrame:
    return _top_groups(star, ["internet_service", "online_security", "tech_support"], k)


def churn_by_demographics_of(star: Star, k: int = 20) -> DataFrame:
    return _top_groups(star, ["gender", "senior_citizen", "has_partner", "has_dependents"], k)


def churn_by_payment_of(star: Star) -> DataFrame:
    g = star.view("payment_method", "is_auto_pay").groupBy("payment_method", "is_auto_pay").agg(*churn_parts())
    return g.select(
        "payment_method",
        "is_auto_pay",
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        mean_cents_half_up("_mc_cents", "_mc_n").alias("avg_monthly_charges"),
    ).orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("payment_method"))


def churn_by_tenure_band_of(star: Star) -> DataFrame:
    g = star.view("tenure_band").groupBy("tenure_band").agg(*churn_parts(), F.min("tenure_months").alias("_least"))
    return g.orderBy(F.asc_nulls_last("_least"), "tenure_band").select(
        "tenure_band",
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        mean_cents_half_up("_mc_cents", "_mc_n").alias("avg_arpu"),
        at_risk().alias("monthly_rev_at_risk"),
    )


def revenue_risk_matrix_of(star: Star) -> DataFrame:
    g = star.view("contract_risk").groupBy("revenue_segment", "contract_risk").agg(*churn_parts())
    return g.select(
        "revenue_segment",
        "contract_risk",
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        F.col("_revenue").cast("decimal(18,2)").alias("total_monthly_revenue"),
        at_risk("_at_risk").alias("revenue_at_risk"),
    ).orderBy(F.asc_nulls_last("revenue_segment"), F.asc_nulls_last("contract_risk"))


def high_value_churners_of(star: Star, k: int = 50) -> DataFrame:
    churners = star.restrict(star.fact.where(churned()))
    return (
        churners.view("contract_type", "payment_method", "internet_service")
        .select(
            "customer_id", "monthly_charges", "total_charges", "tenure_months", "clv_score",
            "revenue_segment", "contract_type", "payment_method", "internet_service",
        )
        .orderBy(F.desc_nulls_last("monthly_charges"), F.asc("customer_id"))
        .limit(k)
    )


def rolling_churn_trend_of(star: Star, rows: int = 3) -> DataFrame:
    """Per tenure month: churn counts and the mean churned *count* of this and the previous rows.

    The mean runs over observed tenure values, so a gap in tenure is skipped,
    not filled.  The window sees one row per distinct tenure only.
    """
    g = star.fact.groupBy("tenure_months").agg(F.count(F.lit(1)).alias("_n"), F.count_if(churned()).alias("_churned"))
    w = Window.orderBy("tenure_months").rowsBetween(-(rows - 1), 0)
    rolled = g.withColumn("_wsum", F.sum("_churned").over(w)).withColumn("_wn", F.count(F.lit(1)).over(w))
    return rolled.select(
        "tenure_months",
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        (F.floor((F.col("_wsum") * 200 + F.col("_wn")) / (F.col("_wn") * 2)) / F.lit(100.0)).alias("churn_rate_3mo_avg"),
    ).orderBy("tenure_months")


def protection_tier() -> Column:
    sec, sup = F.col("online_security"), F.col("tech_support")
    none = (sec == "No") & (sup == "No") & (F.col("online_backup") == "No") & (F.col("device_protection") == "No")
    full = (sec == "Yes") & (sup == "Yes")
    return (
        F.when(F.coalesce(none, F.lit(False)), "No Protection Services")
        .when(F.coalesce(full, F.lit(False)), "Fully Protected")
        .otherwise("Partially Protected")
    )


def churn_by_protection_tier_of(star: Star) -> DataFrame:
    v = star.view("internet_service", "online_security", "tech_support", "online_backup", "device_protection")
    g = v.where(F.col("internet_service") != "No").groupBy(protection_tier().alias("protection_tier")).agg(*churn_parts())
    return g.select(
        "protection_tier",
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        mean_cents_half_up("_mc_cents", "_mc_n").alias("avg_monthly_charges"),
    ).orderBy(F.desc_nulls_last("churn_rate_pct"), "protection_tier")


def churn_by_tenure_year_of(star: Star) -> DataFrame:
    """Churn rate, ARPU and revenue at risk per tenure year (month 12 starts year 2), in year order."""
    g = star.view("tenure_year").groupBy("tenure_year").agg(*churn_parts())
    return g.select(
        "tenure_year",
        F.col("_n").cast("long").alias("customers"),
        F.col("_churned").cast("long").alias("churned"),
        _pct().alias("churn_rate_pct"),
        mean_cents_half_up("_mc_cents", "_mc_n").alias("avg_arpu"),
        at_risk().alias("monthly_rev_at_risk"),
    ).orderBy(F.asc_nulls_last("tenure_year"))


ANALYTIC_QUERIES = {
    "executive_kpis": executive_kpis_of,
    "churn_by_contract": churn_by_contract_of,
    "churn_by_internet_addons": churn_by_internet_addons_of,
    "churn_by_payment": churn_by_payment_of,
    "churn_by_tenure_band": churn_by_tenure_band_of,
    "revenue_risk_matrix": revenue_risk_matrix_of,
    "churn_by_demographics": churn_by_demographics_of,
    "high_value_churners": high_value_churners_of,
    "rolling_churn_trend": rolling_churn_trend_of,
    "churn_by_protection_tier": churn_by_protection_tier_of,
}


def run_analytics(star: Star) -> dict[str, DataFrame]:
    """All ten analytic result sets over one loaded star, in their reporting order."""
    return {name: fn(star) for name, fn in ANALYTIC_QUERIES.items()}


def publish_analytics(star: Star, target: str) -> DataFrame:
    """Write the ten result sets under ``target`` and return ``(query, rows)`` for each."""
    from functools import reduce

    from churnlens.sources.publish import write_parquet_tables

    results = run_analytics(star)
    write_parquet_tables(results, target)
    spark = star.fact.sparkSession
    counts = [
        spark.read.parquet(f"{target.rstrip('/')}/{name}").select(F.lit(name).alias("query"), F.count(F.lit(1)).alias("rows"))
        for name in results
    ]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- registered queries


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row executive summary: customers, churners, churn rate, monthly and annual revenue at risk,
    churned and retained ARPU, churned lifetime value.
    """
    return executive_kpis_of(star_of(spark, data_dir))


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and monthly revenue at risk per contract type and its risk level, highest rate first."""
    return churn_by_contract_of(star_of(spark, data_dir))


def churn_by_internet_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 internet service, online security and tech support combinations with the highest churn rate."""
    return churn_by_internet_addons_of(star_of(spark, data_dir))


def churn_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and average monthly charge per payment method with its auto-pay flag, highest rate first."""
    return churn_by_payment_of(star_of(spark, data_dir))


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, ARPU and revenue at risk per tenure band, in tenure order."""
    return churn_by_tenure_band_of(star_of(spark, data_dir))


def revenue_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn, total revenue and revenue at risk per revenue segment and contract risk,
    alphabetically.
    """
    return revenue_risk_matrix_of(star_of(spark, data_dir))


def churn_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 gender, senior, partner and dependents combinations with the highest churn rate."""
    return churn_by_demographics_of(star_of(spark, data_dir))


def high_value_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 churners with the highest monthly charges, with value, segment, contract, payment and
    internet service.
    """
    return high_value_churners_of(star_of(spark, data_dir))


def rolling_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per tenure month with the mean churned count of that month and the two observed months
    before it.
    """
    return rolling_churn_trend_of(star_of(spark, data_dir))


def churn_by_protection_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and average charge of internet customers by protection tier (none, partial, full)."""
    return churn_by_protection_tier_of(star_of(spark, data_dir))


def churn_by_tenure_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, ARPU and revenue at risk per tenure year."""
    return churn_by_tenure_year_of(star_of(spark, data_dir))


def warehouse_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, run the ten analytic queries in order and publish their result sets; returns row counts."""
    from churnlens.session import run_dir

    return publish_analytics(star_of(spark, data_dir), run_dir(spark, "analytics"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
PCT_SQL = "((20000 * count_if(churn_flag = 1) + count(*)) // (2 * count(*))) / 100.0"


def _mean_sql(value: str, cond: str = "TRUE") -> str:
    s = f"sum(CASE WHEN {cond} THEN CAST(round({value} * 100) AS BIGINT) END)"
    n = f"count(CASE WHEN {cond} THEN {value} END)"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0 END"


EXECUTIVE_KPIS_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT count(*) AS total_customers, count_if(churn_flag = 1) AS total_churned,
  CASE WHEN count(*) > 0 THEN {PCT_SQL} END AS churn_rate_pct,
  sum(CASE WHEN churn_flag = 1 THEN monthly_charges END) AS monthly_revenue_at_risk,
  12 * sum(CASE WHEN churn_flag = 1 THEN monthly_charges END) AS annual_revenue_at_risk,
  {_mean_sql('monthly_charges', 'churn_flag = 1')} AS avg_churned_arpu,
  {_mean_sql('monthly_charges', 'churn_flag = 0')} AS avg_retained_arpu,
  {_mean_sql('clv_score', 'churn_flag = 1')} AS avg_churned_clv
FROM star"""

CHURN_BY_CONTRACT_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT contract_type, contract_risk, count(*) AS customer_count, count_if(churn_flag = 1) AS churned,
  {PCT_SQL} AS churn_rate_pct, sum(CASE WHEN churn_flag = 1 THEN monthly_charges END) AS monthly_rev_at_risk
FROM star GROUP BY ALL ORDER BY churn_rate_pct DESC, contract_type"""

CHURN_BY_INTERNET_ADDONS_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT internet_service, online_security, tech_support, count(*) AS customers, count_if(churn_flag = 1) AS churned,
  {PCT_SQL} AS churn_rate_pct
FROM star GROUP BY ALL
ORDER BY churn_rate_pct DESC, internet_service NULLS LAST, online_security NULLS LAST, tech_support NULLS LAST LIMIT 20"""

CHURN_BY_PAYMENT_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT payment_method, any_value(is_auto_pay) AS is_auto_pay, count(*) AS customers, count_if(churn_flag = 1) AS churned,
  {PCT_SQL} AS churn_rate_pct, {_mean_sql('monthly_charges')} AS avg_monthly_charges
FROM star GROUP BY payment_method ORDER BY churn_rate_pct DESC, payment_method"""

CHURN_BY_TENURE_BAND_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT tenure_band, count(*) AS customers, count_if(churn_flag = 1) AS churned, {PCT_SQL} AS churn_rate_pct,
  {_mean_sql('monthly_charges')} AS avg_arpu, sum(CASE WHEN churn_flag = 1 THEN monthly_charges END) AS monthly_rev_at_risk
FROM star GROUP BY tenure_band ORDER BY min(tenure_months)"""

REVENUE_RISK_MATRIX_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT revenue_segment, contract_risk, count(*) AS customers, count_if(churn_flag = 1) AS churned, {PCT_SQL} AS churn_rate_pct,
  sum(monthly_charges) AS total_monthly_revenue, sum(CASE WHEN churn_flag = 1 THEN monthly_charges END) AS revenue_at_risk
FROM star GROUP BY ALL ORDER BY revenue_segment, contract_risk"""

CHURN_BY_DEMOGRAPHICS_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT gender, senior_citizen, has_partner, has_dependents, count(*) AS customers, count_if(churn_flag = 1) AS churned,
  {PCT_SQL} AS churn_rate_pct
FROM star GROUP BY ALL ORDER BY churn_rate_pct DESC, gender, senior_citizen, has_partner, has_dependents LIMIT 20"""

HIGH_VALUE_CHURNERS_SQL = "WITH " + STAR_CTE_SQL + """
SELECT customer_id, monthly_charges, total_charges, tenure_months, clv_score, revenue_segment, contract_type,
  payment_method, internet_service
FROM star WHERE churn_flag = 1 ORDER BY monthly_charges DESC, customer_id LIMIT 50"""

ROLLING_CHURN_TREND_SQL = "WITH " + STAR_CTE_SQL + f""",
g AS (SELECT tenure_months, count(*) AS customers, count_if(churn_flag = 1) AS churned, {PCT_SQL} AS churn_rate_pct
      FROM star GROUP BY tenure_months)
SELECT *, ((200 * sum(churned) OVER w + count(*) OVER w) // (2 * count(*) OVER w)) / 100.0 AS churn_rate_3mo_avg
FROM g WINDOW w AS (ORDER BY tenure_months ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ORDER BY tenure_months"""

CHURN_BY_PROTECTION_TIER_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT CASE
    WHEN coalesce(online_security = 'No' AND tech_support = 'No' AND online_backup = 'No' AND device_protection = 'No', FALSE)
      THEN 'No Protection Services'
    WHEN coalesce(online_security = 'Yes' AND tech_support = 'Yes', FALSE) THEN 'Fully Protected'
    ELSE 'Partially Protected' END AS protection_tier,
  count(*) AS customers, count_if(churn_flag = 1) AS churned, {PCT_SQL} AS churn_rate_pct,
  {_mean_sql('monthly_charges')} AS avg_monthly_charges
FROM star WHERE internet_service <> 'No' GROUP BY 1 ORDER BY churn_rate_pct DESC, protection_tier"""

CHURN_BY_TENURE_YEAR_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT tenure_year, count(*) AS customers, count_if(churn_flag = 1) AS churned, {PCT_SQL} AS churn_rate_pct,
  {_mean_sql('monthly_charges')} AS avg_arpu, sum(CASE WHEN churn_flag = 1 THEN monthly_charges END) AS monthly_rev_at_risk
FROM star GROUP BY tenure_year ORDER BY tenure_year"""
