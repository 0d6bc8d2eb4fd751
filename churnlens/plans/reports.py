"""Datasets behind every visual of the five-page churn report.

Each is a grouping of the catalogue measures (or a direct aggregate) over the
star, under the page's slicers.  Slicers on dimension attributes restrict the
fact through a semi-join with the filtered dimension; dimensions themselves are
never restricted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.formatting import pct_half_up, percent_text, ratio
from churnlens.operators.measures import Predicate, cube_of
from churnlens.plans.measures import MEASURE_VALUES, evaluate_measures
from churnlens.plans.warehouse import STAR_CTE_SQL, Star, star_of
from churnlens.schemas import ATTRIBUTE_OWNER, DIMENSION_KEYS

Filters = Mapping[str, Predicate] | None


def churned() -> Column:
    return F.col("churn_flag") == 1


def slice_star(star: Star, selections: dict[str, list]) -> Star:
    """Restrict the fact to rows whose dimension attributes are among the selected values.

    Each selection becomes a semi-join of the fact with the matching keys of its
    dimension (broadcast when small), so the fact is scanned once and no
    dimension loses rows.  A cube of the star is restricted alike.
    """
    fact = star.fact
    by_table: dict[str, list[Column]] = {}
    for column, values in selections.items():
        if column in fact.columns:
            fact = fact.where(F.col(column).isin(*values))
        else:
            by_table.setdefault(ATTRIBUTE_OWNER[column], []).append(F.col(column).isin(*values))
    for table, preds in by_table.items():
        key = DIMENSION_KEYS[table]
        keys = star.dim(table).where(reduce(lambda a, b: a & b, preds)).select(key)
        fact = fact.join(keys, key, "left_semi")
    sliced = star.restrict(fact)
    if star.cube is not None and {*selections} <= {*star.cube.columns}:
        sliced.cube = reduce(lambda cube, item: cube.where(F.col(item[0]).isin(*item[1])), selections.items(), star.cube)
    return sliced


def cohort_filter(name: str) -> Column:
    """Named customer subsets: ``churned``, ``retained`` and ``has_internet`` (service present and not
    'No').
    """
    filters = {
        "churned": F.col("churn_flag") == 1,
        "retained": F.col("churn_flag") == 0,
        "has_internet": F.coalesce(F.col("internet_service") != "No", F.lit(False)),
    }
    return filters[name]


def role_view(star: Star, grants: DataFrame, role: str) -> Star:
    """The star as one reporting role sees it: the fact restricted by the role's row grants.

    For each attribute the role holds grants on, the customer's value must be
    one of the role's non-null allowed values (exact text); grants on an
    attribute the star does not have hide every row.  The grants restrict the two
    dimensions, and these the fact, so no customer row is shuffled for them.
    """
    owners = {"gender": "dim_demographics", "contract_type": "dim_contract"}
    mine = grants.where(F.col("role") == role)
    on = {a: F.col("attribute") == a for a in owners}
    granted = mine.agg(
        F.count_if(~F.col("attribute").isin(*owners)).alias("unknown"),
        *[F.count_if(own).alias(f"{a}_grants") for a, own in on.items()],
        *[F.collect_set(F.when(own, F.col("allowed_value"))).alias(a) for a, own in on.items()],
    )
    allowed = granted.select(F.struct("*")).scalar()  # the few values of one role's grants
    fact = star.fact
    for attribute, table in owners.items():
        free = (allowed["unknown"] == 0) & ((allowed[f"{attribute}_grants"] == 0) | F.array_contains(allowed[attribute], F.col(attribute)))
        fact = fact.join(star.dim(table).where(free).select(DIMENSION_KEYS[table]), DIMENSION_KEYS[table], "left_semi")
    return star.restrict(fact)


def _in(*values) -> Predicate:
    return lambda c: c.isin(*values)


def overview_cards_of(star: Star, gender: tuple | None = ("Female",)) -> DataFrame:
    """Overview cards under the gender slicer Female: customers, formatted churn rate, monthly and
    annual revenue at risk.
    """
    agg = _grouped(slice_star(star, {"gender": list(gender)}) if gender else star, [])
    return agg.select(
        F.coalesce("_n", F.lit(0)).cast("long").alias("total_customers"),
        percent_text(F.coalesce(pct_half_up("_k", "_n"), F.lit(0.0))).alias("churn_rate_fmt"),
        F.col("_r").cast("decimal(18,2)").alias("monthly_revenue_at_risk"),
        (F.col("_r") * 12).cast("decimal(18,2)").alias("annual_revenue_at_risk"),
    )


def _rows(view: DataFrame) -> Column:
    """How many customers a row of ``view`` stands for."""
    return F.col("_n") if "_n" in view.columns else F.lit(1)


def _grouped(star: Star, by: list[str]) -> DataFrame:
    view = star.summed(*by, "churn_flag")
    charges, tenure, tenures = F.col("monthly_charges"), F.col("tenure_months"), F.when(F.col("tenure_months").isNotNull(), 1)
    if "_n" in view.columns:
        charges, tenure, tenures = F.col("_s_monthly_charges"), F.col("_s_tenure_months"), F.col("_c_tenure_months")
    return view.groupBy(*by).agg(
        F.sum(_rows(view)).alias("_n"),
        F.coalesce(F.sum(F.when(churned(), _rows(view))), F.lit(0)).alias("_k"),
        F.sum(F.when(churned(), charges)).alias("_r"),
        F.sum(charges).alias("_rev"),
        F.sum(tenure).alias("_ts"),
        F.sum(tenures).alias("_tn"),
    )


def rate() -> Column:
    return ratio("_k", "_n").alias("churn_rate")


def at_risk() -> Column:
    return F.col("_r").cast("decimal(18,2)").alias("monthly_revenue_at_risk")


def contract_risk_share_of(star: Star) -> DataFrame:
    """Per contract type: churn rate, monthly revenue at risk and its share of all visible revenue at risk."""
    g = _grouped(star, ["contract_type"])
    total = F.sum("_r").over(Window.partitionBy())
    return g.select("contract_type", rate(), at_risk(), ratio(F.col("_r"), total).alias("share"))


def retained_vs_churned_of(star: Star, by: str = "tenure_band") -> DataFrame:
    """Retained and churned customers per tenure band."""
    g = _grouped(star, [by])
    return g.select(
        by, (F.col("_n") - F.col("_k")).cast("long").alias("total_retained"), F.col("_k").cast("long").alias("total_churned")
    )


def payment_retained_vs_churned_of(star: Star) -> DataFrame:
    """Retained and churned customers per payment method."""
    return retained_vs_churned_of(star, "payment_method")


def tenure_rate_curve_of(star: Star) -> DataFrame:
    """Churn rate per tenure month."""
    return _grouped(star, ["tenure_months"]).select("tenure_months", rate())


def revenue_segment_pivot_of(star: Star) -> DataFrame:
    """Monthly revenue at risk and churn rate per revenue segment and contract risk (long form)."""
    return _grouped(star, ["revenue_segment", "contract_risk"]).select("revenue_segment", "contract_risk", at_risk(), rate())


def payment_revenue_at_risk_of(star: Star) -> DataFrame:
    """Monthly revenue at risk per payment method."""
    return _grouped(star, ["payment_method"]).select("payment_method", at_risk())


def arpu_comparison_of(star: Star, filters: Filters = None) -> DataFrame:
    """Average monthly charge of churned and of retained customers, as two rows."""
    m = evaluate_measures(star, ["avg_arpu_churned", "avg_arpu_retained"], (), filters)
    return m.select(
        F.inline(
            F.array(
                F.struct(F.lit("Churned").alias("category"), F.col("avg_arpu_churned").alias("arpu")),
                F.struct(F.lit("Retained").alias("category"), F.col("avg_arpu_retained").alias("arpu")),
            )
        )
    )


def clv_histogram_of(star: Star, width: int = 500) -> DataFrame:
    """Customers per fixed-width lifetime-value bin; bins start at floor(value / width) × width."""
    w = F.lit(width).cast("decimal(12,2)")
    start = (F.floor(F.col("clv_score") / w) * w).cast("decimal(12,2)")
    return (
        star.fact.where(F.col("clv_score").isNotNull())
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("bin_start")
    )


def churn_heatmap_of(star: Star) -> DataFrame:
    """Churn rate per internet service and contract type cell."""
    return _grouped(star, ["internet_service", "contract_type"]).select("internet_service", "contract_type", rate())


def addon_impact_of(star: Star, addon: str = "online_security") -> DataFrame:
    """Churn rate of internet customers per online security value."""
    g = _grouped(star, [addon, "internet_service"])
    g = g.where(F.col("internet_service") != "No").groupBy(addon).agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    return g.select(addon, F.col("_n").cast("long").alias("customers"), rate())


def senior_comparison_of(star: Star) -> DataFrame:
    """Churn rate and monthly revenue at risk for senior and non-senior customers."""
    return _grouped(star, ["senior_citizen"]).select("senior_citizen", rate(), at_risk())


def paperless_impact_of(star: Star) -> DataFrame:
    """Customers, churn rate and revenue at risk by paperless billing."""
    return _grouped(star, ["paperless_billing"]).select(
        "paperless_billing", F.col("_n").cast("long").alias("total_customers"), rate(), at_risk()
    )


ALL_ATTRIBUTES = [
    "gender", "senior_citizen", "has_partner", "has_dependents", "contract_type", "paperless_billing",
    "payment_method", "internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies", "phone_service", "multiple_lines", "tenure_months",
]


def risk_score_matrix_of(star: Star, by: list[str] | None = None, filters: Filters = None) -> DataFrame:
    """Risk label and share of all revenue at risk for every combination of all dimension attributes."""
    by = by or ALL_ATTRIBUTES
    m = evaluate_measures(star, ["total_customers", "churn_rate", "churn_risk_score", "revenue_at_risk_share"], by, filters)
    return m.withColumnRenamed("total_customers", "customers")


def contract_payment_profile_of(star: Star) -> DataFrame:
    """Average tenure, churn rate and revenue at risk per contract type and payment method."""
    g = _grouped(star, ["contract_type", "payment_method"])
    return g.select("contract_type", "payment_method", ratio("_ts", "_tn").alias("avg_tenure_months"), rate(), at_risk())


def tenure_funnel_of(star: Star) -> DataFrame:
    """Churned customers per tenure band (not cumulative)."""
    return _grouped(star, ["tenure_band"]).select("tenure_band", F.col("_k").cast("long").alias("total_churned"))


def autopay_comparison_of(star: Star, filters: Filters = None) -> DataFrame:
    """Auto-pay and manual-pay churn rates side by side; an auto-pay slicer is replaced by each measure's own."""
    return evaluate_measures(star, ["auto_pay_churn_rate", "manual_pay_churn_rate"], (), filters)


# Published churn drivers: (driver, cohort, comparison cohort); None compares with all customers.
def drivers() -> tuple:
    return (
        ("Month-to-Month Contract", F.col("contract_type") == "Month-to-month", F.col("contract_type") == "Two year"),
        ("Electronic Check Payment", F.col("payment_method") == "Electronic check", None),
        ("Fiber Optic Internet", F.col("internet_service") == "Fiber optic", F.col("internet_service") == "DSL"),
        ("No Online Security", F.col("online_security") == "No", F.col("online_security") == "Yes"),
        ("Senior Citizens", F.col("senior_citizen") == 1, None),
        ("Tenure < 12 months", F.col("tenure_months") < 12, None),
        ("Two-Year Contract", F.col("contract_type") == "Two year", None),
    )


def driver_comparison_of(star: Star) -> DataFrame:
    """Each driver cohort's churn rate against its comparison cohort, from one pass over the star."""
    attributes = "contract_type", "payment_method", "internet_service", "online_security", "senior_citizen"
    view = star.summed(*attributes, "tenure_months", "churn_flag")

    def customers(where: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(where, _rows(view))), F.lit(0)).alias(name)

    aggs = [customers(F.lit(True), "all_n"), customers(churned(), "all_k")]
    for i, (_, cohort, comparison) in enumerate(drivers()):
        aggs += [customers(cohort, f"n{i}"), customers(cohort & churned(), f"k{i}")]
        if comparison is not None:
            aggs += [customers(comparison, f"cn{i}"), customers(comparison & churned(), f"ck{i}")]
    agg = view.agg(*aggs)
    rows = []
    for i, (driver, _, comparison) in enumerate(drivers()):
        cn, ck = (f"cn{i}", f"ck{i}") if comparison is not None else ("all_n", "all_k")
        rows.append(
            F.struct(
                F.lit(driver).alias("driver"),
                F.col(f"n{i}").cast("long").alias("customers"),
                ratio(f"k{i}", f"n{i}").alias("churn_rate"),
                ratio(ck, cn).alias("comparison_rate"),
            )
        )
    out = agg.select(F.inline(F.array(*rows)))
    return out.withColumn("ratio", F.try_divide(F.col("churn_rate"), F.col("comparison_rate")))


def top_churners_report_of(star: Star, k: int = 20, internet_service: tuple = ("Fiber optic",)) -> DataFrame:
    """The 20 fibre-optic churners with the highest monthly charges, five report columns."""
    sliced = slice_star(star, {"internet_service": list(internet_service)})
    churners = sliced.restrict(sliced.fact.where(churned()))
    return (
        churners.view("contract_type", "internet_service")
        .select("customer_id", "monthly_charges", "tenure_months", "contract_type", "internet_service")
        .orderBy(F.desc_nulls_last("monthly_charges"), "customer_id")
        .limit(k)
    )


def priority_segments_of(
    star: Star, by: tuple = ("contract_type", "internet_service", "payment_method"), filters: Filters = None
) -> DataFrame:
    """Segments ranked by their share of all monthly revenue at risk; ties share a rank.

    The rank window sees one row per segment, so it runs on the small aggregate.
    """
    m = evaluate_measures(star, ["revenue_at_risk_share"], list(by), filters)
    return m.withColumn("priority_rank", F.rank().over(Window.orderBy(F.desc("revenue_at_risk_share"))).cast("int"))


def star_slice_of(
    star: Star,
    contract_type: tuple = ("Month-to-month", "One year"),
    gender: tuple = ("Female",),
    internet_service: tuple = ("Fiber optic", "DSL"),
) -> DataFrame:
    """Fact rows under report slicers on contract type, gender and internet service."""
    sliced = slice_star(
        star, {"contract_type": list(contract_type), "gender": list(gender), "internet_service": list(internet_service)}
    )
    return sliced.fact.select(
        "customer_id", "tenure_months", "monthly_charges", "total_charges", "churn_flag", "annual_revenue",
        "revenue_segment", "clv_score",
    )


def role_view_kpis_of(star: Star, grants: DataFrame) -> DataFrame:
    """Churn KPIs per reporting role under its row-level grants on gender and contract type.

    The fact is first aggregated to one row per (gender, contract type), so the
    per-role matching runs on that small table and on the grants, never on
    customer rows.  A role sees a pair when, for every attribute it holds
    grants on, the pair's value is one of its non-null allowed values; grants
    on an attribute the star lacks, or with only null values, hide everything.
    """
    pairs = (
        star.view("gender", "contract_type")
        .groupBy("gender", "contract_type")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(churned()).alias("_k"), F.sum(F.when(churned(), F.col("monthly_charges"))).alias("_r"))
    )
    roles = grants.select("role").distinct()
    needs = grants.groupBy("role").agg(F.count_distinct("attribute").alias("_needed"))
    long_pairs = pairs.select(
        "gender", "contract_type", "_n", "_k", "_r",
        F.inline(
            F.array(
                F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("value")),
                F.struct(F.lit("contract_type").alias("attribute"), F.col("contract_type").alias("value")),
            )
        ),
    )
    allowed = grants.where(F.col("allowed_value").isNotNull()).select("role", "attribute", F.col("allowed_value").alias("value"))
    matched = long_pairs.join(allowed, ["attribute", "value"])
    per_role_pair = matched.groupBy("role", "gender", "contract_type").agg(
        F.count_distinct("attribute").alias("_met"), F.first("_n").alias("_n"), F.first("_k").alias("_k"), F.first("_r").alias("_r")
    )
    visible = per_role_pair.join(needs, "role").where(F.col("_met") == F.col("_needed"))
    kpis = visible.groupBy("role").agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"), F.sum("_r").alias("_r"))
    out = roles.join(kpis, "role", "left")
    return out.select(
        "role",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("churned"),
        F.coalesce(ratio("_k", "_n"), F.lit(0.0)).alias("churn_rate"),
        F.col("_r").cast("decimal(18,2)").alias("monthly_revenue_at_risk"),
    )


# ---------------------------------------------------------------- registered queries


def _query(fn):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(star_of(spark, data_dir))

    query.__name__ = fn.__name__[: -len("_of")]
    query.__doc__ = fn.__doc__
    return query


overview_cards = _query(overview_cards_of)
contract_risk_share = _query(contract_risk_share_of)
retained_vs_churned = _query(retained_vs_churned_of)
payment_retained_vs_churned = _query(payment_retained_vs_churned_of)
tenure_rate_curve = _query(tenure_rate_curve_of)
revenue_segment_pivot = _query(revenue_segment_pivot_of)
payment_revenue_at_risk = _query(payment_revenue_at_risk_of)
arpu_comparison = _query(arpu_comparison_of)
clv_histogram = _query(clv_histogram_of)
churn_heatmap = _query(churn_heatmap_of)
addon_impact = _query(addon_impact_of)
senior_comparison = _query(senior_comparison_of)
paperless_impact = _query(paperless_impact_of)
risk_score_matrix = _query(risk_score_matrix_of)
contract_payment_profile = _query(contract_payment_profile_of)
tenure_funnel = _query(tenure_funnel_of)
autopay_comparison = _query(autopay_comparison_of)
driver_comparison = _query(driver_comparison_of)
top_churners_report = _query(top_churners_report_of)
priority_segments = _query(priority_segments_of)
star_slice = _query(star_slice_of)


def role_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn KPIs per reporting role under its row grants on gender and contract type."""
    from churnlens.sources.extracts import read_access_grants

    grants = read_access_grants(spark, f"{data_dir.rstrip('/')}/access_grants.parquet")
    return role_view_kpis_of(star_of(spark, data_dir), grants)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_S = "WITH " + STAR_CTE_SQL
_RATE = "count_if(churn_flag = 1) / count(*)"
_AT_RISK = "sum(monthly_charges) FILTER (churn_flag = 1)"

OVERVIEW_CARDS_SQL = _S + """
SELECT count(*) AS total_customers,
  printf('%.2f%%', coalesce(((20000 * count_if(churn_flag = 1) + count(*)) // nullif(2 * count(*), 0)) / 100.0, 0)) AS churn_rate_fmt,
  sum(monthly_charges) FILTER (churn_flag = 1) AS monthly_revenue_at_risk,
  12 * sum(monthly_charges) FILTER (churn_flag = 1) AS annual_revenue_at_risk
FROM star WHERE gender IN ('Female')"""

CONTRACT_RISK_SHARE_SQL = _S + f""",
g AS (SELECT contract_type, {_RATE} AS churn_rate, {_AT_RISK} AS monthly_revenue_at_risk FROM star GROUP BY 1)
SELECT *, monthly_revenue_at_risk / sum(monthly_revenue_at_risk) OVER () AS share FROM g"""

RETAINED_VS_CHURNED_SQL = _S + """
SELECT tenure_band, count_if(churn_flag = 0) AS total_retained, count_if(churn_flag = 1) AS total_churned FROM star GROUP BY 1"""

PAYMENT_RETAINED_VS_CHURNED_SQL = _S + """
SELECT payment_method, count_if(churn_flag = 0) AS total_retained, count_if(churn_flag = 1) AS total_churned FROM star GROUP BY 1"""

TENURE_RATE_CURVE_SQL = _S + f"SELECT tenure_months, {_RATE} AS churn_rate FROM star GROUP BY 1"

REVENUE_SEGMENT_PIVOT_SQL = _S + f"""
SELECT revenue_segment, contract_risk, {_AT_RISK} AS monthly_revenue_at_risk, {_RATE} AS churn_rate FROM star GROUP BY ALL"""

PAYMENT_REVENUE_AT_RISK_SQL = _S + f"SELECT payment_method, {_AT_RISK} AS monthly_revenue_at_risk FROM star GROUP BY 1"

ARPU_COMPARISON_SQL = _S + """
SELECT 'Churned' AS category, avg(monthly_charges) FILTER (churn_flag = 1) AS arpu FROM star
UNION ALL SELECT 'Retained', avg(monthly_charges) FILTER (churn_flag = 0) FROM star"""

CLV_HISTOGRAM_SQL = _S + """
SELECT CAST(floor(clv_score / 500) * 500 AS DECIMAL(12,2)) AS bin_start, count(*) AS customers
FROM star WHERE clv_score IS NOT NULL GROUP BY 1"""

CHURN_HEATMAP_SQL = _S + f"SELECT internet_service, contract_type, {_RATE} AS churn_rate FROM star GROUP BY ALL"

ADDON_IMPACT_SQL = _S + f"""
SELECT online_security, count(*) AS customers, {_RATE} AS churn_rate FROM star WHERE internet_service <> 'No' GROUP BY 1"""

SENIOR_COMPARISON_SQL = _S + f"SELECT senior_citizen, {_RATE} AS churn_rate, {_AT_RISK} AS monthly_revenue_at_risk FROM star GROUP BY 1"

PAPERLESS_IMPACT_SQL = _S + f"""
SELECT paperless_billing, count(*) AS total_customers, {_RATE} AS churn_rate, {_AT_RISK} AS monthly_revenue_at_risk
FROM star GROUP BY 1"""

RISK_SCORE_MATRIX_SQL = _S + f""",
g AS (SELECT gender, senior_citizen, has_partner, has_dependents, contract_type, paperless_billing, payment_method,
        internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv,
        streaming_movies, phone_service, multiple_lines, tenure_months,
        count(*) AS customers, {_RATE} AS churn_rate, coalesce({_AT_RISK}, 0) AS r
      FROM star GROUP BY ALL)
SELECT * EXCLUDE (r), CASE WHEN churn_rate >= 0.40 THEN '🔴 Critical' WHEN churn_rate >= 0.25 THEN '🟠 High'
    WHEN churn_rate >= 0.15 THEN '🟡 Medium' ELSE '🟢 Low' END AS churn_risk_score,
  coalesce(r / nullif((SELECT sum(monthly_charges) FROM star), 0), 0) AS revenue_at_risk_share
FROM g"""

CONTRACT_PAYMENT_PROFILE_SQL = _S + f"""
SELECT contract_type, payment_method, avg(tenure_months) AS avg_tenure_months, {_RATE} AS churn_rate,
  {_AT_RISK} AS monthly_revenue_at_risk FROM star GROUP BY ALL"""

TENURE_FUNNEL_SQL = _S + "SELECT tenure_band, count_if(churn_flag = 1) AS total_churned FROM star GROUP BY 1"

AUTOPAY_COMPARISON_SQL = _S + """
SELECT coalesce(count_if(churn_flag = 1 AND is_auto_pay) / nullif(count_if(is_auto_pay), 0), 0) AS auto_pay_churn_rate,
  coalesce(count_if(churn_flag = 1 AND NOT is_auto_pay) / nullif(count_if(NOT is_auto_pay), 0), 0) AS manual_pay_churn_rate
FROM star"""


def _cohort_sql(driver: str, cohort: str, comparison: str) -> str:
    return f"""SELECT '{driver}' AS driver, count_if({cohort}) AS customers,
  count_if({cohort} AND churn_flag = 1) / nullif(count_if({cohort}), 0) AS churn_rate,
  count_if({comparison} AND churn_flag = 1) / nullif(count_if({comparison}), 0) AS comparison_rate FROM star"""


DRIVER_COMPARISON_SQL = _S + ", d AS (" + "\nUNION ALL ".join(
    [
        _cohort_sql("Month-to-Month Contract", "contract_type = 'Month-to-month'", "contract_type = 'Two year'"),
        _cohort_sql("Electronic Check Payment", "payment_method = 'Electronic check'", "TRUE"),
        _cohort_sql("Fiber Optic Internet", "internet_service = 'Fiber optic'", "internet_service = 'DSL'"),
        _cohort_sql("No Online Security", "online_security = 'No'", "online_security = 'Yes'"),
        _cohort_sql("Senior Citizens", "senior_citizen = 1", "TRUE"),
        _cohort_sql("Tenure < 12 months", "tenure_months < 12", "TRUE"),
        _cohort_sql("Two-Year Contract", "contract_type = 'Two year'", "TRUE"),
    ]
) + ")\nSELECT *, churn_rate / nullif(comparison_rate, 0) AS ratio FROM d"

TOP_CHURNERS_REPORT_SQL = _S + """
SELECT customer_id, monthly_charges, tenure_months, contract_type, internet_service FROM star
WHERE churn_flag = 1 AND internet_service IN ('Fiber optic') ORDER BY monthly_charges DESC, customer_id LIMIT 20"""

PRIORITY_SEGMENTS_SQL = _S + f""",
g AS (SELECT contract_type, internet_service, payment_method,
        coalesce(coalesce({_AT_RISK}, 0) / nullif((SELECT sum(monthly_charges) FROM star), 0), 0) AS revenue_at_risk_share
      FROM star GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY revenue_at_risk_share DESC) AS INTEGER) AS priority_rank FROM g"""

STAR_SLICE_SQL = _S + """
SELECT customer_id, tenure_months, monthly_charges, total_charges, churn_flag, annual_revenue, revenue_segment, clv_score
FROM star WHERE contract_type IN ('Month-to-month', 'One year') AND gender IN ('Female')
  AND internet_service IN ('Fiber optic', 'DSL')"""

ROLE_VIEW_KPIS_SQL = _S + """,
roles AS (SELECT DISTINCT role FROM access_grants),
needs AS (SELECT role, count(DISTINCT attribute) AS needed FROM access_grants GROUP BY role),
long AS (SELECT customer_id, churn_flag, monthly_charges, 'gender' AS attribute, gender AS value FROM star
         UNION ALL SELECT customer_id, churn_flag, monthly_charges, 'contract_type', contract_type FROM star),
met AS (SELECT g.role, l.customer_id, any_value(l.churn_flag) AS churn_flag, any_value(l.monthly_charges) AS monthly_charges,
          count(DISTINCT g.attribute) AS met
        FROM long l JOIN access_grants g ON g.attribute = l.attribute AND g.allowed_value = l.value GROUP BY 1, 2),
vis AS (SELECT met.* FROM met JOIN needs USING (role) WHERE met = needed)
SELECT r.role, count(v.customer_id) AS customers, coalesce(count_if(v.churn_flag = 1), 0) AS churned,
  coalesce(count_if(v.churn_flag = 1) / nullif(count(v.customer_id), 0), 0) AS churn_rate,
  sum(v.monthly_charges) FILTER (v.churn_flag = 1) AS monthly_revenue_at_risk
FROM roles r LEFT JOIN vis v USING (role) GROUP BY r.role"""


# ---------------------------------------------------------------- the full report refresh


# What most visuals group or slice by.  The number of their combinations doesn't grow with the customers.
CHARTED = [
    "contract_type", "contract_risk", "paperless_billing", "payment_method", "is_auto_pay", "internet_service", "online_security",
    "gender", "senior_citizen", "tenure_months", "tenure_band", "revenue_segment", "churn_flag",
]
# The reader's selection that the report is refreshed for.
PAGE_SLICERS = {"gender": ("Female",)}


def with_cube(star: Star, path: str) -> Star:
    """The star with its fact summed up by the charted attributes, written once to ``path``."""
    cube_of(star.view(*CHARTED), CHARTED, MEASURE_VALUES).write.mode("overwrite").parquet(path)
    return Star(star.tables, star.root, star.fact.sparkSession.read.parquet(path))


def report_datasets(star: Star, slicers: Mapping[str, Sequence] | None = None) -> dict:
    """Builders of every visual's dataset and of the measure catalogue, by report page, all under ``slicers``.

    Measures take the slicers as filters, so those that compare with all
    customers, or that replace a slicer with their own, still do.
    """
    from churnlens.plans import measures as M
    from churnlens.plans.scenarios import churn_reduction_savings_of, conversion_revenue_saved_of

    slicers = dict(slicers or {})
    filters = {column: _in(*values) for column, values in slicers.items()}
    sliced = slice_star(star, slicers)
    return {
        "overview/captions": lambda: M.captions_of(star, slicers),
        "overview/overview_cards": lambda: overview_cards_of(sliced, gender=None),
        "overview/contract_risk_share": lambda: contract_risk_share_of(sliced),
        "overview/retained_vs_churned": lambda: retained_vs_churned_of(sliced),
        "overview/tenure_rate_curve": lambda: tenure_rate_curve_of(sliced),
        "revenue/revenue_segment_pivot": lambda: revenue_segment_pivot_of(sliced),
        "revenue/top_churners_report": lambda: top_churners_report_of(sliced),
        "revenue/payment_revenue_at_risk": lambda: payment_revenue_at_risk_of(sliced),
        "revenue/arpu_comparison": lambda: arpu_comparison_of(star, filters),
        "revenue/clv_histogram": lambda: clv_histogram_of(sliced),
        "drivers/churn_heatmap": lambda: churn_heatmap_of(sliced),
        "drivers/payment_retained_vs_churned": lambda: payment_retained_vs_churned_of(sliced),
        "drivers/addon_impact": lambda: addon_impact_of(sliced),
        "drivers/senior_comparison": lambda: senior_comparison_of(sliced),
        "drivers/paperless_impact": lambda: paperless_impact_of(sliced),
        "drivers/driver_comparison": lambda: driver_comparison_of(sliced),
        "segments/risk_score_matrix": lambda: risk_score_matrix_of(star, filters=filters),
        "segments/contract_payment_profile": lambda: contract_payment_profile_of(sliced),
        "segments/tenure_funnel": lambda: tenure_funnel_of(sliced),
        "segments/autopay_comparison": lambda: autopay_comparison_of(star, filters),
        "actions/churn_reduction_savings": lambda: churn_reduction_savings_of(sliced),
        "actions/conversion_revenue_saved": lambda: conversion_revenue_saved_of(star, filters=filters),
        "actions/priority_segments": lambda: priority_segments_of(star, filters=filters),
        "measures/core": lambda: M.measures_core_of(star, filters),
        "measures/revenue": lambda: M.measures_revenue_of(star, filters),
        "measures/tenure": lambda: M.measures_tenure_of(star, filters),
        "measures/contract": lambda: M.measures_contract_of(star, filters),
        "measures/payment": lambda: M.measures_payment_of(star, filters),
        "measures/internet": lambda: M.measures_internet_of(star, filters),
        "measures/senior": lambda: M.measures_senior_of(star, filters),
        "measures/vs_overall": lambda: M.measures_vs_overall_of(star, filters),
        "measures/risk": lambda: M.measures_risk_of(star, filters),
    }


def refresh_report(star: Star, target: str, slicers: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Write every dataset under ``target`` and return ``(dataset, rows)`` read back from the written
    files.

    The fact is summed up once; only the visuals that show single customers,
    their lifetime values or all attributes read it again.
    """
    from churnlens.sources.publish import write_parquet_tables

    spark = star.fact.sparkSession
    datasets = report_datasets(with_cube(star, f"{target.rstrip('/')}/_cube"), slicers)
    write_parquet_tables(datasets, target)
    parts = [
        spark.read.parquet(f"{target.rstrip('/')}/{name}").select(F.lit(name).alias("dataset"), F.count(F.lit(1)).cast("long").alias("rows"))
        for name in datasets
    ]
    return reduce(DataFrame.unionByName, parts)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the loaded star from its files, evaluate the catalogue and write every visual's dataset for female customers."""
    from churnlens.plans.warehouse import read_star
    from churnlens.session import run_dir

    star = read_star(spark, star_of(spark, data_dir).root)
    return refresh_report(star, run_dir(spark, "report"), PAGE_SLICERS)
