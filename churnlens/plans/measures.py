"""The report's measure catalogue and the queries that evaluate it.

Measures are built from additive parts (see :mod:`churnlens.operators.measures`).
Rates are unrounded fractions and are 0 when there are no customers; sums and
means over no rows are null.  Text comparisons are exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.formatting import pct_half_up, percent_text, ratio, ratio_or_zero, thousands
from churnlens.operators.measures import Measure, Predicate, evaluate, part
from churnlens.plans.warehouse import STAR_CTE_SQL, Star, star_of


def _eq(value) -> Predicate:
    return lambda c: c == F.lit(value)


CHURN = {"churn_flag": _eq(1)}
RETAIN = {"churn_flag": _eq(0)}

# Additive parts, by name.
PARTS = {
    "customers": part("count"),
    "churned": part("count", **CHURN),
    "revenue": part("sum", "monthly_charges"),
    "at_risk": part("sum", "monthly_charges", **CHURN),
    "retained_revenue": part("sum", "monthly_charges", **RETAIN),
    "churned_charges_n": part("count_value", "monthly_charges", **CHURN),
    "retained_charges_n": part("count_value", "monthly_charges", **RETAIN),
    "lifetime_revenue": part("sum", "total_charges"),
    "clv_sum": part("sum", "clv_score"),
    "clv_n": part("count_value", "clv_score"),
    "churned_clv_sum": part("sum", "clv_score", **CHURN),
    "churned_clv_n": part("count_value", "clv_score", **CHURN),
    "tenure_sum": part("sum", "tenure_months"),
    "tenure_n": part("count_value", "tenure_months"),
    "churned_tenure_sum": part("sum", "tenure_months", **CHURN),
    "churned_tenure_n": part("count_value", "tenure_months", **CHURN),
    "retained_tenure_sum": part("sum", "tenure_months", **RETAIN),
    "retained_tenure_n": part("count_value", "tenure_months", **RETAIN),
    "all_customers": part("count", clear_all=True),
    "all_churned": part("count", clear_all=True, **CHURN),
    "all_revenue": part("sum", "monthly_charges", clear_all=True),
}


def _cohort_parts(prefix: str, **where: Predicate) -> None:
    PARTS[f"{prefix}_customers"] = part("count", **where)
    PARTS[f"{prefix}_churned"] = part("count", **where, **CHURN)


# Cohorts that replace the filter on their own columns.
_cohort_parts("month_to_month", contract_type=_eq("Month-to-month"))
_cohort_parts("one_year", contract_type=_eq("One year"))
_cohort_parts("two_year", contract_type=_eq("Two year"))
_cohort_parts("electronic_check", payment_method=_eq("Electronic check"))
_cohort_parts("auto_pay", is_auto_pay=_eq(True))
_cohort_parts("manual_pay", is_auto_pay=_eq(False))
_cohort_parts("fiber_optic", internet_service=_eq("Fiber optic"))
_cohort_parts("dsl", internet_service=_eq("DSL"))
_cohort_parts("no_security", online_security=_eq("No"), internet_service=lambda c: c != F.lit("No"))
_cohort_parts("with_security", online_security=_eq("Yes"))
_cohort_parts("senior", senior_citizen=_eq(1))
_cohort_parts("non_senior", senior_citizen=_eq(0))
PARTS["month_to_month_at_risk"] = part("sum", "monthly_charges", contract_type=_eq("Month-to-month"), **CHURN)


def _m(name: str, formula, *parts: str) -> Measure:
    return Measure(name, {p: PARTS[p] for p in parts}, formula)


def _rate(prefix: str = "") -> tuple:
    k, n = (f"{prefix}_churned", f"{prefix}_customers") if prefix else ("churned", "customers")
    return (lambda p: ratio_or_zero(p[k], p[n])), k, n


def _money(c: Column, scale: str = "decimal(18,2)") -> Column:
    return c.cast(scale)


def _mean(s: str, n: str):
    return (lambda p: ratio(p[s], p[n])), s, n


CHURN_RATE = _m("churn_rate", *_rate())

MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        _m("total_customers", lambda p: p["customers"], "customers"),
        _m("total_churned", lambda p: p["churned"], "churned"),
        CHURN_RATE,
        _m(
            "churn_rate_fmt",
            lambda p: percent_text(F.coalesce(pct_half_up(p["churned"], p["customers"]), F.lit(0.0))),
            "churned",
            "customers",
        ),
        _m("total_retained", lambda p: p["customers"] - p["churned"], "customers", "churned"),
        _m("retention_rate", lambda p: 1 - ratio_or_zero(p["churned"], p["customers"]), "churned", "customers"),
        _m("monthly_revenue_total", lambda p: _money(p["revenue"]), "revenue"),
        _m("monthly_revenue_at_risk", lambda p: _money(p["at_risk"]), "at_risk"),
        _m("annual_revenue_at_risk", lambda p: _money(p["at_risk"] * 12), "at_risk"),
        _m("monthly_revenue_retained", lambda p: _money(p["retained_revenue"]), "retained_revenue"),
        _m("avg_arpu_churned", *_mean("at_risk", "churned_charges_n")),
        _m("avg_arpu_retained", *_mean("retained_revenue", "retained_charges_n")),
        _m(
            "arpu_lift",
            lambda p: ratio(p["at_risk"], p["churned_charges_n"]) - ratio(p["retained_revenue"], p["retained_charges_n"]),
            "at_risk", "churned_charges_n", "retained_revenue", "retained_charges_n",
        ),
        _m("total_revenue_lifetime", lambda p: _money(p["lifetime_revenue"], "decimal(20,2)"), "lifetime_revenue"),
        _m("avg_clv", *_mean("clv_sum", "clv_n")),
        _m("avg_clv_churned", *_mean("churned_clv_sum", "churned_clv_n")),
        _m("avg_tenure_months", *_mean("tenure_sum", "tenure_n")),
        _m("avg_tenure_churned", *_mean("churned_tenure_sum", "churned_tenure_n")),
        _m("avg_tenure_retained", *_mean("retained_tenure_sum", "retained_tenure_n")),
        _m("churn_rate_month_to_month", *_rate("month_to_month")),
        _m("churn_rate_one_year", *_rate("one_year")),
        _m("churn_rate_two_year", *_rate("two_year")),
        _m("month_to_month_revenue_at_risk", lambda p: _money(p["month_to_month_at_risk"]), "month_to_month_at_risk"),
        _m("churn_rate_electronic_check", *_rate("electronic_check")),
        _m("auto_pay_churn_rate", *_rate("auto_pay")),
        _m("manual_pay_churn_rate", *_rate("manual_pay")),
        _m(
            "auto_vs_manual_gap",
            lambda p: ratio_or_zero(p["manual_pay_churned"], p["manual_pay_customers"])
            - ratio_or_zero(p["auto_pay_churned"], p["auto_pay_customers"]),
            "manual_pay_churned", "manual_pay_customers", "auto_pay_churned", "auto_pay_customers",
        ),
        _m("churn_rate_fiber_optic", *_rate("fiber_optic")),
        _m("churn_rate_dsl", *_rate("dsl")),
        _m(
            "fiber_vs_dsl_gap",
            lambda p: ratio_or_zero(p["fiber_optic_churned"], p["fiber_optic_customers"])
            - ratio_or_zero(p["dsl_churned"], p["dsl_customers"]),
            "fiber_optic_churned", "fiber_optic_customers", "dsl_churned", "dsl_customers",
        ),
        _m("no_security_churn_rate", *_rate("no_security")),
        _m("with_security_churn_rate", *_rate("with_security")),
        _m("senior_churn_rate", *_rate("senior")),
        _m("non_senior_churn_rate", *_rate("non_senior")),
        _m(
            "senior_vs_nonsenior_gap",
            lambda p: ratio_or_zero(p["senior_churned"], p["senior_customers"])
            - ratio_or_zero(p["non_senior_churned"], p["non_senior_customers"]),
            "senior_churned", "senior_customers", "non_senior_churned", "non_senior_customers",
        ),
        _m(
            "churn_rate_vs_overall",
            lambda p: ratio_or_zero(p["churned"], p["customers"]) - ratio_or_zero(p["all_churned"], p["all_customers"]),
            "churned", "customers", "all_churned", "all_customers",
        ),
        _m(
            "is_above_avg",
            lambda p: F.when(
                ratio_or_zero(p["churned"], p["customers"]) - ratio_or_zero(p["all_churned"], p["all_customers"]) > 0,
                "⚠ Above Avg",
            ).otherwise("✓ Below Avg"),
            "churned", "customers", "all_churned", "all_customers",
        ),
        _m("churn_risk_score", lambda p: risk_label(ratio_or_zero(p["churned"], p["customers"])), "churned", "customers"),
        _m("revenue_at_risk_share", lambda p: ratio_or_zero(p["at_risk"], p["all_revenue"]), "at_risk", "all_revenue"),
    ]
}

# Risk labels by churn rate: at least 0.40 Critical, 0.25 High, 0.15 Medium, else Low.
RISK_LABELS = ((0.40, "🔴 Critical"), (0.25, "🟠 High"), (0.15, "🟡 Medium"))
RISK_LABEL_LOW = "🟢 Low"


def risk_label(rate: Column) -> Column:
    expr = None
    for cut, label in RISK_LABELS:
        expr = (F.when if expr is None else expr.when)(rate >= cut, label)
    return expr.otherwise(RISK_LABEL_LOW)


# Attributes any measure may group or slice by, and the fact columns measures aggregate.
MEASURE_VALUES = ("monthly_charges", "total_charges", "clv_score", "tenure_months", "churn_flag")


def evaluate_measures(
    star: Star, names: list[str], by: list[str] | tuple = (), filters: dict[str, Predicate] | None = None
) -> DataFrame:
    """Evaluate catalogue measures at the ``by`` grain under ``filters`` (column → predicate)."""
    measures = [MEASURES[n] for n in names]
    needed = set(by) | set(filters or {}) | {c for m in measures for p in m.parts.values() for c in p.overrides}
    return evaluate(star.summed(*needed), measures, by, filters)


CORE = ["total_customers", "total_churned", "churn_rate", "churn_rate_fmt", "total_retained", "retention_rate"]
REVENUE = [
    "monthly_revenue_total", "monthly_revenue_at_risk", "annual_revenue_at_risk", "monthly_revenue_retained",
    "avg_arpu_churned", "avg_arpu_retained", "arpu_lift", "total_revenue_lifetime", "avg_clv", "avg_clv_churned",
]
TENURE = ["avg_tenure_months", "avg_tenure_churned", "avg_tenure_retained"]
CONTRACT = ["churn_rate_month_to_month", "churn_rate_one_year", "churn_rate_two_year", "month_to_month_revenue_at_risk"]
PAYMENT = ["churn_rate_electronic_check", "auto_pay_churn_rate", "manual_pay_churn_rate", "auto_vs_manual_gap"]
INTERNET = [
    "churn_rate_fiber_optic", "churn_rate_dsl", "fiber_vs_dsl_gap", "no_security_churn_rate", "with_security_churn_rate",
]
SENIOR = ["senior_churn_rate", "non_senior_churn_rate", "senior_vs_nonsenior_gap"]


def measures_core_of(star: Star, filters=None) -> DataFrame:
    """Core report measures over the whole star: customers, churned, churn rate and its text, retained,
    retention rate.
    """
    return evaluate_measures(star, CORE, (), filters)


def measures_revenue_of(star: Star, filters=None) -> DataFrame:
    """Revenue measures over the whole star: totals, at risk, retained, ARPU by outcome and their gap,
    lifetime revenue and value.
    """
    return evaluate_measures(star, REVENUE, (), filters)


def measures_tenure_of(star: Star, filters=None) -> DataFrame:
    """Average tenure overall, of churners and of retained customers."""
    return evaluate_measures(star, TENURE, (), filters)


def measures_contract_of(star: Star, filters=None) -> DataFrame:
    """Contract-specific churn rates and month-to-month revenue at risk on each contract-type row; each
    measure replaces the row's contract type with its own.
    """
    return evaluate_measures(star, CONTRACT, ["contract_type"], filters)


def measures_payment_of(star: Star, filters=None) -> DataFrame:
    """Electronic-check, auto-pay and manual-pay churn rates and their gap on each payment-method row."""
    return evaluate_measures(star, PAYMENT, ["payment_method"], filters)


def measures_internet_of(star: Star, filters=None) -> DataFrame:
    """Fibre and DSL churn rates and gap, and churn without and with online security, on each internet-
    service row.
    """
    return evaluate_measures(star, INTERNET, ["internet_service"], filters)


def measures_senior_of(star: Star, filters=None) -> DataFrame:
    """Senior and non-senior churn rates and their gap on each gender row."""
    return evaluate_measures(star, SENIOR, ["gender"], filters)


def measures_vs_overall_of(star: Star, filters=None) -> DataFrame:
    """Each contract type's churn rate against the unfiltered overall rate, labelled above or below
    average.
    """
    return evaluate_measures(star, ["churn_rate", "churn_rate_vs_overall", "is_above_avg"], ["contract_type"], filters)


def measures_risk_of(star: Star, filters=None) -> DataFrame:
    """Risk label and share of all monthly revenue at risk per contract type and internet service."""
    return evaluate_measures(
        star, ["churn_rate", "churn_risk_score", "revenue_at_risk_share"], ["contract_type", "internet_service"], filters
    )


# Report header captions by case id: the selected values of each slicer.
CAPTION_CASES: dict[int, dict[str, tuple]] = {
    1: {},
    2: {"contract_type": ("Two year",)},
    3: {"contract_type": ("One year", "Two year")},
    4: {"internet_service": ("DSL",)},
}


def captions_of(star: Star, selections: Mapping[str, Sequence], as_of: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """``selected_segment_title`` and ``kpi_subtitle`` under the slicers in ``selections``.

    The title names the contract type if that is sliced, else the internet
    service; several visible values read "Multiple".
    """
    view = star.summed("contract_type", "internet_service", *selections)
    for column, values in selections.items():
        view = view.where(F.col(column).isin(*values))
    title = F.lit("All Customers")
    for column, label in (("internet_service", "Service: "), ("contract_type", "Contract: ")):
        if column in selections:
            value = F.when(F.count_distinct(column) == 1, F.min(column)).otherwise("Multiple")
            title = F.concat(F.lit(label), value)
    customers = F.coalesce(F.sum("_n"), F.lit(0)) if "_n" in view.columns else F.count(F.lit(1))
    return view.agg(title.alias("selected_segment_title"), customers.alias("customers")).select(
        "selected_segment_title",
        F.concat(
            F.lit("As of "), F.date_format(F.lit(as_of), "MMM yyyy"), F.lit(" | "), thousands("customers"), F.lit(" customers analysed")
        ).alias("kpi_subtitle"),
    )


def measures_captions_of(star: Star, as_of: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """Report header captions (segment title and dated subtitle) under four slicer cases."""
    rows = [captions_of(star, selections, as_of).select(F.lit(case).alias("case_id"), "*") for case, selections in CAPTION_CASES.items()]
    return reduce(DataFrame.unionByName, rows)


def _query(fn):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(star_of(spark, data_dir))

    query.__name__ = fn.__name__[: -len("_of")]
    query.__doc__ = fn.__doc__
    return query


measures_core = _query(measures_core_of)
measures_revenue = _query(measures_revenue_of)
measures_tenure = _query(measures_tenure_of)
measures_contract = _query(measures_contract_of)
measures_payment = _query(measures_payment_of)
measures_internet = _query(measures_internet_of)
measures_senior = _query(measures_senior_of)
measures_vs_overall = _query(measures_vs_overall_of)
measures_risk = _query(measures_risk_of)
measures_captions = _query(measures_captions_of)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


def _rate_sql(cond: str = "TRUE", scope: str = "star") -> str:
    return (
        f"coalesce((SELECT count_if(churn_flag = 1 AND {cond}) / nullif(count_if({cond}), 0) FROM {scope}), 0)"
    )


MEASURES_CORE_SQL = "WITH " + STAR_CTE_SQL + """
SELECT count(*) AS total_customers, count_if(churn_flag = 1) AS total_churned,
  coalesce(count_if(churn_flag = 1) / nullif(count(*), 0), 0) AS churn_rate,
  printf('%.2f%%', coalesce(((20000 * count_if(churn_flag = 1) + count(*)) // nullif(2 * count(*), 0)) / 100.0, 0)) AS churn_rate_fmt,
  count(*) - count_if(churn_flag = 1) AS total_retained,
  1 - coalesce(count_if(churn_flag = 1) / nullif(count(*), 0), 0) AS retention_rate
FROM star"""

MEASURES_REVENUE_SQL = "WITH " + STAR_CTE_SQL + """
SELECT sum(monthly_charges) AS monthly_revenue_total,
  sum(monthly_charges) FILTER (churn_flag = 1) AS monthly_revenue_at_risk,
  12 * sum(monthly_charges) FILTER (churn_flag = 1) AS annual_revenue_at_risk,
  sum(monthly_charges) FILTER (churn_flag = 0) AS monthly_revenue_retained,
  avg(monthly_charges) FILTER (churn_flag = 1) AS avg_arpu_churned,
  avg(monthly_charges) FILTER (churn_flag = 0) AS avg_arpu_retained,
  avg(monthly_charges) FILTER (churn_flag = 1) - avg(monthly_charges) FILTER (churn_flag = 0) AS arpu_lift,
  sum(total_charges) AS total_revenue_lifetime, avg(clv_score) AS avg_clv,
  avg(clv_score) FILTER (churn_flag = 1) AS avg_clv_churned
FROM star"""

MEASURES_TENURE_SQL = "WITH " + STAR_CTE_SQL + """
SELECT avg(tenure_months) AS avg_tenure_months, avg(tenure_months) FILTER (churn_flag = 1) AS avg_tenure_churned,
  avg(tenure_months) FILTER (churn_flag = 0) AS avg_tenure_retained
FROM star"""

MEASURES_CONTRACT_SQL = "WITH " + STAR_CTE_SQL + f"""
SELECT DISTINCT contract_type,
  {_rate_sql("contract_type = 'Month-to-month'")} AS churn_rate_month_to_month,
  {_rate_sql("contract_type = 'One year'")} AS churn_rate_one_year,
  {_rate_sql("contract_type = 'Two year'")} AS churn_rate_two_year,
  (SELECT sum(monthly_charges) FILTER (churn_flag = 1 AND contract_type = 'Month-to-month') FROM star)
    AS month_to_month_revenue_at_risk
FROM star"""

MEASURES_PAYMENT_SQL = "WITH " + STAR_CTE_SQL + f""",
g AS (SELECT payment_method,
        coalesce(count_if(churn_flag = 1 AND is_auto_pay) / nullif(count_if(is_auto_pay), 0), 0) AS auto_pay_churn_rate,
        coalesce(count_if(churn_flag = 1 AND NOT is_auto_pay) / nullif(count_if(NOT is_auto_pay), 0), 0) AS manual_pay_churn_rate
      FROM star GROUP BY payment_method)
SELECT payment_method, {_rate_sql("payment_method = 'Electronic check'")} AS churn_rate_electronic_check,
  auto_pay_churn_rate, manual_pay_churn_rate, manual_pay_churn_rate - auto_pay_churn_rate AS auto_vs_manual_gap
FROM g"""

MEASURES_INTERNET_SQL = "WITH " + STAR_CTE_SQL + f""",
g AS (SELECT internet_service,
        coalesce(count_if(churn_flag = 1 AND online_security = 'Yes') / nullif(count_if(online_security = 'Yes'), 0), 0)
          AS with_security_churn_rate
      FROM star GROUP BY internet_service)
SELECT internet_service, {_rate_sql("internet_service = 'Fiber optic'")} AS churn_rate_fiber_optic,
  {_rate_sql("internet_service = 'DSL'")} AS churn_rate_dsl,
  {_rate_sql("internet_service = 'Fiber optic'")} - {_rate_sql("internet_service = 'DSL'")} AS fiber_vs_dsl_gap,
  {_rate_sql("online_security = 'No' AND internet_service <> 'No'")} AS no_security_churn_rate,
  with_security_churn_rate
FROM g"""

MEASURES_SENIOR_SQL = "WITH " + STAR_CTE_SQL + """,
g AS (SELECT gender,
        coalesce(count_if(churn_flag = 1 AND senior_citizen = 1) / nullif(count_if(senior_citizen = 1), 0), 0) AS s,
        coalesce(count_if(churn_flag = 1 AND senior_citizen = 0) / nullif(count_if(senior_citizen = 0), 0), 0) AS ns
      FROM star GROUP BY gender)
SELECT gender, s AS senior_churn_rate, ns AS non_senior_churn_rate, s - ns AS senior_vs_nonsenior_gap FROM g"""

MEASURES_VS_OVERALL_SQL = "WITH " + STAR_CTE_SQL + f""",
g AS (SELECT contract_type, count_if(churn_flag = 1) / count(*) AS churn_rate FROM star GROUP BY contract_type)
SELECT contract_type, churn_rate, churn_rate - {_rate_sql()} AS churn_rate_vs_overall,
  CASE WHEN churn_rate - {_rate_sql()} > 0 THEN '⚠ Above Avg' ELSE '✓ Below Avg' END AS is_above_avg
FROM g"""

RISK_LABEL_CASE_TEMPLATE = """CASE WHEN {r} >= 0.40 THEN '🔴 Critical' WHEN {r} >= 0.25 THEN '🟠 High'
    WHEN {r} >= 0.15 THEN '🟡 Medium' ELSE '🟢 Low' END"""

MEASURES_RISK_SQL = "WITH " + STAR_CTE_SQL + f""",
g AS (SELECT contract_type, internet_service, count_if(churn_flag = 1) / count(*) AS churn_rate,
        coalesce(sum(monthly_charges) FILTER (churn_flag = 1), 0) AS at_risk
      FROM star GROUP BY ALL)
SELECT contract_type, internet_service, churn_rate, {RISK_LABEL_CASE_TEMPLATE.format(r="churn_rate")} AS churn_risk_score,
  coalesce(at_risk / nullif((SELECT sum(monthly_charges) FROM star), 0), 0) AS revenue_at_risk_share
FROM g"""

MEASURES_CAPTIONS_SQL = "WITH " + STAR_CTE_SQL + """,
cases AS (
  SELECT 1 AS case_id, 'All Customers' AS title, (SELECT count(*) FROM star) AS n
  UNION ALL SELECT 2, 'Contract: ' || CASE WHEN count(DISTINCT contract_type) = 1 THEN min(contract_type) ELSE 'Multiple' END,
    count(*) FROM star WHERE contract_type IN ('Two year')
  UNION ALL SELECT 3, 'Contract: ' || CASE WHEN count(DISTINCT contract_type) = 1 THEN min(contract_type) ELSE 'Multiple' END,
    count(*) FROM star WHERE contract_type IN ('One year', 'Two year')
  UNION ALL SELECT 4, 'Service: ' || CASE WHEN count(DISTINCT internet_service) = 1 THEN min(internet_service) ELSE 'Multiple' END,
    count(*) FROM star WHERE internet_service IN ('DSL')
)
SELECT case_id, title AS selected_segment_title,
  'As of Jan 2026 | ' || format('{:,}', n) || ' customers analysed' AS kpi_subtitle
FROM cases"""
