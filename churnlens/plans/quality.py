"""Integrity checks that a database would enforce on write, run as Spark jobs.

Parquet tables carry no NOT NULL, CHECK, primary or foreign key constraints,
so the load checks them explicitly.  Each check returns the violations as rows;
an empty result means the rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import cleaning as C
from churnlens.operators.versions import fold_by_key
from churnlens.schemas import ADDON_ATTRIBUTES, ADDON_COLUMNS, DIMENSION_KEYS, STAR_TABLES


def _width(c: str, n: int) -> Column:
    return F.length(F.col(c)) > n


def _width_empty_null(c: str, n: int) -> Column:
    return F.length(C.empty_as_null(c)) > n


def column_rules() -> list[tuple[str, str, str, Column]]:
    """``(table, column, rule, violated)`` for every row-level rule the star declares.

    ``violated`` is evaluated on a current customer record (export columns).
    Derived attributes are null where their source is; an unknown contract type
    also breaks ``known_value`` on contract risk.
    """
    rules: list[tuple[str, str, str, Column]] = []
    not_null = [
        ("dim_demographics", "gender", "gender"),
        ("dim_demographics", "senior_citizen", "SeniorCitizen"),
        ("dim_demographics", "has_partner", "Partner"),
        ("dim_demographics", "has_dependents", "Dependents"),
        ("dim_contract", "contract_type", "Contract"),
        ("dim_contract", "paperless_billing", "PaperlessBilling"),
        ("dim_payment", "payment_method", "PaymentMethod"),
        ("dim_internet_service", "internet_service", "InternetService"),
        ("dim_phone_service", "phone_service", "PhoneService"),
        ("fact_customer_churn", "tenure_months", "tenure"),
        ("fact_customer_churn", "monthly_charges", "MonthlyCharges"),
    ]
    rules += [(t, c, "not_null", F.col(src).isNull()) for t, c, src in not_null]
    derived = [
        ("dim_contract", "contract_risk", C.contract_risk()),
        ("dim_payment", "is_auto_pay", C.auto_pay()),
        ("dim_date", "tenure_band", C.tenure_band()),
        ("dim_date", "tenure_year", C.tenure_year()),
    ]
    rules += [(t, c, "not_null", value.isNull()) for t, c, value in derived]
    rules.append(("dim_demographics", "senior_citizen", "in_0_1", ~F.col("SeniorCitizen").isin(0, 1)))
    rules.append(("dim_contract", "contract_risk", "known_value", ~F.col("Contract").isin(*C.CONTRACT_TYPES)))
    # Declared string widths, in characters.
    widths = [
        ("dim_demographics", "gender", "gender", 10),
        ("dim_demographics", "has_partner", "Partner", 3),
        ("dim_demographics", "has_dependents", "Dependents", 3),
        ("dim_contract", "contract_type", "Contract", 30),
        ("dim_contract", "paperless_billing", "PaperlessBilling", 3),
        ("dim_payment", "payment_method", "PaymentMethod", 50),
        ("dim_internet_service", "internet_service", "InternetService", 20),
        ("dim_phone_service", "phone_service", "PhoneService", 3),
    ]
    rules += [(t, c, "max_len", _width(src, n)) for t, c, src, n in widths]
    rules += [
        ("dim_internet_service", dst, "max_len", _width_empty_null(src, 20))
        for src, dst in zip(ADDON_COLUMNS, ADDON_ATTRIBUTES)
    ]
    rules.append(("dim_phone_service", "multiple_lines", "max_len", _width_empty_null("MultipleLines", 20)))
    tc = F.col("TotalCharges")
    rules.append(
        ("fact_customer_churn", "total_charges", "numeric", ~C.is_blank(tc) & ~C.is_plain_number(tc, C.PLAIN_NUMBER_10_2))
    )
    return rules


def column_rules_of(current: DataFrame) -> DataFrame:
    """``tbl, col, rule, violations`` (customers) for each rule broken at least once; one pass."""
    rules = column_rules()
    counts = current.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"r{i}") for i, (_, _, _, v) in enumerate(rules)])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("tbl"), F.lit(c).alias("col"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
                    for i, (t, c, r, _) in enumerate(rules)
                ]
            )
        )
    )
    return stacked.where(F.col("violations") > 0).select("tbl", "col", "rule", F.col("violations").cast("long"))


def primary_key_violations_of(star) -> DataFrame:
    """``tbl, key_value, rows`` for key values that are null or occur more than once, in all seven tables."""
    keys = {**{t: DIMENSION_KEYS[t] for t in DIMENSION_KEYS}, "fact_customer_churn": "customer_id"}
    parts = []

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))

    for table in STAR_TABLES:
        values = star.tables[table].select(F.col(keys[table]).cast("string").alias("key_value"))
        # a task that counts the fact's keys holds them all, so they are dealt out in small shares
        found = fold_by_key(values, "key_value", counted) if table == "fact_customer_churn" else counted(values)
        dup = found.where((F.col("rows") > 1) | F.col("key_value").isNull())
        parts.append(dup.select(F.lit(table).alias("tbl"), "key_value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_orphans_of(star) -> DataFrame:
    """``key_column, key_value, orphan_rows``: fact key values (or nulls) missing from their dimension.

    One pass over the fact counts the values of all six keys; only these few are compared.
    """
    used = F.array(*[F.struct(F.lit(key).alias("key_column"), F.col(key).cast("int").alias("key_value")) for key in DIMENSION_KEYS.values()])
    counts = star.fact.select(F.inline(used)).groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("orphan_rows"))
    known = [star.tables[t].select(F.lit(k).alias("key_column"), F.col(k).cast("int").alias("key_value")) for t, k in DIMENSION_KEYS.items()]
    return counts.join(reduce(DataFrame.unionByName, known), ["key_column", "key_value"], "left_anti")


# ---------------------------------------------------------------- registered queries


def column_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per declared row rule (not null, 0/1, known contract, width, precision) that current
    records break.
    """
    from churnlens.plans.warehouse import current_customers

    return column_rules_of(current_customers(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values missing from their dimension in the loaded star; empty for a correct load."""
    from churnlens.plans.warehouse import star_of

    return foreign_key_orphans_of(star_of(spark, data_dir))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


def _column_rules_sql() -> str:
    from churnlens.plans.warehouse import CURRENT_CUSTOMERS_CTE_SQL

    plain_10_2 = r"'-?[0-9]{1,8}(\.[0-9]{0,2})?'"
    rules = [
        ("dim_demographics", "gender", "not_null", "gender IS NULL"),
        ("dim_demographics", "senior_citizen", "not_null", "SeniorCitizen IS NULL"),
        ("dim_demographics", "has_partner", "not_null", "Partner IS NULL"),
        ("dim_demographics", "has_dependents", "not_null", "Dependents IS NULL"),
        ("dim_contract", "contract_type", "not_null", "Contract IS NULL"),
        ("dim_contract", "paperless_billing", "not_null", "PaperlessBilling IS NULL"),
        ("dim_payment", "payment_method", "not_null", "PaymentMethod IS NULL"),
        ("dim_internet_service", "internet_service", "not_null", "InternetService IS NULL"),
        ("dim_phone_service", "phone_service", "not_null", "PhoneService IS NULL"),
        ("fact_customer_churn", "tenure_months", "not_null", "tenure IS NULL"),
        ("fact_customer_churn", "monthly_charges", "not_null", "MonthlyCharges IS NULL"),
        ("dim_contract", "contract_risk", "not_null", "Contract IS NULL OR Contract NOT IN ('Month-to-month', 'One year', 'Two year')"),
        ("dim_payment", "is_auto_pay", "not_null", "PaymentMethod IS NULL"),
        ("dim_date", "tenure_band", "not_null", "tenure IS NULL"),
        ("dim_date", "tenure_year", "not_null", "tenure IS NULL"),
        ("dim_demographics", "senior_citizen", "in_0_1", "SeniorCitizen NOT IN (0, 1)"),
        ("dim_contract", "contract_risk", "known_value", "Contract NOT IN ('Month-to-month', 'One year', 'Two year')"),
        ("dim_demographics", "gender", "max_len", "length(gender) > 10"),
        ("dim_demographics", "has_partner", "max_len", "length(Partner) > 3"),
        ("dim_demographics", "has_dependents", "max_len", "length(Dependents) > 3"),
        ("dim_contract", "contract_type", "max_len", "length(Contract) > 30"),
        ("dim_contract", "paperless_billing", "max_len", "length(PaperlessBilling) > 3"),
        ("dim_payment", "payment_method", "max_len", "length(PaymentMethod) > 50"),
        ("dim_internet_service", "internet_service", "max_len", "length(InternetService) > 20"),
        ("dim_phone_service", "phone_service", "max_len", "length(PhoneService) > 3"),
        ("dim_internet_service", "online_security", "max_len", "length(OnlineSecurity) > 20"),
        ("dim_internet_service", "online_backup", "max_len", "length(OnlineBackup) > 20"),
        ("dim_internet_service", "device_protection", "max_len", "length(DeviceProtection) > 20"),
        ("dim_internet_service", "tech_support", "max_len", "length(TechSupport) > 20"),
        ("dim_internet_service", "streaming_tv", "max_len", "length(StreamingTV) > 20"),
        ("dim_internet_service", "streaming_movies", "max_len", "length(StreamingMovies) > 20"),
        ("dim_phone_service", "multiple_lines", "max_len", "length(MultipleLines) > 20"),
        ("fact_customer_churn", "total_charges", "numeric",
         f"TotalCharges IS NOT NULL AND trim(TotalCharges, ' ') <> '' AND NOT regexp_full_match(trim(TotalCharges, ' '), {plain_10_2})"),
    ]
    parts = [
        f"SELECT '{t}' AS tbl, '{c}' AS col, '{r}' AS rule, count_if(coalesce({cond}, FALSE)) AS violations FROM current_customers"
        for t, c, r, cond in rules
    ]
    return "WITH " + CURRENT_CUSTOMERS_CTE_SQL + ",\nr AS (" + "\nUNION ALL ".join(parts) + ")\nSELECT * FROM r WHERE violations > 0"


COLUMN_RULE_VIOLATIONS_SQL = _column_rules_sql()

FOREIGN_KEY_ORPHANS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key_column, CAST(NULL AS INTEGER) AS key_value, CAST(NULL AS BIGINT) AS orphan_rows
WHERE FALSE"""
