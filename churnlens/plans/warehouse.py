"""From landed extracts to a validated star schema.

The load runs as a few Spark jobs:

1. *Screen*: one aggregation resolves every customer's current version (see
   :mod:`churnlens.operators.versions`) and tags it with the first acceptance
   rule it breaks.  The result is written once, which cuts lineage; every later
   step reads that table instead of re-aggregating the raw extracts.
2. *Dimensions*: each is the distinct attribute combinations of the accepted
   customers, with dense surrogate keys assigned in a distributed way.
3. *Fact*: the accepted customers joined to the written dimensions, plus
   derived columns.
4. *Checks and counts*: primary keys of all seven tables, the six foreign keys
   and row counts of the written tables, written beside them as
   ``load_primary_key_violations``, ``load_foreign_key_orphans`` and
   ``load_counts``.  A strict load fails on any violation.
5. *Commit*: a load writes its tables to a folder of its own, and one small
   entry in ``commits`` makes them the current ones.  A load that stops or fails
   before leaves the earlier star as it was.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import cleaning as C
from churnlens.operators.joins import lookup
from churnlens.operators.keys import with_dense_keys
from churnlens.operators.versions import duplicate_profile, fold_by_key, resolve_versions, version_state
from churnlens.schemas import (
    ADDON_ATTRIBUTES,
    ADDON_COLUMNS,
    DIMENSION_KEYS,
    DIM_SCHEMAS,
    EXTRACT_COLUMNS,
    STAR_TABLES,
)
from churnlens.session import application_id, files_state, folder_exists, run_dir
from churnlens.sources.extracts import read_extracts
from churnlens.sources.publish import run_concurrently, write_parquet_tables
from churnlens.sources.star_io import conform, read_table, write_table

EXTRACTS_FILE = "subscriber_extracts.parquet"


def extracts_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{EXTRACTS_FILE}"


# ---------------------------------------------------------------- versions


def customer_version_state(extracts: DataFrame) -> DataFrame:
    """Mergeable per-customer version state of landed extract rows."""
    order = ("exported_at", "batch_id")
    return fold_by_key(extracts, "customerID", lambda rows: version_state(rows, "customerID", order, EXTRACT_COLUMNS))


# Acceptance rules of the load, in the order they are reported.
MISSING_ATTRIBUTES = (
    "gender", "SeniorCitizen", "Partner", "Dependents", "Contract",
    "PaperlessBilling", "PaymentMethod", "InternetService", "PhoneService",
)


def rejection_reason(conflicting: Column) -> Column:
    """The first acceptance rule a current row breaks, or null when it is accepted."""
    tc = F.col("TotalCharges")
    return (
        F.when(conflicting, "conflicting_versions")
        .when(F.col("tenure").isNull(), "missing_tenure")
        .when(F.col("MonthlyCharges").isNull(), "missing_monthly_charges")
        .when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MISSING_ATTRIBUTES]), "missing_attribute")
        .when(~F.col("SeniorCitizen").isin(0, 1), "senior_not_0_1")
        .when(~F.col("Contract").isin(*C.CONTRACT_TYPES), "unknown_contract")
        .when(~C.is_blank(tc) & ~C.is_plain_number(tc), "bad_total_charges")
    )


def screen_state(state: DataFrame) -> DataFrame:
    """Every distinct customer: current columns, ``rows``, ``conflicting`` and ``reason`` (null if
    accepted).
    """
    resolved = resolve_versions(state, "customerID").select("conflicting", "rows", "current.*")
    return resolved.withColumn("reason", rejection_reason(F.col("conflicting")))


def screen_customers(extracts: DataFrame) -> DataFrame:
    return screen_state(customer_version_state(extracts))


def current_of(screened: DataFrame) -> DataFrame:
    """Current versions of the non-conflicting customers, export columns unchanged."""
    return screened.where(~F.col("conflicting")).select(*EXTRACT_COLUMNS)


def accepted_of(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("reason").isNull()).select(*EXTRACT_COLUMNS)


def quarantine_of(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("reason").isNotNull()).select(
        F.col("customerID").alias("customer_id"), "reason", F.col("rows").cast("long")
    )


def rejected_rows(extracts: DataFrame, screened: DataFrame) -> DataFrame:
    """Every landed row that the load can't use, as it landed, with its batch and a ``reason``.

    These are all tied rows of conflicting customers, and all rows, current or
    superseded, that break an acceptance rule.  Copies of a row are kept once.

    Conflicts are few.  They are written first, so that Spark knows their size
    and needn't shuffle all landed rows to find those of conflicting customers.
    """
    version = ["customerID", "exported_at", "batch_id"]
    spark, path = screened.sparkSession, run_dir(screened.sparkSession, "conflicts")
    screened.where("conflicting").select(*version).write.parquet(path)
    tied = spark.read.schema(screened.select(*version).schema).parquet(path).withColumn("tied", F.lit(True))
    rows = extracts.select(*EXTRACT_COLUMNS).join(tied, version, "left")
    judged = rows.withColumn("reason", rejection_reason(F.coalesce("tied", F.lit(False))))
    return judged.where("reason is not null").select(*EXTRACT_COLUMNS, "reason").distinct()


def screened_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's current version and acceptance decision, as written by the session's load."""
    return warehouse(spark, data_dir).screened


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per customer, the latest export winning; conflicting customers set aside."""
    return current_of(screened_customers(spark, data_dir))


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers the full load rejects, each with the first rule broken and its landed row count."""
    return warehouse(spark, data_dir).quarantine


# ---------------------------------------------------------------- features


def features_of(current: DataFrame) -> DataFrame:
    """The warehouse's cleaned and derived columns per customer."""
    return current.select(
        F.col("customerID").alias("customer_id"),
        C.warehouse_total_charges("TotalCharges").alias("total_charges"),
        C.churn_flag("Churn").alias("churn_flag"),
        C.contract_risk("Contract").alias("contract_risk"),
        C.auto_pay("PaymentMethod").alias("is_auto_pay"),
        C.tenure_band("tenure").alias("tenure_band"),
        C.tenure_year("tenure").alias("tenure_year"),
        C.revenue_segment("MonthlyCharges").alias("revenue_segment"),
        C.clv_score("tenure", "MonthlyCharges").alias("clv_score"),
        C.annual_revenue("MonthlyCharges").alias("annual_revenue"),
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and derived warehouse columns per current customer: charges, churn flag, contract risk,
    auto-pay, tenure band and year, revenue segment, lifetime value, annual revenue.
    """
    return features_of(current_customers(spark, data_dir))


# ---------------------------------------------------------------- dimensions


def _attributes(accepted: DataFrame, *keep: str) -> DataFrame:
    """Accepted customers under star attribute names, empty add-ons and multiple lines as null, and columns to ``keep``."""
    addons = [C.empty_as_null(src).alias(dst) for src, dst in zip(ADDON_COLUMNS, ADDON_ATTRIBUTES)]
    return accepted.select(
        F.col("customerID").alias("customer_id"),
        F.col("gender"),
        F.col("SeniorCitizen").alias("senior_citizen"),
        F.col("Partner").alias("has_partner"),
        F.col("Dependents").alias("has_dependents"),
        F.col("Contract").alias("contract_type"),
        F.col("PaperlessBilling").alias("paperless_billing"),
        F.col("PaymentMethod").alias("payment_method"),
        F.col("InternetService").alias("internet_service"),
        *addons,
        F.col("PhoneService").alias("phone_service"),
        C.empty_as_null("MultipleLines").alias("multiple_lines"),
        F.col("tenure"),
        F.col("MonthlyCharges"),
        F.col("TotalCharges"),
        F.col("Churn"),
        *keep,
    )


# Natural key of each keyed dimension, and which of its columns may hold nulls that must match.
DIMENSION_NATURAL_KEYS = {
    "dim_demographics": (["gender", "senior_citizen", "has_partner", "has_dependents"], []),
    "dim_contract": (["contract_type", "paperless_billing"], ["paperless_billing"]),
    "dim_payment": (["payment_method"], []),
    "dim_internet_service": (["internet_service", *ADDON_ATTRIBUTES], ADDON_ATTRIBUTES),
    "dim_phone_service": (["phone_service", "multiple_lines"], ["multiple_lines"]),
}


def build_dimension(attributes: DataFrame, table: str) -> DataFrame:
    """Distinct natural keys of ``table`` with derived columns and dense surrogate keys from 1."""
    if table == "dim_date":
        tenures = attributes.select(F.col("tenure").alias("tenure_months")).distinct()
        return conform(
            tenures.select(
                F.col("tenure_months").alias("date_key"),
                "tenure_months",
                C.tenure_band("tenure_months").alias("tenure_band"),
                C.tenure_year("tenure_months").alias("tenure_year"),
            ),
            table,
        )
    natural, _ = DIMENSION_NATURAL_KEYS[table]
    keyed = with_dense_keys(attributes.select(*natural).distinct(), natural, DIMENSION_KEYS[table])
    return conform(with_derived_attributes(keyed, table), table)


def with_derived_attributes(keyed: DataFrame, table: str) -> DataFrame:
    if table == "dim_contract":
        return keyed.withColumn("contract_risk", C.contract_risk("contract_type"))
    if table == "dim_payment":
        return keyed.withColumn("is_auto_pay", F.coalesce(C.auto_pay("payment_method"), F.lit(False)))
    return keyed


def build_fact(attributes: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Accepted customers with their five surrogate keys and the stored derived columns."""
    keyed = attributes
    for table, (natural, nullable) in DIMENSION_NATURAL_KEYS.items():
        key = DIMENSION_KEYS[table]
        keyed = lookup(keyed, dims[table].select(key, *natural), natural, nullable)
    return conform(
        keyed.select(
            "customer_id",
            *[DIMENSION_KEYS[t] for t in DIMENSION_NATURAL_KEYS],
            F.col("tenure").alias("date_key"),
            F.col("tenure").alias("tenure_months"),
            F.col("MonthlyCharges").alias("monthly_charges"),
            C.warehouse_total_charges("TotalCharges").alias("total_charges"),
            C.churn_flag("Churn").alias("churn_flag"),
            C.annual_revenue("MonthlyCharges").alias("annual_revenue"),
            C.revenue_segment("MonthlyCharges").alias("revenue_segment"),
            C.clv_score("tenure", "MonthlyCharges").alias("clv_score"),
        ),
        "fact_customer_churn",
    )


# ---------------------------------------------------------------- the star


@dataclass
class Star:
    """The seven star tables, and joins of the fact to the dimensions a query needs."""

    tables: dict[str, DataFrame]
    root: str | None = None
    #: The fact summed up by some attributes (see ``operators.measures.cube_of``), to answer groupings by these.
    cube: DataFrame | None = None

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_customer_churn"]

    def dim(self, table: str) -> DataFrame:
        return self.tables[table]

    def view(self, *attributes: str) -> DataFrame:
        """The fact joined to only those dimensions that own the requested attributes."""
        out = self.fact
        fact_cols = set(out.columns)
        needed = []
        for table, schema in DIM_SCHEMAS.items():
            names = [f.name for f in schema.fields if f.name in attributes and f.name not in fact_cols]
            if names:
                needed.append((table, names))
        for table, names in needed:
            key = DIMENSION_KEYS[table]
            out = out.join(self.tables[table].select(key, *names), key, "inner")
        return out

    def summed(self, *attributes: str) -> DataFrame:
        """The cube if it has all ``attributes``, else their :meth:`view`."""
        if self.cube is not None and {*attributes} <= {*self.cube.columns}:
            return self.cube
        return self.view(*attributes)

    def restrict(self, fact: DataFrame) -> "Star":
        return Star({**self.tables, "fact_customer_churn": fact}, self.root)


@dataclass
class LoadReport:
    star: Star
    screened: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    primary_key_violations: DataFrame
    foreign_key_orphans: DataFrame


class LoadError(RuntimeError):
    """A strict load met data that breaks a declared rule."""


def full_load(spark: SparkSession, extracts: DataFrame, target: str, strict: bool = False) -> LoadReport:
    """Repeatable full refresh of the star under ``target``; :func:`read_current` then reads this load.

    Rejected and conflicting customers go to ``load_quarantine`` with a reason,
    and their rows to ``load_rejected_rows``.  With ``strict=True`` the load fails
    instead when any current customer breaks a column rule or a key check fails.
    """
    from churnlens.plans.quality import column_rules_of, foreign_key_orphans_of, primary_key_violations_of

    target = target.rstrip("/")
    root = f"{target}/loads/{uuid.uuid4().hex[:12]}"
    screened_path = f"{root}/_screened"
    screen_customers(extracts).write.mode("overwrite").parquet(screened_path)
    screened = spark.read.parquet(screened_path)
    if strict:
        broken = column_rules_of(current_of(screened)).limit(1).collect()
        if broken:
            raise LoadError(f"strict load: column rule broken: {broken[0].asDict()}")
    attributes = _attributes(accepted_of(screened))
    jobs = [lambda: quarantine_of(screened).write.mode("overwrite").parquet(f"{root}/load_quarantine")]
    jobs.append(lambda: rejected_rows(extracts, screened).write.parquet(f"{root}/load_rejected_rows"))
    jobs += [lambda t=t: write_table(build_dimension(attributes, t), root, t) for t in DIM_SCHEMAS]
    run_concurrently(lambda job: job(), jobs)
    dims = {t: read_table(spark, root, t) for t in DIM_SCHEMAS}
    write_table(build_fact(attributes, dims), root, "fact_customer_churn")
    star = read_star(spark, root)
    checks = {
        "load_counts": table_counts(star),
        "load_primary_key_violations": primary_key_violations_of(star),
        "load_foreign_key_orphans": foreign_key_orphans_of(star),
    }
    write_parquet_tables(checks, root)
    pk, fk = (spark.read.parquet(f"{root}/{name}") for name in ("load_primary_key_violations", "load_foreign_key_orphans"))
    if strict and (pk.limit(1).count() or fk.limit(1).count()):
        raise LoadError("strict load: key check failed")
    number = committed_load(spark, target)[0] + 1
    spark.createDataFrame([(number, root)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/commits")
    counts = spark.read.parquet(f"{root}/load_counts")
    return LoadReport(star, screened, spark.read.parquet(f"{root}/load_quarantine"), counts, pk, fk)


COMMIT_SCHEMA = "number long, root string"


def committed_load(spark: SparkSession, target: str) -> tuple[int, str | None]:
    """Number and folder of the newest committed load under ``target``; 0 and None before the first."""
    if not folder_exists(spark, f"{target}/commits"):
        return 0, None
    newest = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits").orderBy(F.desc("number"), "root").first()
    return (newest["number"], newest["root"]) if newest else (0, None)


def read_current(spark: SparkSession, target: str) -> Star:
    """The star of the newest committed load under ``target``."""
    _, root = committed_load(spark, target.rstrip("/"))
    if root is None:
        raise FileNotFoundError(f"no load was committed under {target}")
    return read_star(spark, root)


def read_star(spark: SparkSession, root: str, fmt: str = "parquet") -> Star:
    """Import the seven tables from files (parquet, orc or csv) with their declared schema."""
    return Star({t: read_table(spark, root, t, fmt) for t in STAR_TABLES}, root)


def table_counts(star: Star) -> DataFrame:
    """Seven ``(tbl, row_count)`` rows, one per star table."""
    parts = [star.tables[t].select(F.lit(t).alias("tbl"), F.count(F.lit(1)).alias("row_count")) for t in STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


_LOADED: dict[tuple[str, str], tuple[tuple, LoadReport]] = {}
_LOADING = threading.Lock()


def warehouse(spark: SparkSession, data_dir: str) -> LoadReport:
    """The full load of ``data_dir``'s extracts, reused by this Spark application while the input files stay the same.

    Queries over the star share this load, as they would share a published
    warehouse.  New or changed extract files lead to a new load.
    """
    key = (application_id(spark), data_dir.rstrip("/"))
    with _LOADING:
        files = files_state(spark, extracts_path(data_dir))
        if key not in _LOADED or _LOADED[key][0] != files:
            extracts = read_extracts(spark, extracts_path(data_dir))
            _LOADED[key] = files, full_load(spark, extracts, run_dir(spark, "warehouse"))
        return _LOADED[key][1]


def star_of(spark: SparkSession, data_dir: str) -> Star:
    return warehouse(spark, data_dir).star


# ---------------------------------------------------------------- registered queries


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fresh full load and return the written fact."""
    extracts = read_extracts(spark, extracts_path(data_dir))
    return full_load(spark, extracts, run_dir(spark, "full-load")).star.fact


def _dimension_query(table: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return star_of(spark, data_dir).dim(table)

    query.__name__ = f"{table}_build"
    query.__doc__ = f"The written {table} table of the full load."
    return query


dim_demographics_build = _dimension_query("dim_demographics")
dim_contract_build = _dimension_query("dim_contract")
dim_payment_build = _dimension_query("dim_payment")
dim_internet_service_build = _dimension_query("dim_internet_service")
dim_phone_service_build = _dimension_query("dim_phone_service")
dim_date_build = _dimension_query("dim_date")


def load_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven star tables written by the session's load."""
    return warehouse(spark, data_dir).counts


def star_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the loaded star from its folder and return the fact as imported."""
    return read_star(spark, star_of(spark, data_dir).root).fact


def fact_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact partitioned by churn flag and revenue segment, and read it back."""
    from churnlens.sources.star_io import read_fact_layout, write_fact_layout

    path = run_dir(spark, "fact-layout")
    write_fact_layout(star_of(spark, data_dir).fact, path)
    return read_fact_layout(spark, path)


def primary_key_profile(extracts: DataFrame, screened: DataFrame | None = None) -> DataFrame:
    """Customer ids carried by more than one distinct record in the raw extracts.

    ``screened`` (the load's per-customer verdicts) supplies row counts and
    conflict flags when given; otherwise they are folded from ``extracts``.
    """
    if screened is None:
        screened = resolve_versions(customer_version_state(extracts), "customerID")
    state = screened.select("customerID", "rows", "conflicting")
    profile = duplicate_profile(extracts, "customerID", "exported_at")
    return (
        profile.where(F.col("distinct_rows") > 1)
        .join(state, "customerID")
        .select(
            F.col("customerID").alias("customer_id"),
            F.col("rows").cast("long"),
            F.col("distinct_rows").cast("long"),
            F.col("versions").cast("long"),
            "conflicting",
        )
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids carried by more than one distinct raw record, with row, distinct-row and version
    counts and whether the newest versions conflict.
    """
    return primary_key_profile(read_extracts(spark, extracts_path(data_dir)), screened_customers(spark, data_dir))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Independent statements of what the queries above return, over the raw tables
# registered as views under their own names.  Tests compare each query with them.

PLAIN_NUMBER_SQL = r"'-?[0-9]+(\.[0-9]{0,2})?'"

CURRENT_CUSTOMERS_CTE_SQL = """
distinct_rows AS (SELECT DISTINCT * FROM subscriber_extracts),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY customerID ORDER BY exported_at DESC, batch_id DESC) AS top_rank
  FROM distinct_rows
),
tied AS (SELECT * EXCLUDE (top_rank) FROM ranked WHERE top_rank = 1),
tie_counts AS (SELECT customerID, count(*) AS n_top FROM tied GROUP BY customerID),
row_counts AS (SELECT customerID, count(*) AS n_rows FROM subscriber_extracts GROUP BY customerID),
current_customers AS (
  SELECT tied.* FROM tied JOIN tie_counts USING (customerID) WHERE n_top = 1
)"""

SCREENED_CTE_SQL = CURRENT_CUSTOMERS_CTE_SQL + f""",
screened AS (
  SELECT c.customerID, r.n_rows,
    CASE
      WHEN t.n_top > 1 THEN 'conflicting_versions'
      WHEN c.tenure IS NULL THEN 'missing_tenure'
      WHEN c.MonthlyCharges IS NULL THEN 'missing_monthly_charges'
      WHEN c.gender IS NULL OR c.SeniorCitizen IS NULL OR c.Partner IS NULL OR c.Dependents IS NULL
        OR c.Contract IS NULL OR c.PaperlessBilling IS NULL OR c.PaymentMethod IS NULL
        OR c.InternetService IS NULL OR c.PhoneService IS NULL THEN 'missing_attribute'
      WHEN c.SeniorCitizen NOT IN (0, 1) THEN 'senior_not_0_1'
      WHEN c.Contract NOT IN ('Month-to-month', 'One year', 'Two year') THEN 'unknown_contract'
      WHEN c.TotalCharges IS NOT NULL AND trim(c.TotalCharges, ' ') <> ''
        AND NOT regexp_full_match(trim(c.TotalCharges, ' '), {PLAIN_NUMBER_SQL}) THEN 'bad_total_charges'
    END AS reason
  FROM (SELECT DISTINCT ON (customerID) * FROM tied ORDER BY customerID) c
  JOIN tie_counts t USING (customerID)
  JOIN row_counts r USING (customerID)
),
accepted AS (
  SELECT c.* FROM current_customers c JOIN screened s USING (customerID) WHERE s.reason IS NULL
)"""

FEATURES_SELECT_SQL = f"""
    CASE WHEN regexp_full_match(trim(TotalCharges, ' '), {PLAIN_NUMBER_SQL})
         THEN TRY_CAST(trim(TotalCharges, ' ') AS DECIMAL(10,2)) END AS total_charges,
    CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS SMALLINT) AS churn_flag,
    CASE Contract WHEN 'Month-to-month' THEN 'High' WHEN 'One year' THEN 'Medium' WHEN 'Two year' THEN 'Low' END AS contract_risk,
    PaymentMethod ILIKE '%automatic%' AS is_auto_pay,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12 Mo' WHEN tenure BETWEEN 13 AND 24 THEN '13-24 Mo'
         WHEN tenure BETWEEN 25 AND 48 THEN '25-48 Mo' WHEN tenure IS NOT NULL THEN '49-72 Mo' END AS tenure_band,
    CAST(trunc(tenure / 12) AS INTEGER) + 1 AS tenure_year,
    CASE WHEN MonthlyCharges < 35.50 THEN 'Low' WHEN MonthlyCharges < 70.35 THEN 'Medium'
         WHEN MonthlyCharges < 89.85 THEN 'High' WHEN MonthlyCharges IS NOT NULL THEN 'Premium' END AS revenue_segment,
    CAST(tenure * MonthlyCharges AS DECIMAL(10,2)) AS clv_score,
    CAST(MonthlyCharges * 12 AS DECIMAL(10,2)) AS annual_revenue"""

# The accepted customers as one flat star row each: fact columns plus every dimension attribute.
STAR_CTE_SQL = SCREENED_CTE_SQL + f""",
star AS (
  SELECT customerID AS customer_id, tenure AS tenure_months, MonthlyCharges AS monthly_charges,
    {FEATURES_SELECT_SQL},
    gender, SeniorCitizen AS senior_citizen, Partner AS has_partner, Dependents AS has_dependents,
    Contract AS contract_type, PaperlessBilling AS paperless_billing, PaymentMethod AS payment_method,
    InternetService AS internet_service,
    nullif(OnlineSecurity, '') AS online_security, nullif(OnlineBackup, '') AS online_backup,
    nullif(DeviceProtection, '') AS device_protection, nullif(TechSupport, '') AS tech_support,
    nullif(StreamingTV, '') AS streaming_tv, nullif(StreamingMovies, '') AS streaming_movies,
    PhoneService AS phone_service, nullif(MultipleLines, '') AS multiple_lines
  FROM accepted
)"""

CURRENT_CUSTOMERS_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + "\nSELECT * FROM current_customers"

LOAD_QUARANTINE_SQL = "WITH " + SCREENED_CTE_SQL + """
SELECT customerID AS customer_id, reason, CAST(n_rows AS BIGINT) AS rows FROM screened WHERE reason IS NOT NULL"""

CUSTOMER_FEATURES_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + f"""
SELECT customerID AS customer_id, {FEATURES_SELECT_SQL} FROM current_customers"""

WAREHOUSE_FACT_COLUMNS_SQL = """
SELECT customer_id, tenure_months AS date_key, tenure_months, monthly_charges, total_charges, churn_flag,
       annual_revenue, revenue_segment, clv_score FROM star"""

FACT_WITHOUT_KEYS_SQL = "WITH " + STAR_CTE_SQL + WAREHOUSE_FACT_COLUMNS_SQL

DIM_DATE_BUILD_SQL = "WITH " + STAR_CTE_SQL + """
SELECT DISTINCT tenure_months AS date_key, tenure_months, tenure_band, CAST(trunc(tenure_months / 12) AS INTEGER) + 1 AS tenure_year
FROM star"""

LOAD_TABLE_COUNTS_SQL = "WITH " + STAR_CTE_SQL + """
SELECT 'dim_demographics' AS tbl, count(*) AS row_count FROM (SELECT DISTINCT gender, senior_citizen, has_partner, has_dependents FROM star)
UNION ALL SELECT 'dim_contract', count(*) FROM (SELECT DISTINCT contract_type, paperless_billing FROM star)
UNION ALL SELECT 'dim_payment', count(*) FROM (SELECT DISTINCT payment_method FROM star)
UNION ALL SELECT 'dim_internet_service', count(*) FROM (SELECT DISTINCT internet_service, online_security, online_backup,
  device_protection, tech_support, streaming_tv, streaming_movies FROM star)
UNION ALL SELECT 'dim_phone_service', count(*) FROM (SELECT DISTINCT phone_service, multiple_lines FROM star)
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT tenure_months FROM star)
UNION ALL SELECT 'fact_customer_churn', count(*) FROM star"""

PRIMARY_KEY_VIOLATIONS_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + """
SELECT d.customerID AS customer_id, CAST(r.n_rows AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT d.exported_at) AS BIGINT) AS versions, any_value(t.n_top) > 1 AS conflicting
FROM distinct_rows d JOIN row_counts r USING (customerID) JOIN tie_counts t USING (customerID)
GROUP BY d.customerID, r.n_rows HAVING count(*) > 1"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected customers per reason, with their share of all distinct customers, largest first."""
    report = warehouse(spark, data_dir)
    total = report.screened.agg(F.count(F.lit(1))).scalar()
    per = report.quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("customers"), F.sum("rows").alias("landed_rows"))
    return per.select(
        "reason", F.col("customers").cast("long"), F.col("landed_rows").cast("long"), (F.col("customers") / total).alias("share")
    ).orderBy(F.desc("customers"), "reason")


QUARANTINE_SUMMARY_SQL = "WITH " + SCREENED_CTE_SQL + """
SELECT reason, count(*) AS customers, sum(n_rows) AS landed_rows, count(*) / (SELECT count(*) FROM screened) AS share
FROM screened WHERE reason IS NOT NULL GROUP BY reason"""


def _dimension_sql(key: str, natural: list[str], extra: str = "") -> str:
    order = ", ".join(f"{c} NULLS LAST" for c in natural)
    cols = ", ".join(natural)
    return f"""SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS {key}, {cols}{extra}
FROM (SELECT DISTINCT {cols} FROM star)"""


# Dimension keys are dense ranks of the natural key in ascending order, nulls last.
DIMENSION_CTE_SQL = STAR_CTE_SQL + f""",
dim_demographics AS ({_dimension_sql("demographics_key", ["gender", "senior_citizen", "has_partner", "has_dependents"])}),
dim_contract AS ({_dimension_sql("contract_key", ["contract_type", "paperless_billing"],
    ", CASE contract_type WHEN 'Month-to-month' THEN 'High' WHEN 'One year' THEN 'Medium' WHEN 'Two year' THEN 'Low' END AS contract_risk")}),
dim_payment AS ({_dimension_sql("payment_key", ["payment_method"], ", coalesce(payment_method ILIKE '%automatic%', FALSE) AS is_auto_pay")}),
dim_internet_service AS ({_dimension_sql("internet_key", ["internet_service", "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies"])}),
dim_phone_service AS ({_dimension_sql("phone_key", ["phone_service", "multiple_lines"])}),
fact AS (
  SELECT s.customer_id, d.demographics_key, c.contract_key, p.payment_key, i.internet_key, ph.phone_key,
    s.tenure_months AS date_key, s.tenure_months, s.monthly_charges, s.total_charges, s.churn_flag, s.annual_revenue,
    s.revenue_segment, s.clv_score
  FROM star s
  JOIN dim_demographics d ON d.gender = s.gender AND d.senior_citizen = s.senior_citizen
    AND d.has_partner = s.has_partner AND d.has_dependents = s.has_dependents
  JOIN dim_contract c ON c.contract_type = s.contract_type AND c.paperless_billing IS NOT DISTINCT FROM s.paperless_billing
  JOIN dim_payment p ON p.payment_method = s.payment_method
  JOIN dim_internet_service i ON i.internet_service = s.internet_service
    AND i.online_security IS NOT DISTINCT FROM s.online_security AND i.online_backup IS NOT DISTINCT FROM s.online_backup
    AND i.device_protection IS NOT DISTINCT FROM s.device_protection AND i.tech_support IS NOT DISTINCT FROM s.tech_support
    AND i.streaming_tv IS NOT DISTINCT FROM s.streaming_tv AND i.streaming_movies IS NOT DISTINCT FROM s.streaming_movies
  JOIN dim_phone_service ph ON ph.phone_service = s.phone_service AND ph.multiple_lines IS NOT DISTINCT FROM s.multiple_lines
)"""

DIM_DEMOGRAPHICS_BUILD_SQL = "WITH " + DIMENSION_CTE_SQL + "\nSELECT * FROM dim_demographics"
DIM_CONTRACT_BUILD_SQL = "WITH " + DIMENSION_CTE_SQL + "\nSELECT * FROM dim_contract"
DIM_PAYMENT_BUILD_SQL = "WITH " + DIMENSION_CTE_SQL + "\nSELECT * FROM dim_payment"
DIM_INTERNET_SERVICE_BUILD_SQL = "WITH " + DIMENSION_CTE_SQL + "\nSELECT * FROM dim_internet_service"
DIM_PHONE_SERVICE_BUILD_SQL = "WITH " + DIMENSION_CTE_SQL + "\nSELECT * FROM dim_phone_service"
WAREHOUSE_FULL_LOAD_SQL = "WITH " + DIMENSION_CTE_SQL + "\nSELECT * FROM fact"
STAR_IMPORT_SQL = WAREHOUSE_FULL_LOAD_SQL
FACT_LAYOUT_WRITE_SQL = WAREHOUSE_FULL_LOAD_SQL
