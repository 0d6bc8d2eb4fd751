"""The account dashboard: risk scores, slicers, KPIs, charts, cohorts and insight.

Account records may repeat as exact copies; each id counts once.  All charts
of one slice derive from a single *slice summary*: the sliced accounts grouped
by month, segment, contract, region and risk band.  That table is small (its
size is bounded by the value domains, not by the number of accounts), so every
chart, cohort table and insight is computed from it after one scan.  Charts
over a fixed domain are *dense*: every domain value appears in domain order,
with 0 where the slice has no accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.scoring import HIGH_RISK_SCORE, risk_band, risk_score
from churnlens.schemas import CONTRACTS, MONTHS, REGIONS, RISK_BANDS, SEGMENTS
from churnlens.session import run_dir
from churnlens.sources.publish import write_parquet_tables
from churnlens.sources.extracts import read_accounts

ALL = "All"
ACCOUNT_COLUMNS = ["id", "month", "segment", "contract", "region", "tenure", "mrr", "churned"]
NO_DATA = "No data available for selected filters. Reset filters to continue analysis."


def accounts_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/accounts.parquet"


def scored_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts once per id, with ``riskScore`` and ``riskBand``.

    Copies of an id are equal rows, so keeping any one is exact; the
    de-duplication combines map-side, so an id repeated many times does not
    load one task.
    """
    once = accounts.dropDuplicates()
    return once.withColumn("riskScore", risk_score()).withColumn("riskBand", risk_band("riskScore"))


def passes(segment: str = ALL, contract: str = ALL, region: str = ALL, min_tenure: int = 0, band: str = ALL) -> Column:
    """Slicer predicate: exact matches for non-'All' slicers, tenure (null as 0) at least ``min_tenure``."""
    cond = F.coalesce(F.col("tenure"), F.lit(0)) >= min_tenure
    for column, value in (("segment", segment), ("contract", contract), ("region", region), ("riskBand", band)):
        if value != ALL:
            cond = cond & F.coalesce(F.col(column) == value, F.lit(False))
    return cond


def slice_accounts(scored: DataFrame, **slicers) -> DataFrame:
    return scored.where(passes(**slicers))


def slice_summary(sliced: DataFrame, high_risk: int = HIGH_RISK_SCORE) -> DataFrame:
    """Sliced accounts grouped by every charted attribute, with additive totals."""
    return sliced.groupBy("month", "segment", "contract", "region", "riskBand").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("churned").alias("churned"),
        F.sum("mrr").alias("mrr"),
        F.sum(F.when(F.col("riskScore") >= high_risk, F.col("mrr"))).alias("at_risk"),
    )


def _domain(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    """A value domain as ``(name, name_ordinal)`` rows, generated in one partition."""
    rows = [F.struct(F.lit(v).alias(name), F.lit(i + 1).alias(f"{name}_ordinal")) for i, v in enumerate(values)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _dense(summary: DataFrame, name: str, values: list[str], column: str | None = None) -> DataFrame:
    column = column or name
    grouped = summary.groupBy(F.col(column).alias(name)).agg(
        F.sum("n").alias("n"), F.sum("churned").alias("churned"), F.sum("at_risk").alias("at_risk")
    )
    return _domain(summary.sparkSession, name, values).join(grouped, name, "left").orderBy(f"{name}_ordinal")


def _rate_pct(churned: str = "churned", n: str = "n") -> Column:
    return F.coalesce(F.try_divide(F.lit(100.0) * F.col(churned), F.col(n).cast("double")), F.lit(0.0))


def account_kpis_of(scored: DataFrame, high_risk: int = HIGH_RISK_SCORE, **slicers) -> DataFrame:
    """Headline of one slice plus the unsliced account count, in one pass."""
    ok = passes(**slicers)
    agg = scored.agg(
        F.count_if(ok).alias("n"),
        F.sum(F.when(ok, F.col("churned"))).alias("churned"),
        F.sum(F.when(ok & (F.col("riskScore") >= high_risk), F.col("mrr"))).alias("at_risk"),
        F.sum(F.when(ok, F.col("mrr"))).alias("mrr"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        F.col("n").cast("long").alias("customers"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned"),
        _rate_pct().alias("churn_rate_pct"),
        F.coalesce(F.col("at_risk"), F.lit(0)).cast("long").alias("at_risk_mrr"),
        F.coalesce(F.col("mrr"), F.lit(0)).cast("long").alias("total_mrr"),
        F.col("total").cast("long").alias("total_accounts"),
    )


def monthly_churn_trend_of(summary: DataFrame) -> DataFrame:
    return _dense(summary, "month", MONTHS).select("month", "month_ordinal", _rate_pct().alias("churn_rate_pct"))


def monthly_at_risk_mrr_of(summary: DataFrame) -> DataFrame:
    return _dense(summary, "month", MONTHS).select(
        "month", "month_ordinal", F.coalesce(F.col("at_risk"), F.lit(0)).cast("long").alias("at_risk_mrr")
    )


def contract_churn_mix_of(summary: DataFrame) -> DataFrame:
    return _dense(summary, "contract", CONTRACTS).select(
        "contract", "contract_ordinal", F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned")
    )


def segment_churn_rate_of(summary: DataFrame) -> DataFrame:
    return _dense(summary, "segment", SEGMENTS).select("segment", "segment_ordinal", _rate_pct().alias("churn_rate_pct"))


def region_churn_rate_of(summary: DataFrame) -> DataFrame:
    return _dense(summary, "region", REGIONS).select("region", "region_ordinal", _rate_pct().alias("churn_rate_pct"))


def risk_distribution_of(summary: DataFrame) -> DataFrame:
    return _dense(summary, "band", RISK_BANDS, "riskBand").select(
        "band", "band_ordinal", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("accounts")
    )


def cohort_table_of(summary: DataFrame) -> DataFrame:
    g = summary.groupBy("segment", "contract").agg(
        F.sum("n").alias("n"), F.sum("churned").alias("churned"), F.sum("mrr").alias("mrr")
    )
    return g.select(
        "segment",
        "contract",
        F.col("n").cast("long").alias("customers"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned"),
        F.coalesce(F.col("mrr"), F.lit(0)).cast("long").alias("mrr"),
        F.try_divide(F.lit(100.0) * F.col("churned"), F.col("n").cast("double")).alias("rate"),
    )


def churn_health_of(kpis: DataFrame, cuts: tuple[float, float] = (20, 30)) -> DataFrame:
    watch, critical = cuts
    r = F.col("churn_rate_pct")
    return kpis.select(
        "churn_rate_pct",
        F.when(r > critical, "Critical zone").when(r > watch, "Watchlist").otherwise("Healthy").alias("health"),
    )


def _leader(dense: DataFrame, name: str) -> Column:
    """Scalar ``struct(value, rate)`` of the domain value with the highest rate; ties go to the earlier
    value.
    """
    best = F.max_by(F.struct(F.col(name).alias("value"), F.col("churn_rate_pct").alias("rate")),
                    F.struct(F.col("churn_rate_pct"), -F.col(f"{name}_ordinal")))
    return dense.agg(best).scalar()


def auto_insight_of(summary: DataFrame, kpis: DataFrame) -> DataFrame:
    seg = _leader(segment_churn_rate_of(summary), "segment")
    con = _leader(_dense(summary, "contract", CONTRACTS).select("contract", "contract_ordinal", _rate_pct().alias("churn_rate_pct")), "contract")
    joined = kpis
    text = F.format_string(
        "Highest segment risk: %s (%s%%). Highest contract risk: %s (%s%%). Current filtered churn is %s%% across %s "
        "customers, with $%s at-risk MRR requiring proactive retention.",
        seg["value"],
        F.format_string("%.1f", seg["rate"]),
        con["value"],
        F.format_string("%.1f", con["rate"]),
        F.format_string("%.1f", F.col("churn_rate_pct")),
        F.format_number(F.col("customers"), 0),
        F.format_number(F.col("at_risk_mrr"), 0),
    )
    return joined.select(F.when(F.col("customers") == 0, F.lit(NO_DATA)).otherwise(text).alias("insight"))


def search_cohorts(cohorts: DataFrame, text: str = "") -> DataFrame:
    """Cohorts whose lower-cased ``segment contract`` contains the trimmed, lower-cased text literally."""
    needle = text.strip().lower()
    if not needle:
        return cohorts
    hay = F.lower(F.concat_ws(" ", F.coalesce(F.col("segment"), F.lit("null")), F.coalesce(F.col("contract"), F.lit("null"))))
    return cohorts.where(hay.contains(F.lit(needle)))


COHORT_COLUMNS = ["segment", "contract", "customers", "churned", "mrr", "rate"]
TEXT_KEYS = {"segment", "contract"}


def sort_cohorts(cohorts: DataFrame, key: str = "customers", descending: bool = True) -> DataFrame:
    """Cohorts with ``position`` 1..n in the chosen order; ties by segment then contract, nulls last.

    Text keys sort by a case-insensitive locale collation.  The window runs
    over the cohort table, one row per segment and contract.
    """
    k = F.collate(F.col(key), "UNICODE_CI") if key in TEXT_KEYS else F.col(key)
    primary = k.desc_nulls_last() if descending else k.asc_nulls_last()
    w = Window.orderBy(primary, F.asc_nulls_last("segment"), F.asc_nulls_last("contract"))
    return cohorts.select(F.row_number().over(w).cast("int").alias("position"), *COHORT_COLUMNS)


def page_cohorts(cohorts: DataFrame, page: int = 1, size: int = 8, text: str = "", key: str = "customers", descending: bool = True) -> DataFrame:
    """One page of the searched and sorted cohorts, with totals; a page past the end shows the last."""
    ranked = sort_cohorts(search_cohorts(cohorts, text), key, descending)
    total = F.count(F.lit(1)).over(Window.partitionBy())
    pages = F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("int")
    shown = F.least(F.lit(page), pages).cast("int")
    framed = ranked.select("*", total.cast("long").alias("total_rows"), pages.alias("total_pages"), shown.alias("page_shown"))
    lo = (F.col("page_shown") - 1) * size + 1
    return framed.where((F.col("position") >= lo) & (F.col("position") < lo + size))


def dashboard_slice_cube_of(scored: DataFrame, high_risk: int = HIGH_RISK_SCORE) -> DataFrame:
    """The headline for all 320 combinations of segment, contract, region and band slicers ('All' included).

    Values outside a domain are mapped to a marker before ``cube``, so they
    count in 'All' rows only; the result is then laid over the full grid of
    slicer values so empty slices appear with zeros.
    """
    spark = scored.sparkSession
    dims = {"segment": SEGMENTS, "contract": CONTRACTS, "region": REGIONS, "band": RISK_BANDS}
    src = {"segment": "segment", "contract": "contract", "region": "region", "band": "riskBand"}
    other = "\u0000other"
    tagged = scored.where(F.coalesce(F.col("tenure"), F.lit(0)) >= 0).select(
        *[F.when(F.col(src[d]).isin(*vals), F.col(src[d])).otherwise(F.lit(other)).alias(d) for d, vals in dims.items()],
        "churned", "mrr", "riskScore",
    )
    # Aggregate to one row per slicer combination first, so the cube expands a small table.
    combos = tagged.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("churned").alias("churned"),
        F.sum(F.when(F.col("riskScore") >= high_risk, F.col("mrr"))).alias("at_risk"),
        F.sum("mrr").alias("mrr"),
    )
    cubed = combos.cube(*dims).agg(
        F.sum("n").alias("n"), F.sum("churned").alias("churned"), F.sum("at_risk").alias("at_risk"), F.sum("mrr").alias("mrr")
    )
    cubed = cubed.select(*[F.coalesce(F.col(d), F.lit(ALL)).alias(d) for d in dims], "n", "churned", "at_risk", "mrr")
    grid = spark.range(1)
    for d, vals in dims.items():
        grid = grid.select("*", F.explode(F.array(*[F.lit(v) for v in [ALL, *vals]])).alias(d))
    joined = grid.drop("id").join(cubed, list(dims), "left")
    return joined.select(
        *dims,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned"),
        _rate_pct().alias("churn_rate_pct"),
        F.coalesce(F.col("at_risk"), F.lit(0)).cast("long").alias("at_risk_mrr"),
        F.coalesce(F.col("mrr"), F.lit(0)).cast("long").alias("total_mrr"),
    )


def account_risk_cutoffs_of(scored: DataFrame, **slicers) -> DataFrame:
    """What each possible cut of the risk score catches: accounts at or above it, their revenue and their churners."""
    scores = slice_accounts(scored, **slicers).groupBy(F.col("riskScore").alias("cut")).agg(
        F.count("*").alias("n"), F.sum("churned").alias("k"), F.coalesce(F.sum("mrr"), F.lit(0)).alias("mrr")
    )
    above = Window.orderBy(F.desc("cut"))  # one row for each score
    caught = [F.sum(c).over(above).alias(name) for c, name in (("n", "customers"), ("k", "churned"), ("mrr", "at_risk_mrr"))]
    sums = scores.select("cut", *caught, F.sum("k").over(Window.partitionBy()).alias("lost"))
    return sums.select(
        "cut", "customers", "churned", "at_risk_mrr",
        (F.lit(100.0) * F.col("churned") / F.col("customers")).alias("churn_rate_pct"),
        F.try_divide(F.lit(100.0) * F.col("churned"), F.col("lost")).alias("churn_caught_pct"),
    )


def recoverable_mrr_of(kpis: DataFrame, max_reduction: int = 40) -> DataFrame:
    """Recoverable high-risk MRR for each whole-percent churn reduction from 0 to ``max_reduction``."""
    at_risk = kpis.select("at_risk_mrr").scalar()
    steps = kpis.sparkSession.range(0, max_reduction + 1).select(F.col("id").cast("int").alias("reduction_pct"))
    return steps.select("reduction_pct", (at_risk * F.col("reduction_pct") / F.lit(100.0)).alias("recoverable_mrr"))


def export_dashboard(scored: DataFrame, target: str, **slicers) -> DataFrame:
    """Dashboard refresh: write the sliced accounts as CSV and every chart dataset as Parquet under ``target``.

    The scored accounts and the slice summary are written once, and all else is
    derived from them.  Returns the sliced accounts with their score and band.
    """
    spark = scored.sparkSession
    root = target.rstrip("/")
    scored.write.mode("overwrite").parquet(f"{root}/_scored")
    scored = spark.read.parquet(f"{root}/_scored")
    sliced = slice_accounts(scored, **slicers).select(*ACCOUNT_COLUMNS, "riskScore", "riskBand")
    (
        sliced.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{root}/accounts_export")
    )
    slice_summary(sliced).write.mode("overwrite").parquet(f"{root}/_slice_summary")
    summary = spark.read.parquet(f"{root}/_slice_summary")
    kpis = account_kpis_of(scored, **slicers)
    kpis.write.mode("overwrite").parquet(f"{root}/account_kpis")
    kpis = spark.read.parquet(f"{root}/account_kpis")
    datasets = {
        "monthly_churn_trend": monthly_churn_trend_of(summary),
        "monthly_at_risk_mrr": monthly_at_risk_mrr_of(summary),
        "contract_churn_mix": contract_churn_mix_of(summary),
        "segment_churn_rate": segment_churn_rate_of(summary),
        "region_churn_rate": region_churn_rate_of(summary),
        "risk_distribution": risk_distribution_of(summary),
        "cohort_table": cohort_table_of(summary),
        "auto_insight": auto_insight_of(summary, kpis),
    }
    write_parquet_tables(datasets, root)
    return sliced


# ---------------------------------------------------------------- registered queries


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_accounts(read_accounts(spark, accounts_path(data_dir)))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_summary(slice_accounts(_scored(spark, data_dir)))


def account_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and band of every dashboard account (each id once)."""
    return _scored(spark, data_dir).select("id", "riskScore", "riskBand")


def account_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in segment SMB on month-to-month contracts with at least 6 months of tenure."""
    sliced = slice_accounts(_scored(spark, data_dir), segment="SMB", contract="Month-to-month", min_tenure=6)
    return sliced.select(*ACCOUNT_COLUMNS)


def account_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline of the default slice: accounts, churned, churn rate, high-risk and total MRR,
    unsliced account count.
    """
    return account_kpis_of(_scored(spark, data_dir))


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of the default slice for each calendar month, zero for empty months."""
    return monthly_churn_trend_of(_summary(spark, data_dir))


def monthly_at_risk_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk MRR of the default slice for each calendar month, zero-filled."""
    return monthly_at_risk_mrr_of(_summary(spark, data_dir))


def contract_churn_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned accounts per contract type in the default slice, in domain order, zero-filled."""
    return contract_churn_mix_of(_summary(spark, data_dir))


def segment_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per customer segment in the default slice, in domain order, zero where empty."""
    return segment_churn_rate_of(_summary(spark, data_dir))


def region_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per sales region in the default slice, in domain order, zero where empty."""
    return region_churn_rate_of(_summary(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per risk band in the default slice, zero-filled."""
    return risk_distribution_of(_summary(spark, data_dir))


def cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, churned, MRR and churn rate per observed segment and contract in the default slice."""
    return cohort_table_of(_summary(spark, data_dir))


def churn_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default slice's churn rate labelled Healthy, Watchlist or Critical zone."""
    return churn_health_of(account_kpis(spark, data_dir))


def auto_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sentence insight on the default slice: riskiest segment and contract, churn, accounts and
    at-risk MRR.
    """
    return auto_insight_of(_summary(spark, data_dir), account_kpis(spark, data_dir))


def cohort_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts matching the free-text search ' SMB ONE '."""
    return search_cohorts(cohort_table(spark, data_dir), " SMB ONE ")


def sort_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts ordered by customers, descending, with their position."""
    return sort_cohorts(cohort_table(spark, data_dir), "customers", True)


def page_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 5 of 8 cohorts per page, after a blank search and the default sort."""
    return page_cohorts(cohort_table(spark, data_dir), page=5, size=8)


def dashboard_slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard headline for all 320 combinations of segment, contract, region and band slicer values."""
    return dashboard_slice_cube_of(_scored(spark, data_dir))


def account_risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where high risk could begin: accounts, revenue and churners caught at every cut of the risk score."""
    return account_risk_cutoffs_of(_scored(spark, data_dir))


def recoverable_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoverable high-risk MRR for each churn reduction from 0 to 40 percent."""
    return recoverable_mrr_of(account_kpis(spark, data_dir))


def account_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard refresh of the default slice: writes the account export file and every chart dataset;
    returns the exported rows.
    """
    return export_dashboard(_scored(spark, data_dir), run_dir(spark, "dashboard"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

SCORED_ACCOUNTS_CTE_SQL = """
once AS (SELECT DISTINCT * FROM accounts),
scored AS (
  SELECT *, CASE WHEN s < 30 THEN 'Low' WHEN s < 55 THEN 'Medium' ELSE 'High' END AS riskBand
  FROM (SELECT *, CAST(least(greatest(9
      + CASE contract WHEN 'Month-to-month' THEN 23 WHEN 'One year' THEN 6 ELSE 0 END
      + CASE WHEN coalesce(tenure, 0) < 12 THEN 12 ELSE 0 END
      + CASE segment WHEN 'SMB' THEN 4 WHEN 'Consumer' THEN 3 ELSE 0 END
      + CASE region WHEN 'South' THEN 2 WHEN 'West' THEN -1 ELSE 0 END, 2), 78) AS INTEGER) AS s FROM once)
),
sliced AS (SELECT * FROM scored WHERE coalesce(tenure, 0) >= 0)"""

_A = "WITH " + SCORED_ACCOUNTS_CTE_SQL

ACCOUNT_RISK_SCORES_SQL = _A + "\nSELECT id, s AS riskScore, riskBand FROM scored"

ACCOUNT_SLICE_SQL = _A + """
SELECT id, month, segment, contract, region, tenure, mrr, churned FROM scored
WHERE segment = 'SMB' AND contract = 'Month-to-month' AND coalesce(tenure, 0) >= 6"""

ACCOUNT_KPIS_SQL = _A + """
SELECT count(*) AS customers, coalesce(sum(churned), 0) AS churned,
  coalesce(100.0::DOUBLE * sum(churned) / nullif(count(*), 0), 0) AS churn_rate_pct,
  coalesce(sum(mrr) FILTER (s >= 55), 0) AS at_risk_mrr, coalesce(sum(mrr), 0) AS total_mrr,
  (SELECT count(*) FROM once) AS total_accounts
FROM sliced"""


def _dense_sql(name: str, values: list[str], measure: str) -> str:
    domain = " UNION ALL ".join(f"SELECT '{v}' AS {name}, {i + 1} AS {name}_ordinal" for i, v in enumerate(values))
    column = "riskBand" if name == "band" else name
    return _A + f""",
domain AS ({domain}),
g AS (SELECT {column} AS {name}, count(*) AS n, sum(churned) AS churned, sum(mrr) FILTER (s >= 55) AS at_risk
      FROM sliced GROUP BY 1)
SELECT d.{name}, d.{name}_ordinal, {measure} FROM domain d LEFT JOIN g USING ({name}) ORDER BY 2"""


_RATE_PCT = "coalesce(100.0::DOUBLE * g.churned / nullif(g.n, 0), 0) AS churn_rate_pct"
MONTHLY_CHURN_TREND_SQL = _dense_sql("month", MONTHS, _RATE_PCT)
MONTHLY_AT_RISK_MRR_SQL = _dense_sql("month", MONTHS, "coalesce(g.at_risk, 0) AS at_risk_mrr")
CONTRACT_CHURN_MIX_SQL = _dense_sql("contract", CONTRACTS, "coalesce(g.churned, 0) AS churned")
SEGMENT_CHURN_RATE_SQL = _dense_sql("segment", SEGMENTS, _RATE_PCT)
REGION_CHURN_RATE_SQL = _dense_sql("region", REGIONS, _RATE_PCT)
RISK_DISTRIBUTION_SQL = _dense_sql("band", RISK_BANDS, "coalesce(g.n, 0) AS accounts")

ACCOUNT_RISK_CUTOFFS_SQL = _A + """,
cuts AS (SELECT DISTINCT s AS cut FROM sliced)
SELECT cut, count(*) AS customers, sum(churned) AS churned, coalesce(sum(mrr), 0) AS at_risk_mrr,
  100.0::DOUBLE * sum(churned) / count(*) AS churn_rate_pct,
  100.0::DOUBLE * sum(churned) / nullif((SELECT sum(churned) FROM sliced), 0) AS churn_caught_pct
FROM cuts JOIN sliced ON s >= cut GROUP BY cut"""

COHORT_TABLE_CTE_SQL = SCORED_ACCOUNTS_CTE_SQL + """,
cohorts AS (
  SELECT segment, contract, count(*) AS customers, coalesce(sum(churned), 0) AS churned, coalesce(sum(mrr), 0) AS mrr,
    100.0::DOUBLE * sum(churned) / count(*) AS rate
  FROM sliced GROUP BY segment, contract
)"""

COHORT_TABLE_SQL = "WITH " + COHORT_TABLE_CTE_SQL + "\nSELECT * FROM cohorts"

CHURN_HEALTH_SQL = _A + """,
k AS (SELECT coalesce(100.0::DOUBLE * sum(churned) / nullif(count(*), 0), 0) AS r FROM sliced)
SELECT r AS churn_rate_pct, CASE WHEN r > 30 THEN 'Critical zone' WHEN r > 20 THEN 'Watchlist' ELSE 'Healthy' END AS health FROM k"""

COHORT_SEARCH_SQL = "WITH " + COHORT_TABLE_CTE_SQL + """
SELECT * FROM cohorts
WHERE contains(lower(coalesce(segment, 'null') || ' ' || coalesce(contract, 'null')), 'smb one')"""

SORT_COHORTS_SQL = "WITH " + COHORT_TABLE_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY customers DESC NULLS LAST, segment NULLS LAST, contract NULLS LAST) AS INTEGER)
  AS position, * FROM cohorts"""

PAGE_COHORTS_SQL = "WITH " + COHORT_TABLE_CTE_SQL + """,
ranked AS (SELECT CAST(row_number() OVER (ORDER BY customers DESC NULLS LAST, segment NULLS LAST, contract NULLS LAST)
             AS INTEGER) AS position, * FROM cohorts),
framed AS (SELECT *, count(*) OVER () AS total_rows,
             CAST(greatest(1, ceil(count(*) OVER () / 8)) AS INTEGER) AS total_pages FROM ranked),
shown AS (SELECT *, CAST(least(5, total_pages) AS INTEGER) AS page_shown FROM framed)
SELECT * FROM shown WHERE position BETWEEN (page_shown - 1) * 8 + 1 AND page_shown * 8"""

DASHBOARD_SLICE_CUBE_SQL = _A + """,
seg AS (SELECT unnest(['All', 'Enterprise', 'SMB', 'Consumer']) AS segment),
con AS (SELECT unnest(['All', 'Month-to-month', 'One year', 'Two year']) AS contract),
reg AS (SELECT unnest(['All', 'North', 'South', 'East', 'West']) AS region),
band AS (SELECT unnest(['All', 'Low', 'Medium', 'High']) AS band),
grid AS (SELECT * FROM seg, con, reg, band)
SELECT g.segment, g.contract, g.region, g.band, count(a.id) AS customers, coalesce(sum(a.churned), 0) AS churned,
  coalesce(100.0::DOUBLE * sum(a.churned) / nullif(count(a.id), 0), 0) AS churn_rate_pct,
  coalesce(sum(a.mrr) FILTER (a.s >= 55), 0) AS at_risk_mrr, coalesce(sum(a.mrr), 0) AS total_mrr
FROM grid g LEFT JOIN sliced a
  ON (g.segment = 'All' OR a.segment = g.segment) AND (g.contract = 'All' OR a.contract = g.contract)
 AND (g.region = 'All' OR a.region = g.region) AND (g.band = 'All' OR a.riskBand = g.band)
GROUP BY ALL"""

RECOVERABLE_MRR_SQL = _A + """
SELECT CAST(r AS INTEGER) AS reduction_pct, coalesce(sum(mrr) FILTER (s >= 55), 0) * r / 100.0 AS recoverable_mrr
FROM range(0, 41) t(r), sliced GROUP BY r"""

ACCOUNT_DASHBOARD_EXPORT_SQL = _A + """
SELECT id, month, segment, contract, region, tenure, mrr, churned, s AS riskScore, riskBand FROM sliced"""

AUTO_INSIGHT_SQL = _A + """,
seg AS (SELECT d.v, d.o, coalesce(100.0::DOUBLE * sum(s.churned) / nullif(count(s.id), 0), 0) AS r
        FROM (SELECT unnest(['Enterprise', 'SMB', 'Consumer']) AS v, unnest([1, 2, 3]) AS o) d
        LEFT JOIN sliced s ON s.segment = d.v GROUP BY d.v, d.o),
con AS (SELECT d.v, d.o, coalesce(100.0::DOUBLE * sum(s.churned) / nullif(count(s.id), 0), 0) AS r
        FROM (SELECT unnest(['Month-to-month', 'One year', 'Two year']) AS v, unnest([1, 2, 3]) AS o) d
        LEFT JOIN sliced s ON s.contract = d.v GROUP BY d.v, d.o),
ts AS (SELECT v, r FROM seg ORDER BY r DESC, o LIMIT 1),
tc AS (SELECT v, r FROM con ORDER BY r DESC, o LIMIT 1),
k AS (SELECT count(*) AS n, coalesce(100.0::DOUBLE * sum(churned) / nullif(count(*), 0), 0) AS r,
        coalesce(sum(mrr) FILTER (s >= 55), 0) AS m FROM sliced)
SELECT CASE WHEN k.n = 0 THEN 'No data available for selected filters. Reset filters to continue analysis.'
  ELSE 'Highest segment risk: ' || ts.v || ' (' || printf('%.1f', ts.r) || '%). Highest contract risk: ' || tc.v
    || ' (' || printf('%.1f', tc.r) || '%). Current filtered churn is ' || printf('%.1f', k.r) || '% across '
    || format('{:,}', k.n) || ' customers, with $' || format('{:,}', k.m) || ' at-risk MRR requiring proactive retention.'
  END AS insight
FROM k, ts, tc"""
