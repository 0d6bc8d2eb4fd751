"""Exploratory statistics of the current customers.

The exploration table is the current customer records (no acceptance rule)
with total charges parsed as numbers, missing ones imputed by the exact median,
a churn flag and right-closed tenure bins.  Every chart dataset is one
aggregation over it; the median is a scalar subquery and the per-class
histogram ranges a one-row-per-class aggregate joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import cleaning as C
from churnlens.functions.formatting import cents
from churnlens.plans.warehouse import CURRENT_CUSTOMERS_CTE_SQL, current_customers
from churnlens.schemas import EXPORT_COLUMNS
from churnlens.session import run_dir
from churnlens.sources.publish import write_parquet_tables

HISTOGRAM_BINS = 30


def exact_median(df: DataFrame, column: str, accuracy: int = 10_000) -> float | None:
    """The median of a column's non-null values, None if there are none.

    An approximate percentile on either side of the middle encloses it.  Only the
    few values in between are then counted and ranked, so no task gets to hold
    all distinct values, and the result is still exact.
    """
    value, margin = F.col(column), 4 / accuracy
    bounds = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    total, (low, high) = df.agg(F.count(value), F.coalesce(bounds, F.array(F.lit(None), F.lit(None)).cast("array<double>"))).first()
    if not total:
        return None
    below = df.where(value < low).count()
    counts = df.where(value.between(low, high)).groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select("v", (F.sum("n").over(Window.orderBy("v")) + below).alias("upto"))
    middles = [F.min(F.when(F.col("upto") >= rank, F.col("v"))) for rank in ((total + 1) // 2, total // 2 + 1)]
    lower, upper = ranked.agg(*middles).first()
    return (lower + upper) / 2


def exploration_table(current: DataFrame, approx_error: float | None = None) -> DataFrame:
    """Current records plus ``total_charges_num`` (imputed), ``churn_flag``, ``tenure_bin``, ``bin_ordinal``.

    The median is exact by default; ``approx_error`` switches to
    ``percentile_approx`` with that relative rank error.
    """
    parsed = current.withColumn("_tc", C.coerce_number("TotalCharges"))
    if approx_error is None:
        median = F.lit(exact_median(parsed, "_tc")).cast("double")
    else:
        median = parsed.agg(F.percentile_approx("_tc", 0.5, int(1.0 / approx_error) + 1).cast("double")).scalar()
    return with_flags(parsed, F.coalesce(F.col("_tc"), median).alias("total_charges_num"))


def with_flags(current: DataFrame, *more: Column) -> DataFrame:
    """Current records, the columns ``more``, and ``churn_flag``, ``tenure_bin`` and ``bin_ordinal``."""
    return current.select(
        *EXPORT_COLUMNS,
        *more,
        F.when(F.col("Churn") == "Yes", 1).otherwise(0).alias("churn_flag"),
        C.tenure_bin("tenure").alias("tenure_bin"),
        C.tenure_bin_ordinal("tenure").alias("bin_ordinal"),
    )


def eda_frame_of(table: DataFrame) -> DataFrame:
    return table.select(F.col("customerID").alias("customer_id"), "total_charges_num", "churn_flag", "tenure_bin", "bin_ordinal")


def dataset_profile_of(table: DataFrame) -> DataFrame:
    return table.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(EXPORT_COLUMNS) + 1).alias("column_count"),
        F.avg("churn_flag").alias("churn_rate"),
        F.coalesce(F.sum(F.when(F.col("Churn") == "Yes", F.col("MonthlyCharges"))), F.lit(0))
        .cast("decimal(18,2)")
        .alias("monthly_revenue_at_risk"),
    )


def value_distribution_of(table: DataFrame, column: str = "Churn", out: str = "churn") -> DataFrame:
    """Count and share of each non-null value; the share window runs over the small result."""
    g = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(out)).agg(F.count(F.lit(1)).alias("customers"))
    return g.select(
        out, F.col("customers").cast("long"), (F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("share")
    ).orderBy(F.desc("customers"), out)


def rate_by_category_of(table: DataFrame, column: str = "Contract") -> DataFrame:
    out = column.lower()
    g = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(out))
    return g.agg(
        F.sum("churn_flag").cast("long").alias("churned"),
        F.avg("churn_flag").alias("rate"),
        F.count(F.lit(1)).cast("long").alias("total"),
    ).orderBy("rate", out)


SEGMENT_COLUMNS = ("Contract", "InternetService", "PaymentMethod")


def revenue_at_risk_by_segments_of(current: DataFrame, columns: tuple[str, ...] = SEGMENT_COLUMNS) -> DataFrame:
    """Churners' monthly charges by each segment column, in one scan (one row per churner and column)."""
    churners = current.where(F.col("Churn") == "Yes")
    long = churners.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("segment_column"), F.col(c).alias("segment_value"), F.col("MonthlyCharges").alias("mc")
                    )
                    for c in columns
                ]
            )
        )
    ).where(F.col("segment_value").isNotNull())
    g = long.groupBy("segment_column", "segment_value").agg(
        F.coalesce(F.sum("mc"), F.lit(0)).cast("decimal(18,2)").alias("revenue_at_risk")
    )
    return g.orderBy("segment_column", "revenue_at_risk", "segment_value")


def rate_by_tenure_bin_of(table: DataFrame) -> DataFrame:
    g = table.where(F.col("tenure_bin").isNotNull()).groupBy("tenure_bin", "bin_ordinal")
    return g.agg(F.avg("churn_flag").alias("rate"), F.count(F.lit(1)).cast("long").alias("customers")).orderBy("bin_ordinal")


def histogram_by_class_of(current: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of monthly charges per churn class, each over its own range.

    Bins are computed in whole cents, so a value on a bin edge falls the same
    way everywhere; the largest value goes to the last bin.  Empty bins are kept.
    """
    rows = current.where(F.col("MonthlyCharges").isNotNull() & F.col("Churn").isin("No", "Yes")).select(
        F.col("Churn").alias("churn"), cents("MonthlyCharges").alias("x"), F.col("MonthlyCharges")
    )
    stats = rows.groupBy("churn").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), (F.sum("MonthlyCharges").cast("double") / F.count(F.lit(1))).alias("class_mean")
    )
    stats = stats.select(
        "churn",
        "class_mean",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 50).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 50).otherwise(F.col("hi")).alias("hi"),
    )
    binned = rows.join(F.broadcast(stats.select("churn", "lo", "hi")), "churn").select(
        "churn", F.least(F.lit(bins), F.floor(F.lit(bins) * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1).cast("int").alias("bin")
    )
    counts = binned.groupBy("churn", "bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lo, hi = F.col("lo") / F.lit(100.0), F.col("hi") / F.lit(100.0)
    width = (hi - lo) / F.lit(float(bins))
    return grid.join(counts, ["churn", "bin"], "left").select(
        "churn",
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        "class_mean",
    ).orderBy("churn", "bin")


CORRELATION_VARIABLES = ("tenure", "MonthlyCharges", "total_charges_num", "churn_flag", "SeniorCitizen")


def correlations_of(table: DataFrame, variables: tuple[str, ...] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of each pair below the diagonal, over rows where both are present.

    Null when fewer than two rows qualify or either variable is constant over
    them.  All pairs come from one aggregation.
    """
    pairs = [(variables[i], variables[j]) for i in range(len(variables)) for j in range(i)]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.covar_samp(x, y).alias(f"c{k}"), F.stddev_samp(x).alias(f"sx{k}"), F.stddev_samp(y).alias(f"sy{k}")]
    agg = table.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("var_a"),
            F.lit(b).alias("var_b"),
            F.try_divide(F.col(f"c{k}"), F.col(f"sx{k}") * F.col(f"sy{k}")).alias("corr"),
        )
        for k, (a, b) in enumerate(pairs)
    ]
    out = agg.select(F.inline(F.array(*rows)))
    return out.withColumn("corr", F.when(F.abs(F.col("corr")) <= 1, F.col("corr")).otherwise(F.signum(F.col("corr"))))


def churn_crosstab_of(current: DataFrame, column: str = "PaymentMethod") -> DataFrame:
    g = current.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("payment_method"))
    t = g.agg(
        F.count_if(F.col("Churn") == "No").cast("long").alias("no_count"),
        F.count_if(F.col("Churn") == "Yes").cast("long").alias("yes_count"),
    )
    return t.withColumn(
        "rate", F.try_divide(F.col("yes_count").cast("double"), (F.col("yes_count") + F.col("no_count")).cast("double"))
    ).orderBy(F.desc_nulls_last("rate"), "payment_method")


def rate_pivot_of(table: DataFrame, rows: str = "InternetService", cols: str = "OnlineSecurity") -> DataFrame:
    """Long-form pivot of the churn rate of internet customers; empty cells are absent."""
    sel = table.where(F.col(rows).isNotNull() & (F.col(rows) != "No") & F.col(cols).isNotNull())
    return sel.groupBy(F.col(rows).alias("internet_service"), F.col(cols).alias("online_security")).agg(
        F.avg("churn_flag").alias("churn_rate")
    )


# Headline metrics: (ordinal, metric, kind) with kind count, rate or money, in report order.
SUMMARY_METRICS = (
    (1, "Total Customers", "count"),
    (2, "Churned Customers", "count"),
    (3, "Churn Rate", "rate"),
    (4, "Monthly Revenue at Risk", "money"),
    (5, "Annual Revenue at Risk", "money"),
    (6, "Avg ARPU Churned", "money"),
    (7, "Avg ARPU Retained", "money"),
    (8, "Month-to-Month Churn Rate", "rate"),
    (9, "Two Year Churn Rate", "rate"),
    (10, "Fiber Optic Churn Rate", "rate"),
    (11, "Electronic Check Churn Rate", "rate"),
    (12, "Senior Citizen Churn Rate", "rate"),
)


def summary_stats_of(table: DataFrame) -> DataFrame:
    mc, flag = F.col("MonthlyCharges"), F.col("churn_flag")
    yes, no = F.col("Churn") == "Yes", F.col("Churn") == "No"
    at_risk = F.coalesce(F.sum(F.when(yes, mc)), F.lit(0)).cast("double")
    values = [
        F.count(F.lit(1)).cast("double"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("double"),
        F.avg(flag),
        at_risk,
        at_risk * 12,
        (F.sum(F.when(yes, mc)).cast("double") / F.count(F.when(yes, mc))),
        (F.sum(F.when(no, mc)).cast("double") / F.count(F.when(no, mc))),
        F.avg(F.when(F.col("Contract") == "Month-to-month", flag)),
        F.avg(F.when(F.col("Contract") == "Two year", flag)),
        F.avg(F.when(F.col("InternetService") == "Fiber optic", flag)),
        F.avg(F.when(F.col("PaymentMethod") == "Electronic check", flag)),
        F.avg(F.when(F.col("SeniorCitizen") == 1, flag)),
    ]
    agg = table.agg(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    rows = [
        F.struct(F.lit(o).alias("ordinal"), F.lit(m).alias("metric"), F.col(f"v{o - 1}").cast("double").alias("value"))
        for o, m, _ in SUMMARY_METRICS
    ]
    return agg.select(F.inline(F.array(*rows))).orderBy("ordinal")


def _summary_text(value: Column, kind: Column) -> Column:
    money = F.concat(F.lit("$"), F.format_number(F.round(value, 2), 2))
    rate = F.concat(F.format_string("%.2f", value * 100), F.lit("%"))
    return (
        F.when(kind == "count", F.format_string("%d", value.cast("long")))
        .when(value.isNull() & (kind == "rate"), F.lit("nan%"))
        .when(value.isNull(), F.lit("$nan"))
        .when(kind == "rate", rate)
        .otherwise(money)
    )


def summary_lines_of(stats: DataFrame) -> DataFrame:
    """The twelve metrics as labelled text lines: plain counts, '26.54%' rates, '$1,669,570.20' money."""
    kinds = stats.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(o).alias("ordinal"), F.lit(k).alias("kind")) for o, _, k in SUMMARY_METRICS]))
    )
    joined = stats.join(F.broadcast(kinds), "ordinal")
    return joined.select(
        F.col("ordinal").cast("int"), F.col("metric").alias("label"), _summary_text(F.col("value"), F.col("kind")).alias("value")
    ).orderBy("ordinal")


def write_summary_csv(lines: DataFrame, path: str) -> None:
    """One CSV file: header ',Value', then 'label,value' per line in ordinal order."""
    (
        lines.orderBy("ordinal")
        .select(F.col("label").alias(""), F.col("value").alias("Value"))
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .csv(path)
    )


def eda_report_of(spark: SparkSession, current: DataFrame, target: str) -> DataFrame:
    """Write the eight chart datasets and the summary file; return the summary lines."""
    root = target.rstrip("/")
    exploration_table(current).write.mode("overwrite").parquet(f"{root}/_exploration")
    table = spark.read.parquet(f"{root}/_exploration")
    datasets = {
        "churn_value_distribution": value_distribution_of(table),
        "rate_by_category": rate_by_category_of(table),
        "revenue_at_risk_by_segments": revenue_at_risk_by_segments_of(table),
        "rate_by_tenure_bin": rate_by_tenure_bin_of(table),
        "monthly_charge_histograms": histogram_by_class_of(table),
        "churn_correlations": correlations_of(table),
        "payment_churn_crosstab": churn_crosstab_of(table),
        "internet_security_rate_pivot": rate_pivot_of(table),
    }
    write_parquet_tables(datasets, root)
    lines = summary_lines_of(summary_stats_of(table))
    lines.write.mode("overwrite").parquet(f"{root}/_summary_lines")
    lines = spark.read.parquet(f"{root}/_summary_lines")
    write_summary_csv(lines, f"{root}/summary_csv")
    return lines


# ---------------------------------------------------------------- registered queries


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration_table(current_customers(spark, data_dir))


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration table without total charges, so that nothing waits for their median."""
    return with_flags(current_customers(spark, data_dir))


def eda_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration table: total charges parsed and imputed by the exact median, churn flag and
    right-closed tenure bins.
    """
    return eda_frame_of(_table(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, churn rate and monthly revenue at risk of the exploration table."""
    return dataset_profile_of(_flags(spark, data_dir))


def churn_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each raw churn label among current customers."""
    return value_distribution_of(current_customers(spark, data_dir))


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned count, churn rate and total per contract value of the exploration table, lowest rate first."""
    return rate_by_category_of(_flags(spark, data_dir))


def revenue_at_risk_by_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners' monthly charges by contract, by internet service and by payment method, each ascending."""
    return revenue_at_risk_by_segments_of(current_customers(spark, data_dir))


def rate_by_tenure_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customers per right-closed tenure bin of the exploration table."""
    return rate_by_tenure_bin_of(_flags(spark, data_dir))


def monthly_charge_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin monthly-charge histograms of churned and retained customers, each over its own range,
    with class means.
    """
    return histogram_by_class_of(current_customers(spark, data_dir))


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of tenure, monthly charges, imputed total charges, churn flag and senior
    flag (ten pairs).
    """
    return correlations_of(_table(spark, data_dir))


def payment_churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and retained counts per payment method with the churn rate, highest first."""
    return churn_crosstab_of(current_customers(spark, data_dir))


def internet_security_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of internet customers per internet service and online security value (long form)."""
    return rate_pivot_of(_flags(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve headline exploration metrics as numbers."""
    return summary_stats_of(_flags(spark, data_dir))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole exploration run: writes the eight chart datasets and the twelve-line summary file; returns
    the summary lines.
    """
    return eda_report_of(spark, current_customers(spark, data_dir), run_dir(spark, "eda"))


def total_charges_median_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.005) -> DataFrame:
    """Approximate median of parsed total charges (rank error within ``rank_error`` × n) and how many
    are missing.
    """
    parsed = current_customers(spark, data_dir).select(C.coerce_number("TotalCharges").alias("v"))
    accuracy = int(1.0 / rank_error) * 4
    return parsed.agg(
        F.count_if(F.col("v").isNull()).cast("long").alias("imputed_count"),
        F.percentile_approx("v", 0.5, accuracy).cast("double").alias("imputed_value"),
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

EXPLORATION_CTE_SQL = CURRENT_CUSTOMERS_CTE_SQL + """,
parsed AS (SELECT *, CASE WHEN isnan(TRY_CAST(trim(TotalCharges, ' ') AS DOUBLE)) THEN NULL
                         ELSE TRY_CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS tc FROM current_customers),
med AS (SELECT median(tc) AS m FROM parsed),
exploration AS (
  SELECT parsed.* EXCLUDE (tc), coalesce(tc, m) AS total_charges_num,
    CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12 Mo' WHEN tenure > 12 AND tenure <= 24 THEN '13-24 Mo'
         WHEN tenure > 24 AND tenure <= 48 THEN '25-48 Mo' WHEN tenure > 48 AND tenure <= 72 THEN '49-72 Mo' END AS tenure_bin,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN 1 WHEN tenure > 12 AND tenure <= 24 THEN 2
         WHEN tenure > 24 AND tenure <= 48 THEN 3 WHEN tenure > 48 AND tenure <= 72 THEN 4 END AS bin_ordinal
  FROM parsed, med
)"""

_E = "WITH " + EXPLORATION_CTE_SQL

EDA_FRAME_SQL = _E + "\nSELECT customerID AS customer_id, total_charges_num, churn_flag, tenure_bin, bin_ordinal FROM exploration"

DATASET_PROFILE_SQL = _E + """
SELECT count(*) AS row_count, 22 AS column_count, avg(churn_flag) AS churn_rate,
  coalesce(sum(MonthlyCharges) FILTER (Churn = 'Yes'), 0) AS monthly_revenue_at_risk FROM exploration"""

CHURN_VALUE_DISTRIBUTION_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + """
SELECT Churn AS churn, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM current_customers WHERE Churn IS NOT NULL GROUP BY Churn"""

RATE_BY_CATEGORY_SQL = _E + """
SELECT Contract AS contract, sum(churn_flag) AS churned, avg(churn_flag) AS rate, count(*) AS total
FROM exploration WHERE Contract IS NOT NULL GROUP BY Contract"""

REVENUE_AT_RISK_BY_SEGMENTS_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + """,
ch AS (SELECT * FROM current_customers WHERE Churn = 'Yes')
SELECT 'Contract' AS segment_column, Contract AS segment_value, coalesce(sum(MonthlyCharges), 0) AS revenue_at_risk
  FROM ch WHERE Contract IS NOT NULL GROUP BY 2
UNION ALL SELECT 'InternetService', InternetService, coalesce(sum(MonthlyCharges), 0) FROM ch WHERE InternetService IS NOT NULL GROUP BY 2
UNION ALL SELECT 'PaymentMethod', PaymentMethod, coalesce(sum(MonthlyCharges), 0) FROM ch WHERE PaymentMethod IS NOT NULL GROUP BY 2"""

RATE_BY_TENURE_BIN_SQL = _E + """
SELECT tenure_bin, bin_ordinal, avg(churn_flag) AS rate, count(*) AS customers
FROM exploration WHERE tenure_bin IS NOT NULL GROUP BY ALL"""

MONTHLY_CHARGE_HISTOGRAMS_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + """,
r AS (SELECT Churn AS churn, CAST(round(MonthlyCharges * 100) AS BIGINT) AS x, MonthlyCharges FROM current_customers
      WHERE MonthlyCharges IS NOT NULL AND Churn IN ('No', 'Yes')),
s0 AS (SELECT churn, min(x) AS lo, max(x) AS hi, avg(MonthlyCharges)::DOUBLE AS class_mean FROM r GROUP BY churn),
s AS (SELECT churn, class_mean, CASE WHEN lo = hi THEN lo - 50 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 50 ELSE hi END AS hi FROM s0),
b AS (SELECT r.churn, least(30, (30 * (r.x - s.lo)) // (s.hi - s.lo) + 1) AS bin FROM r JOIN s USING (churn)),
c AS (SELECT churn, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT s.*, bin FROM s, range(1, 31) t(bin))
SELECT g.churn, CAST(g.bin AS INTEGER) AS bin,
  g.lo / 100.0::DOUBLE + (g.bin - 1) * ((g.hi / 100.0::DOUBLE - g.lo / 100.0::DOUBLE) / 30.0) AS bin_start,
  g.lo / 100.0::DOUBLE + g.bin * ((g.hi / 100.0::DOUBLE - g.lo / 100.0::DOUBLE) / 30.0) AS bin_end,
  coalesce(c.n, 0) AS customers, g.class_mean
FROM g LEFT JOIN c USING (churn, bin)"""


def _corr_sql(a: str, b: str) -> str:
    f = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return f"""SELECT '{a}' AS var_a, '{b}' AS var_b,
  CASE WHEN count(*) FILTER ({f}) < 2 OR stddev_samp({a}) FILTER ({f}) = 0 OR stddev_samp({b}) FILTER ({f}) = 0 THEN NULL
       ELSE corr({a}, {b}) FILTER ({f}) END AS corr FROM exploration"""


CHURN_CORRELATIONS_SQL = _E + "\n" + "\nUNION ALL ".join(
    _corr_sql(CORRELATION_VARIABLES[i], CORRELATION_VARIABLES[j])
    for i in range(len(CORRELATION_VARIABLES))
    for j in range(i)
)

PAYMENT_CHURN_CROSSTAB_SQL = "WITH " + CURRENT_CUSTOMERS_CTE_SQL + """
SELECT PaymentMethod AS payment_method, count_if(Churn = 'No') AS no_count, count_if(Churn = 'Yes') AS yes_count,
  count_if(Churn = 'Yes') / nullif(count_if(Churn = 'Yes') + count_if(Churn = 'No'), 0) AS rate
FROM current_customers WHERE PaymentMethod IS NOT NULL GROUP BY 1"""

INTERNET_SECURITY_RATE_PIVOT_SQL = _E + """
SELECT InternetService AS internet_service, OnlineSecurity AS online_security, avg(churn_flag) AS churn_rate
FROM exploration WHERE InternetService IS NOT NULL AND InternetService <> 'No' AND OnlineSecurity IS NOT NULL GROUP BY ALL"""

SUMMARY_STATS_SQL = _E + """,
a AS (SELECT count(*)::DOUBLE AS v1, coalesce(sum(churn_flag), 0)::DOUBLE AS v2, avg(churn_flag) AS v3,
        coalesce(sum(MonthlyCharges) FILTER (Churn = 'Yes'), 0)::DOUBLE AS v4,
        avg(MonthlyCharges) FILTER (Churn = 'Yes') AS v6, avg(MonthlyCharges) FILTER (Churn = 'No') AS v7,
        avg(churn_flag) FILTER (Contract = 'Month-to-month') AS v8, avg(churn_flag) FILTER (Contract = 'Two year') AS v9,
        avg(churn_flag) FILTER (InternetService = 'Fiber optic') AS v10,
        avg(churn_flag) FILTER (PaymentMethod = 'Electronic check') AS v11, avg(churn_flag) FILTER (SeniorCitizen = 1) AS v12
      FROM exploration)
SELECT 1 AS ordinal, 'Total Customers' AS metric, v1 AS value FROM a
UNION ALL SELECT 2, 'Churned Customers', v2 FROM a UNION ALL SELECT 3, 'Churn Rate', v3 FROM a
UNION ALL SELECT 4, 'Monthly Revenue at Risk', v4 FROM a UNION ALL SELECT 5, 'Annual Revenue at Risk', v4 * 12 FROM a
UNION ALL SELECT 6, 'Avg ARPU Churned', v6 FROM a UNION ALL SELECT 7, 'Avg ARPU Retained', v7 FROM a
UNION ALL SELECT 8, 'Month-to-Month Churn Rate', v8 FROM a UNION ALL SELECT 9, 'Two Year Churn Rate', v9 FROM a
UNION ALL SELECT 10, 'Fiber Optic Churn Rate', v10 FROM a UNION ALL SELECT 11, 'Electronic Check Churn Rate', v11 FROM a
UNION ALL SELECT 12, 'Senior Citizen Churn Rate', v12 FROM a"""

EDA_REPORT_SQL = "WITH " + SUMMARY_STATS_SQL[len("WITH "):].replace(
    "\nSELECT 1 AS ordinal", ",\nm AS (SELECT 1 AS ordinal", 1
) + """),
k AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]) AS ordinal,
             unnest(['count', 'count', 'rate', 'money', 'money', 'money', 'money', 'rate', 'rate', 'rate', 'rate', 'rate']) AS kind)
SELECT m.ordinal, m.metric AS label,
  CASE WHEN kind = 'count' THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
       WHEN value IS NULL AND kind = 'rate' THEN 'nan%'
       WHEN value IS NULL THEN '$nan'
       WHEN kind = 'rate' THEN printf('%.2f%%', value * 100)
       ELSE '$' || format('{:,.2f}', round(value, 2)) END AS value
FROM m JOIN k USING (ordinal)"""
