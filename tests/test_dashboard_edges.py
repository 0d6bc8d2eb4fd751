"""Account scorecard, slicers and dashboard charts on hand-built accounts (all invented for the test)."""

from pyspark.sql import functions as F

from churnlens.plans import dashboard as D

ACCOUNTS = [
    (1, "Jan", "SMB", "Month-to-month", "South", 3, 100, 1),
    (1, "Jan", "SMB", "Month-to-month", "South", 3, 100, 1),  # copy of id 1
    (2, "Feb", "smb", "One year", "West", None, None, 0),
    (3, "Mar", "Enterprise", "Two year", "North", 40, 300, 0),
    (4, None, " Consumer", "month-to-month", "west", -2, 50, 1),
    (5, "Dec", "Consumer", "One year", "East", 12, 70, 1),
]


def _scored(spark):
    df = spark.createDataFrame(ACCOUNTS, "id bigint, month string, segment string, contract string, region string, tenure int, mrr bigint, churned int")
    return D.scored_accounts(df)


def test_scorecard_and_bands(spark):
    got = {r.id: (r.riskScore, r.riskBand) for r in _scored(spark).collect()}
    assert got == {1: (50, "Medium"), 2: (26, "Low"), 3: (9, "Low"), 4: (21, "Low"), 5: (18, "Low")}


def test_default_slice_drops_negative_tenure_and_counts_ids_once(spark):
    k = D.account_kpis_of(_scored(spark)).first()
    assert (k.customers, k.churned, k.total_mrr, k.total_accounts, k.at_risk_mrr) == (4, 2, 470, 5, 0)
    assert k.churn_rate_pct == 50.0


def test_empty_slice_is_dense_zero_and_has_the_no_data_insight(spark):
    sliced = D.slice_accounts(_scored(spark), segment="Enterprise", band="High")
    summary = D.slice_summary(sliced)
    trend = D.monthly_churn_trend_of(summary).collect()
    assert [r.month for r in trend] == D.MONTHS and all(r.churn_rate_pct == 0.0 for r in trend)
    assert [r.accounts for r in D.risk_distribution_of(summary).collect()] == [0, 0, 0]
    kpis = D.account_kpis_of(_scored(spark), segment="Enterprise", band="High")
    assert D.auto_insight_of(summary, kpis).first().insight == D.NO_DATA
    assert D.cohort_table_of(summary).count() == 0


def test_insight_text(spark):
    scored = _scored(spark)
    summary = D.slice_summary(D.slice_accounts(scored))
    text = D.auto_insight_of(summary, D.account_kpis_of(scored)).first().insight
    assert text == ("Highest segment risk: SMB (100.0%). Highest contract risk: Month-to-month (100.0%). "
                    "Current filtered churn is 50.0% across 4 customers, with $0 at-risk MRR requiring proactive retention.")


def test_search_sort_and_page_clamp(spark):
    cohorts = D.cohort_table_of(D.slice_summary(D.slice_accounts(_scored(spark))))
    found = D.search_cohorts(cohorts, "  smb MONTH ").collect()
    assert [(r.segment, r.contract) for r in found] == [("SMB", "Month-to-month")]
    assert D.search_cohorts(cohorts, "%").count() == 0
    ordered = D.sort_cohorts(cohorts, "segment", descending=False).collect()
    assert [r.segment for r in ordered] == ["Consumer", "Enterprise", "SMB", "smb"]
    page = D.page_cohorts(cohorts, page=9, size=3).collect()
    assert {r.page_shown for r in page} == {2} and {r.total_pages for r in page} == {2} and len(page) == 1


def test_slice_cube_all_row_equals_kpis(spark):
    cube = D.dashboard_slice_cube_of(_scored(spark))
    assert cube.count() == 320
    row = cube.where((F.col("segment") == "All") & (F.col("contract") == "All") & (F.col("region") == "All") & (F.col("band") == "All")).first()
    k = D.account_kpis_of(_scored(spark)).first()
    assert (row.customers, row.churned, row.total_mrr) == (k.customers, k.churned, k.total_mrr)


def test_export_file_keeps_text_exactly(spark):
    from churnlens.session import run_dir

    target = run_dir(spark, "test-dashboard")
    rows = D.export_dashboard(_scored(spark), target).collect()
    assert len(rows) == 4
    back = spark.read.option("header", True).csv(f"{target}/accounts_export")
    assert back.columns == ["id", "month", "segment", "contract", "region", "tenure", "mrr", "churned", "riskScore", "riskBand"]
    assert back.count() == 4
    assert {r.segment for r in back.collect()} >= {"SMB", "smb"}
    for name in ("account_kpis", "monthly_churn_trend", "cohort_table", "auto_insight", "risk_distribution"):
        assert spark.read.parquet(f"{target}/{name}").count() >= 1
