"""Physical plans (broadcast joins, pushed filters, no Python UDFs) and result ordering."""

import pytest
from pyspark.sql import functions as F

from churnlens.plans import analytics, dashboard, measures, propensity, reports
from churnlens.plans.warehouse import star_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_joins_broadcast_and_no_python_udfs(spark, small_dir):
    star = star_of(spark, small_dir)
    for df in (analytics.churn_by_contract_of(star), reports.churn_heatmap_of(star), reports.driver_comparison_of(star)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
    for df in (
        analytics.churn_by_contract_of(star),
        measures.measures_risk_of(star),
        measures.measures_vs_overall_of(star),
        reports.risk_score_matrix_of(star),
        dashboard.dashboard_slice_cube(spark, small_dir),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_slicer_filters_reach_the_dimension_scan(spark, small_dir):
    plan = _plan(reports.overview_cards_of(star_of(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(gender), In(gender, [Female])" in plan or "EqualTo(gender,Female)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(analytics.rolling_churn_trend_of(star_of(spark, small_dir)))
    assert "ReadSchema: struct<tenure_months:int,churn_flag:smallint>" in plan


def test_orders(spark, mid_dir):
    star = star_of(spark, mid_dir)
    rows = analytics.churn_by_contract_of(star).collect()
    assert [(-r.churn_rate_pct, r.contract_type) for r in rows] == sorted((-r.churn_rate_pct, r.contract_type) for r in rows)
    top = analytics.high_value_churners_of(star).collect()
    assert len(top) == 50 and [(-r.monthly_charges, r.customer_id) for r in top] == sorted((-r.monthly_charges, r.customer_id) for r in top)
    trend = analytics.rolling_churn_trend_of(star).collect()
    assert [r.tenure_months for r in trend] == sorted(r.tenure_months for r in trend)
    bands = [r.tenure_band for r in analytics.churn_by_tenure_band_of(star).collect()]
    assert bands[0] == "49-72 Mo" or bands[:3] == ["0-12 Mo", "13-24 Mo", "25-48 Mo"]
    ranked = reports.priority_segments_of(star).orderBy("priority_rank").collect()
    assert ranked[0].priority_rank == 1
    for a, b in zip(ranked, ranked[1:]):
        assert a.revenue_at_risk_share >= b.revenue_at_risk_share
        assert b.priority_rank == (a.priority_rank if a.revenue_at_risk_share == b.revenue_at_risk_share else ranked.index(b) + 1)
    sorted_cohorts = dashboard.sort_cohorts_query(spark, mid_dir).orderBy("position").collect()
    assert [r.customers for r in sorted_cohorts] == sorted((r.customers for r in sorted_cohorts), reverse=True)


@pytest.mark.parametrize("shape", ["as_is", "repartitioned"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, shape):
    star = star_of(spark, small_dir)
    if shape == "repartitioned":
        star = star.restrict(star.fact.repartition(13, "customer_id"))
    got = analytics.churn_by_payment_of(star).collect()
    want = analytics.churn_by_payment_of(star_of(spark, small_dir)).collect()
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_propensity_holdout_quality_and_repeatability(spark, data_root, folder):
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    star = star_of(spark, str(data_root / folder))
    features = propensity.feature_frame(star)
    model = propensity.train_propensity(features)
    scores = propensity.score_propensity(model, features)
    q = propensity.holdout_quality(scores).first()
    assert q.auc >= 0.70 and abs(q.calibration_gap) <= 0.03
    again = propensity.score_propensity(propensity.train_propensity(features), features)
    diff = scores.alias("a").join(again.alias("b"), "customer_id").agg(
        F.max(F.abs(F.col("a.churn_probability") - F.col("b.churn_probability")))
    ).first()[0]
    assert diff < 1e-9
    assert scores.count() == star.fact.count()
    assert scores.where(~F.col("churn_probability").between(0, 1)).count() == 0


def test_role_view_matches_role_kpis(spark, data_root, small_dir):
    from churnlens.sources.extracts import read_access_grants

    star = star_of(spark, small_dir)
    grants = read_access_grants(spark, f"{small_dir}/access_grants.parquet")
    kpis = {r.role: r.customers for r in reports.role_view_kpis_of(star, grants).collect()}
    for role, n in kpis.items():
        assert reports.role_view(star, grants, role).fact.count() == n
    assert star.fact.where(reports.cohort_filter("churned")).count() + star.fact.where(reports.cohort_filter("retained")).count() == star.fact.count()
