"""The report under page slicers: hand-counted customers, whichever way a visual is built."""

import pytest

from churnlens.plans import measures, reports
from churnlens.plans.warehouse import full_load
from churnlens.session import run_dir
from tests.helpers import extracts, row


@pytest.fixture(scope="module")
def star(spark):
    def customers(name, count, **values):
        return [row(customerID=f"{name}{i}", **values) for i in range(count)]

    rows = (
        customers("a", 3, gender="Female", Churn="Yes", MonthlyCharges=100)
        + customers("b", 1, gender="Female", Contract="Two year", MonthlyCharges=100)
        + customers("c", 4, gender="Male", Churn="Yes", MonthlyCharges=50)
        + customers("d", 2, gender="Male", PaymentMethod="Mailed check", InternetService="No", MonthlyCharges=200)
    )
    loaded = full_load(spark, extracts(spark, rows), run_dir(spark, "test-report")).star
    return reports.with_cube(loaded, run_dir(spark, "test-report-cube"))


def test_visuals_agree_under_one_slicer(star):
    visuals = reports.report_datasets(star, {"gender": ("Female",)})
    rows = {name: visuals[name]().collect() for name in visuals if name.startswith("overview/")}
    cards = rows["overview/overview_cards"][0]
    assert (cards.total_customers, cards.churn_rate_fmt, cards.monthly_revenue_at_risk) == (4, "75.00%", 300)
    assert sum(r.total_retained + r.total_churned for r in rows["overview/retained_vs_churned"]) == 4
    assert {r.contract_type: r.monthly_revenue_at_risk for r in rows["overview/contract_risk_share"]} == {"Month-to-month": 300, "Two year": None}
    assert [(r.tenure_months, r.churn_rate) for r in rows["overview/tenure_rate_curve"]] == [(10, 0.75)]
    assert rows["overview/captions"][0].kpi_subtitle.endswith("| 4 customers analysed")
    assert sum(r.customers for r in visuals["revenue/clv_histogram"]().collect()) == 4
    assert visuals["actions/churn_reduction_savings"]().first().monthly_saving == pytest.approx(30)


def test_shares_still_compare_with_all_customers(star):
    visuals = reports.report_datasets(star, {"gender": ("Female",)})
    total = 4 * 100 + 4 * 50 + 2 * 200
    shares = {r.contract_type: r.revenue_at_risk_share for r in visuals["actions/priority_segments"]().collect()}
    assert shares == pytest.approx({"Month-to-month": 300 / total, "Two year": 0})


def test_a_measure_replaces_the_slicer_on_its_own_column(star):
    auto = reports.autopay_comparison_of(star, {"is_auto_pay": lambda c: c}).first()
    assert auto.manual_pay_churn_rate == pytest.approx(0.7)


def test_the_shared_aggregate_gives_what_the_customers_give(star):
    plain = star.restrict(star.fact)
    for slicers in ({}, {"gender": ("Male",), "contract_type": ("Month-to-month",)}, {"gender": ("nobody",)}):
        summed, direct = (reports.report_datasets(s, slicers) for s in (star, plain))
        for name in ("overview/overview_cards", "drivers/driver_comparison", "drivers/addon_impact", "measures/revenue", "overview/captions"):
            assert summed[name]().collect() == direct[name]().collect(), (name, slicers)


def test_contract_wins_over_service_in_the_title(star):
    both = measures.captions_of(star, {"internet_service": ("DSL",), "contract_type": ("Two year", "Month-to-month")}).first()
    assert both.selected_segment_title == "Contract: Multiple"
    assert measures.captions_of(star, {"internet_service": ("DSL",)}).first().selected_segment_title == "Service: DSL"
