"""Histograms, correlations and approximate order statistics."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from churnlens.plans import audit, explore
from churnlens.plans.warehouse import current_of, screen_customers, star_of
from tests.helpers import extracts, row


def test_histogram_of_a_single_value_widens_the_range(spark):
    rows = [row(customerID=f"c{i}", MonthlyCharges="20.00", Churn="Yes") for i in range(3)]
    rows += [row(customerID="d", MonthlyCharges="10.00", Churn="No"), row(customerID="e", MonthlyCharges="40.00", Churn="No"),
             row(customerID="f", MonthlyCharges="25.00", Churn="maybe")]
    h = explore.histogram_by_class_of(current_of(screen_customers(extracts(spark, rows)))).collect()
    yes = [r for r in h if r.churn == "Yes"]
    assert len(yes) == 30 and sum(r.customers for r in yes) == 3
    assert abs(yes[0].bin_start - 19.5) < 1e-9 and abs(yes[-1].bin_end - 20.5) < 1e-9
    assert [r.bin for r in yes if r.customers] == [16]
    no = [r for r in h if r.churn == "No"]
    assert {r.bin: r.customers for r in no if r.customers} == {1: 1, 30: 1}
    assert {r.churn for r in h} == {"Yes", "No"}


def test_correlation_is_null_for_a_constant_or_too_few_rows(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.1)], "a double, b double, c double")
    got = {(r.var_a, r.var_b): r.corr for r in explore.correlations_of(df, ("a", "b", "c")).collect()}
    assert got[("b", "a")] is None and got[("c", "b")] is None
    assert 0.99 < got[("c", "a")] <= 1.0


def test_approximate_quartiles_are_input_values_within_rank_error(spark, mid_dir):
    fact = star_of(spark, mid_dir).fact
    values = sorted(float(r.monthly_charges) for r in fact.select("monthly_charges").where(F.col("monthly_charges").isNotNull()).collect())
    n = len(values)
    for r in audit.quartile_cuts_of(fact, exact=False).collect():
        q = r.quartile / 4
        assert r.monthly_charges_cut in set(values)
        lo = values.index(r.monthly_charges_cut)
        hi = n - 1 - values[::-1].index(r.monthly_charges_cut)
        assert any(abs((pos + 1) / n - q) <= 0.01 for pos in (lo, hi)) or lo / n <= q <= (hi + 1) / n


def test_approximate_median_rank_error(spark, mid_dir):
    got = explore.total_charges_median_approx(spark, mid_dir).first()
    parsed = [r.v for r in explore.current_customers(spark, mid_dir).select(explore.C.coerce_number("TotalCharges").alias("v")).collect()]
    present = sorted(v for v in parsed if v is not None)
    n = len(present)
    assert got.imputed_count == len(parsed) - n
    positions = [i for i, v in enumerate(present) if v == got.imputed_value]
    assert positions and min(abs(p - (n - 1) / 2) for p in positions) <= 0.005 * n


def test_quartiles_of_any_slicer_choice_are_close(spark, mid_dir):
    rows = star_of(spark, mid_dir).view(*audit.SLICERS).select(*audit.SLICERS, "monthly_charges").collect()
    found = audit.charge_quartiles_by_slicer(spark, mid_dir).collect()
    assert len(found) > 3 * 20
    for r in found:
        chosen = sorted(float(x.monthly_charges) for x in rows if all(r[c] is None or x[c] == r[c] for c in audit.SLICERS))
        assert len(chosen) == r.customers
        first, last = bisect_left(chosen, r.monthly_charges_cut) + 1, bisect_right(chosen, r.monthly_charges_cut)
        aim, off = r.customers * r.quartile / 4, 0.01 * r.customers + 1
        assert first <= last and first <= aim + off and last >= aim - off
