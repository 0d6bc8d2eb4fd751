"""Surrogate keys and filter-override measures against brute-force results."""

import random

from pyspark.sql import functions as F

from churnlens.operators.keys import with_dense_keys
from churnlens.operators.measures import Measure, evaluate, part


def test_dense_keys_are_global_ranks_whatever_the_partitioning(spark):
    rng = random.Random(1)
    values = sorted({(rng.choice(["a", "b", "B", None]), rng.randrange(50)) for _ in range(300)},
                    key=lambda t: (t[0] is None, t[0] or "", t[1]))
    want = {v: i + 10 for i, v in enumerate(values)}
    df = spark.createDataFrame(values, "s string, n int")
    for shaped in (df, df.repartition(5), df.coalesce(1)):
        got = {(r.s, r.n): r.k for r in with_dense_keys(shaped, ["s", "n"], "k", start=10).collect()}
        assert got == want


ROWS = [
    # contract, gender, churn_flag, charge
    ("Month-to-month", "F", 1, 10.0),
    ("Month-to-month", "M", 0, 20.0),
    ("Month-to-month", "F", 1, 30.0),
    ("One year", "F", 0, 40.0),
    ("One year", "M", 1, 50.0),
    ("Two year", "M", 0, 60.0),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, "contract_type string, gender string, churn_flag int, monthly_charges double")


def _rate(rows, **eq):
    sel = [r for r in rows if all({"contract_type": r[0], "gender": r[1]}[k] == v for k, v in eq.items())]
    return (sum(r[2] for r in sel) / len(sel)) if sel else 0.0


MTM = Measure(
    "mtm_rate",
    {
        "mtm_n": part("count", contract_type=lambda c: c == "Month-to-month"),
        "mtm_k": part("count", contract_type=lambda c: c == "Month-to-month", churn_flag=lambda c: c == 1),
    },
    lambda p: F.coalesce(F.try_divide(p["mtm_k"], p["mtm_n"]), F.lit(0.0)),
)
RATE = Measure(
    "rate",
    {"n": part("count"), "k": part("count", churn_flag=lambda c: c == 1)},
    lambda p: F.coalesce(F.try_divide(p["k"], p["n"]), F.lit(0.0)),
)
OVERALL = Measure(
    "overall",
    {"all_n": part("count", clear_all=True), "all_k": part("count", clear_all=True, churn_flag=lambda c: c == 1)},
    lambda p: F.try_divide(p["all_k"], p["all_n"]),
)


def test_override_replaces_grouping_and_clashing_slicer(spark):
    got = {r.contract_type: r.mtm_rate for r in evaluate(_frame(spark), [MTM], ["contract_type"]).collect()}
    assert got == {c: _rate(ROWS, contract_type="Month-to-month") for c in got}
    sliced = evaluate(_frame(spark), [MTM], ["contract_type"], {"contract_type": lambda c: c == "Two year"}).collect()
    assert [(r.contract_type, r.mtm_rate) for r in sliced] == [("Two year", _rate(ROWS, contract_type="Month-to-month"))]


def test_other_slicers_still_apply_and_clear_all_ignores_them(spark):
    out = evaluate(_frame(spark), [MTM, RATE, OVERALL], ["contract_type"], {"gender": lambda c: c == "F"})
    got = {r.contract_type: (r.mtm_rate, r.rate, r.overall) for r in out.collect()}
    assert set(got) == {"Month-to-month", "One year"}
    for contract, (mtm, rate, overall) in got.items():
        assert mtm == _rate(ROWS, contract_type="Month-to-month", gender="F")
        assert rate == _rate(ROWS, contract_type=contract, gender="F")
        assert overall == _rate(ROWS)


def test_one_row_without_grouping_even_when_empty(spark):
    out = evaluate(_frame(spark), [RATE, MTM], (), {"gender": lambda c: c == "nobody"}).collect()
    assert len(out) == 1 and out[0].rate == 0.0 and out[0].mtm_rate == 0.0


def test_versions_fold_the_same_in_parts_and_at_once(spark):
    from churnlens.operators.versions import merge_version_states, resolve_versions, version_state

    rows = [(f"k{i % 37}", i % 5, i, f"v{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, b long, v string")
    cols = ["k", "t", "b", "v"]
    old, new = df.where("b < 200"), df.where("b >= 200")
    prev, batch = version_state(old, "k", ["t", "b"], cols), version_state(new, "k", ["t", "b"], cols)
    want = resolve_versions(version_state(df, "k", ["t", "b"], cols), "k").collect()
    assert sorted(resolve_versions(merge_version_states(prev, batch, key="k"), "k").collect()) == sorted(want)
