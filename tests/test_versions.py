"""Current-version resolution: newest export wins, copies count once, ties of different rows conflict."""

import random

from pyspark.sql import functions as F

from churnlens.operators.versions import duplicate_profile
from churnlens.plans.warehouse import current_of, quarantine_of, screen_customers
from churnlens.schemas import EXTRACT_COLUMNS
from tests.helpers import extracts, row, ts


def _brute_force(rows):
    by_id = {}
    for r in set(rows):
        by_id.setdefault(r[0], []).append(r)
    out = {}
    for cid, rs in by_id.items():
        top = max((r[-2], r[-1]) for r in rs)
        tied = {r for r in rs if (r[-2], r[-1]) == top}
        if len(tied) == 1:
            out[cid] = tied.pop()
    return out


def test_newest_wins_copies_once_and_ties_conflict(spark):
    rows = [
        row(customerID="A", exported_at=ts(1), batch_id=20250301, tenure=1),
        row(customerID="A", exported_at=ts(3), batch_id=20250303, tenure=3),
        row(customerID="A", exported_at=ts(3), batch_id=20250303, tenure=3),  # exact copy
        row(customerID="A", exported_at=ts(2), batch_id=20250320, tenure=2),  # late, older version
        row(customerID="B", exported_at=ts(5), batch_id=20250305, Churn="Yes"),
        row(customerID="B", exported_at=ts(5), batch_id=20250305, Churn="No"),  # same key, other content
        row(customerID="C", exported_at=ts(4), batch_id=20250304, tenure=7),
        row(customerID="C", exported_at=ts(4), batch_id=20250310, tenure=8),  # same export, later batch wins
        row(customerID="a", exported_at=ts(1), batch_id=20250301),  # ids compare exactly
    ]
    screened = screen_customers(extracts(spark, rows))
    current = {r.customerID: r for r in current_of(screened).collect()}
    assert set(current) == {"A", "C", "a"}
    assert current["A"].tenure == 3 and current["C"].tenure == 8
    q = {r.customer_id: (r.reason, r.rows) for r in quarantine_of(screened).collect()}
    assert q == {"B": ("conflicting_versions", 2)}


def test_matches_brute_force_on_random_rows_and_any_partitioning(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        cid = f"{rng.randrange(60):04d}-X" if rng.random() < 0.9 else "0000-HOT"
        rows.append(row(customerID=cid, exported_at=ts(1 + rng.randrange(3)), batch_id=20250301 + rng.randrange(2),
                        tenure=rng.choice([None, 1, 2]), Churn=rng.choice(["Yes", "No", None])))
    rows += rows[:50]
    want = _brute_force(rows)
    df = extracts(spark, rows)
    for shaped in (df, df.repartition(7), df.orderBy(F.rand(3))):
        got = {r[0]: tuple(r) for r in current_of(screen_customers(shaped)).select(*EXTRACT_COLUMNS).collect()}
        assert got == want


def test_adding_an_older_row_changes_nothing(spark):
    rows = [row(customerID="A", exported_at=ts(5), tenure=5)]
    before = current_of(screen_customers(extracts(spark, rows))).collect()
    after = current_of(screen_customers(extracts(spark, rows + [row(customerID="A", exported_at=ts(1), tenure=1)]))).collect()
    assert before == after


def test_duplicate_profile_shuffles_no_attributes(spark):
    rows = [row(customerID="A", Partner=None, Dependents="No"), row(customerID="A", Partner="No", Dependents=None)]
    found = duplicate_profile(extracts(spark, [*rows, rows[0]]), "customerID", "exported_at")
    assert [tuple(r) for r in found.collect()] == [("A", 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "HashAggregate(" in line and "Partner#" in line]
