"""Plans that keep their tasks small, however large the input splits are.  All rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators.versions import fold_by_key, merge_version_states, version_state
from churnlens.plans import audit, propensity
from churnlens.plans.warehouse import Star, current_of, customer_version_state, screen_customers
from churnlens.schemas import EXTRACT_COLUMNS, FACT_SCHEMA
from churnlens.sources import extracts as csv
from churnlens.streaming import ingest, kpis
from tests.helpers import extracts, row, ts


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def _before_shuffle(df) -> str:
    """What the tasks that read the input do."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange ", 1)[1]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [row(customerID=f"C{i % 7}", exported_at=ts(1 + i % 20), tenure=i) for i in range(60)]
    return extracts(spark, rows + rows[:9])


def test_versions_are_sorted_after_the_shuffle_only(landed):
    assert "Sort" not in _before_shuffle(screen_customers(landed))


def test_busy_keys_are_folded_apart_with_the_same_result(spark, landed):
    rows = landed.unionByName(extracts(spark, [row(customerID="BUSY", exported_at=ts(1 + i % 25), tenure=i) for i in range(90)]))
    order = ("exported_at", "batch_id")

    def fold(some):
        return version_state(some, "customerID", order, EXTRACT_COLUMNS)

    found = fold_by_key(rows, "customerID", fold, rows=50)
    assert "Union" in _plan(found)
    assert sorted(map(str, found.collect())) == sorted(map(str, fold(rows).collect()))


@pytest.mark.parametrize("busy", [[], ["BUSY"]])
def test_more_rows_are_dealt_out_in_more_shares(spark, busy):
    rows = spark.createDataFrame([(f"C{i}",) for i in range(200)] + [(None,)] + [(b,) for b in busy * 90], "id string")
    found = fold_by_key(rows, "id", lambda some: some.groupBy("id").count(), rows=50, share=5)
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = found.where("id is null or id != 'BUSY'").groupBy(F.spark_partition_id()).count().collect()
    assert len(counts) > 2 * default
    assert found.count() == 201 + len(busy) and found.agg(F.sum("count")).first()[0] == rows.count()


def test_merged_states_are_shuffled_once_and_sorted_after_it(landed):
    state = customer_version_state(landed).localCheckpoint()
    merged = merge_version_states(state, state, key="customerID")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert "Sort" not in _before_shuffle(merged)


def test_live_kpis_keep_no_attributes_of_a_customer(landed):
    assert kpis.contributions(landed).schema["top"].dataType["r"].dataType.names == ["reason", "monthly_charges", "churn_flag", "clv_score"]


def test_batch_audit_shuffles_no_attributes(landed):
    plan = audit.batch_audit_of(landed)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "HashAggregate(" in line and "Partner#" in line]


def test_ingest_looks_for_copies_after_the_shuffle_only(landed):
    found = ingest.distinct_rows(landed)
    assert "Aggregate" not in _before_shuffle(found)
    assert found.count() == 60


def test_csv_exports_are_cut_into_files_that_a_task_can_read(spark, landed, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "CSV_RECORDS", 2)
    current = current_of(screen_customers(landed)).coalesce(1)
    csv.write_export_csv(current, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("*.csv"))) == 4
    assert csv.read_export_csv(spark, str(tmp_path / "export")).count() == 7


def test_training_deals_out_many_customers(spark):
    fact = spark.range(100).select(F.col("id").cast("string").alias("customer_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields[1:]])
    star = Star({"fact_customer_churn": fact.coalesce(1)})
    dealt = propensity.training_star(star, rows=4).fact
    assert dealt.select(F.spark_partition_id()).distinct().count() > 8
    assert dealt.count() == 100 and propensity.training_star(star, rows=200) is star
