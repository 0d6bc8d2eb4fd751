"""Version changes, cohorts, survival, rejected rows, load commits and CSV export, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from churnlens.operators.keys import with_dense_keys
from churnlens.plans import warehouse
from churnlens.plans.explore import exact_median
from churnlens.session import run_dir
from churnlens.sources.extracts import column_profile, read_export_csv, read_export_csv_inferred, write_export_csv
from tests.helpers import extracts, row, ts


def test_keys_stay_unique_on_large_dimensions(spark):
    methods = spark.range(200_000, numPartitions=8).select(F.md5(F.col("id").cast("string")).alias("method"))
    path = run_dir(spark, "methods")
    methods.write.parquet(path)
    keyed = with_dense_keys(spark.read.parquet(path), ["method"], "k", start=11)
    assert tuple(keyed.agg(F.count("*"), F.count_distinct("k"), F.min("k"), F.max("k")).first()) == (200_000, 200_000, 11, 200_010)


@pytest.mark.parametrize("values", [[], [3.0], [1.0, 4.0], [5.0, 1.0, 1.0], [2.0] * 9 + [7.0], None])
def test_exact_median(spark, values):
    values = [round(random.Random(3).gauss(50, 20), 2) for _ in range(20_001)] if values is None else values
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    assert exact_median(df, "v") == (statistics.median(values) if values else None)


def test_csv_export_keeps_every_value(spark):
    odd = ['a,b', 'say "hi"', "back\\slash\\", "two\nlines", " padded ", "", None, '"', "\\", "null"]
    rows = [row(customerID=f"c{i}", PaymentMethod=text, TotalCharges=text, tenure=None if text is None else i) for i, text in enumerate(odd)]
    path = run_dir(spark, "odd-export")
    df = extracts(spark, rows).repartition(3)
    write_export_csv(df, path)
    loaded = read_export_csv(spark, path)
    assert {tuple(r) for r in loaded.collect()} == {tuple(r) for r in df.select(*loaded.columns).collect()}
    inferred = read_export_csv_inferred(spark, path)
    assert {tuple(r) for r in inferred.collect()} == {tuple(r) for r in loaded.collect()}
    assert {inferred.schema[c].dataType.typeName() for c in ("tenure", "SeniorCitizen")} == {"long"}
    assert inferred.schema["MonthlyCharges"].dataType.simpleString() == "decimal(4,2)"


def test_column_types_come_from_all_values(spark):
    numbers = ["0", "-12", "7", None], ["1", "-2.50", None, "3"], ["1", "2", "", "4"], ["1", "2", "3 ", "4"], [None] * 4, ["9" * 40] * 4, ["1\n", "2", "3", "4"]
    table = spark.createDataFrame([*zip(*numbers)], ", ".join(f"c{i} string" for i in range(len(numbers))))
    found = column_profile(table).orderBy("position").collect()
    assert [tuple(r)[2:6] for r in found] == [
        ("integer", 3, 3, None), ("decimal", 3, 3, None), ("text", 4, 4, 1), ("text", 4, 4, 2), ("text", 0, 0, None), ("integer", 4, 1, None), ("text", 4, 4, 2),
    ]


@pytest.mark.parametrize("line", ["x,Female", ",".join(["x"] * 22), 'c,Female,zero,Yes,Yes,1' + ",No" * 12 + ",1.00,1.00,No"])
def test_csv_load_fails_on_a_malformed_record(spark, tmp_path, line):
    (tmp_path / "export.csv").write_text(",".join(f"c{i}" for i in range(21)) + "\n" + line + "\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILED_READ"):
        read_export_csv(spark, str(tmp_path)).collect()


def test_rejected_rows_keep_ties_and_batches(spark):
    rows = [
        row(customerID="a", Partner="Yes"), row(customerID="a", Partner="No"),  # tied
        row(customerID="b", tenure=None, exported_at=ts(1), batch_id=20250301), row(customerID="b", exported_at=ts(2), batch_id=20250302),
        row(customerID="c", TotalCharges="12.50\n", batch_id=20250303),
        row(customerID="d"),
    ]
    landed = extracts(spark, rows)
    found = warehouse.rejected_rows(landed, warehouse.screen_customers(landed)).collect()
    assert sorted((r.customerID, r.Partner, r.batch_id, r.reason) for r in found) == [
        ("a", "No", 20250301, "conflicting_versions"), ("a", "Yes", 20250301, "conflicting_versions"),
        ("b", "Yes", 20250301, "missing_tenure"), ("c", "Yes", 20250303, "bad_total_charges"),
    ]


def test_rejected_rows_look_conflicts_up_in_a_written_table(spark):
    landed = extracts(spark, [row(customerID="a", Partner="Yes"), row(customerID="a", Partner="No")])
    plan = warehouse.rejected_rows(landed, warehouse.screen_customers(landed))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_a_failed_load_leaves_the_earlier_star(spark, monkeypatch):
    target = run_dir(spark, "commits")
    warehouse.full_load(spark, extracts(spark, [row(customerID="a")]), target)
    more = extracts(spark, [row(customerID="a"), row(customerID="b", Contract="One year")])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "build_fact", stopped)
        with pytest.raises(KeyboardInterrupt):
            warehouse.full_load(spark, more, target)
    with pytest.raises(warehouse.LoadError):
        warehouse.full_load(spark, extracts(spark, [row(customerID="b", gender=None)]), target, strict=True)
    assert [r.customer_id for r in warehouse.read_current(spark, target).view("contract_type").collect()] == ["a"]
    warehouse.full_load(spark, more, target)
    assert warehouse.read_current(spark, target).fact.count() == 2


def test_new_extracts_show_in_the_same_session(spark, tmp_path):
    path = f"{tmp_path}/{warehouse.EXTRACTS_FILE}"
    extracts(spark, [row(customerID="a")]).write.parquet(path)
    assert warehouse.star_of(spark, str(tmp_path)).fact.count() == 1
    assert warehouse.warehouse(spark, str(tmp_path)) is warehouse.warehouse(spark, str(tmp_path))
    extracts(spark, [row(customerID="b")]).write.mode("append").parquet(path)
    assert warehouse.star_of(spark, str(tmp_path)).fact.count() == 2
