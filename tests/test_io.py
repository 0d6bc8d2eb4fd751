"""Round trips of the star, the laid-out fact and the CSV files."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from churnlens.plans import explore
from churnlens.plans.warehouse import read_star, star_of
from churnlens.schemas import FACT_SCHEMA, STAR_TABLES, TABLE_SCHEMAS
from churnlens.session import run_dir
from churnlens.sources.extracts import read_export_csv, write_export_csv
from churnlens.sources.star_io import read_fact_layout, write_fact_layout


def test_star_import_restores_declared_schema_and_rows(spark, small_dir):
    star = star_of(spark, small_dir)
    again = read_star(spark, star.root)
    for t in STAR_TABLES:
        assert again.tables[t].schema == TABLE_SCHEMAS[t]
        assert again.tables[t].exceptAll(star.tables[t]).count() == 0


def test_fact_layout_round_trip_and_partition_pruning(spark, small_dir):
    fact = star_of(spark, small_dir).fact
    path = run_dir(spark, "test-layout")
    write_fact_layout(fact, path)
    back = read_fact_layout(spark, path)
    assert back.schema == FACT_SCHEMA
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    plan = back.where("churn_flag = 1 AND revenue_segment = 'High'")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*churn_flag[^\]]*revenue_segment", plan)


def test_a_filter_on_any_key_skips_files(spark, mid_dir):
    fact = star_of(spark, mid_dir).fact.where("churn_flag = 0 and revenue_segment = 'High'")
    path, customers = run_dir(spark, "test-skipping"), fact.count()
    write_fact_layout(fact, path, tasks=128)  # enough for a first cut along each of the six keys
    keys = ["demographics_key", "contract_key", "payment_key", "internet_key", "phone_key", "date_key"]
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(*[F.struct(F.min(k), F.max(k)).alias(k) for k in keys]).collect()
    assert len(files) > 64
    for key in keys:
        for value, _ in fact.groupBy(key).count().where(F.col("count") < customers / 3).orderBy(F.desc("count")).limit(2).collect():
            assert sum(low <= value <= high for low, high in (f[key] for f in files)) < 0.9 * len(files), key


def test_export_csv_round_trip(spark, small_dir):
    current = explore.current_customers(spark, small_dir)
    path = run_dir(spark, "test-csv")
    write_export_csv(current, path)
    back = read_export_csv(spark, path)
    expected = current.select(*back.columns)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_summary_file_header_and_order(spark, small_dir):
    target = run_dir(spark, "test-eda")
    lines = explore.eda_report_of(spark, explore.current_customers(spark, small_dir), target).collect()
    assert [r.ordinal for r in lines] == list(range(1, 13))
    assert lines[2].value.endswith("%") and lines[3].value.startswith("$")
    files = glob.glob(f"{target.replace('file:', '')}/summary_csv/*.csv")
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text[0] == ",Value" and len(text) == 13 and text[1].startswith("Total Customers,")
    for name in ("churn_value_distribution", "monthly_charge_histograms", "churn_correlations"):
        assert os.path.isdir(f"{target.replace('file:', '')}/{name}")


@pytest.mark.parametrize("fmt", ["csv", "orc"])
def test_star_round_trip_in_other_formats(spark, small_dir, fmt):
    from churnlens.sources.star_io import write_star_tables

    star = star_of(spark, small_dir)
    root = run_dir(spark, f"test-star-{fmt}")
    write_star_tables(star.tables, root, fmt)
    again = read_star(spark, root, fmt)
    for t in STAR_TABLES:
        assert again.tables[t].schema == TABLE_SCHEMAS[t]
        a, b = again.tables[t], star.tables[t]
        if fmt == "csv":
            strings = [f.name for f in TABLE_SCHEMAS[t].fields if f.dataType.typeName() == "string"]
            b = b.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c) for c in b.columns])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
