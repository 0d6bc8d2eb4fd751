"""Streaming ingest and live KPIs, with stops and restarts from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from churnlens.plans import analytics
from churnlens.plans.warehouse import extracts_path
from churnlens.session import run_dir
from churnlens.sources.extracts import read_extracts
from churnlens.streaming.ingest import ingest_available
from churnlens.streaming.kpis import kpis_available
from tests.oracle import assert_same, duck


def _land(extracts, landing, lo, hi, name):
    extracts.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)).write.mode("overwrite").parquet(f"{landing}/{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_keeps_each_distinct_row_once_across_restarts(spark, data_root, folder):
    small_dir = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    extracts = read_extracts(spark, extracts_path(small_dir))
    root = run_dir(spark, "test-stream")
    landing, staging, ckpt = f"{root}/landing", f"{root}/staging", f"{root}/ckpt"
    _land(extracts, landing, 0, 20250601, "w1")
    first = ingest_available(spark, landing, staging, ckpt).count()
    _land(extracts, landing, 20250601, 20251001, "w2")
    _land(extracts, landing, 0, 20250301, "w2_late_copies")  # rows landing again, weeks late
    ingest_available(spark, landing, staging, ckpt)
    _land(extracts, landing, 20251001, 99999999, "w3")
    staged = ingest_available(spark, landing, staging, ckpt)
    again = ingest_available(spark, landing, staging, ckpt)  # restart with nothing new
    assert first > 0
    assert again.count() == staged.count() == extracts.distinct().count()
    assert_same(staged, duck(small_dir), "SELECT DISTINCT * FROM subscriber_extracts")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_kpis_equal_the_batch_summary(spark, data_root, folder):
    small_dir = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    extracts = read_extracts(spark, extracts_path(small_dir))
    root = run_dir(spark, "test-stream-kpis")
    landing = f"{root}/landing"
    _land(extracts, landing, 20250701, 99999999, "newer_first")
    kpis_available(spark, landing, f"{root}/state", f"{root}/ckpt")
    _land(extracts, landing, 0, 20250701, "older_late")
    final = kpis_available(spark, landing, f"{root}/state", f"{root}/ckpt")
    assert_same(final, duck(small_dir), analytics.EXECUTIVE_KPIS_SQL)


def test_replaying_an_epoch_changes_nothing(spark, small_dir):
    from churnlens.streaming.ingest import append_new_rows, read_staging
    from churnlens.streaming.kpis import current_kpis, fold_batch

    extracts = read_extracts(spark, extracts_path(small_dir))
    early = extracts.where(F.col("batch_id") < 20250701)
    late = extracts.where(F.col("batch_id") >= 20250601)  # overlaps the first part on purpose
    root = run_dir(spark, "test-replay")
    ingest, fold = append_new_rows(f"{root}/staging"), fold_batch(f"{root}/kpis")
    for epoch, part in ((0, early), (1, late), (1, late), (0, early)):
        ingest(part, epoch)
    assert read_staging(spark, f"{root}/staging").count() == extracts.distinct().count()
    for epoch, part in ((0, early), (1, late), (1, late)):
        fold(part, epoch)
    assert_same(current_kpis(spark, f"{root}/kpis"), duck(small_dir), analytics.EXECUTIVE_KPIS_SQL)
