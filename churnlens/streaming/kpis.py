"""Executive churn KPIs kept current while extract batches stream in.

Each micro-batch is folded into a per-customer version state (newest version
per customer, conflicts detected; see :mod:`churnlens.operators.versions`), so a
newer version replaces a customer's earlier contribution and a late older one
changes nothing.  The state lies in hash buckets, and beside each bucket's state
stand the sums that the KPIs are made of.  An epoch *E* rewrites only the buckets
it touches under ``state/v=E``, and their sums; the KPI row in ``kpis/epoch=E``
adds up one row per bucket.  The marker ``committed/e=E`` comes last.  An epoch
reads the newest *committed* earlier one, so replaying it after a stop recomputes
and overwrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions import cleaning as C
from churnlens.operators.buckets import (
    BUCKETS,
    read_buckets,
    read_catalogue,
    touched_buckets,
    with_bucket,
    with_part,
    write_buckets,
    write_catalogue,
)
from churnlens.operators.versions import fold_by_key, merge_version_states, resolve_versions, row_hash, version_state
from churnlens.plans.analytics import executive_parts, executive_summary
from churnlens.plans.warehouse import rejection_reason
from churnlens.schemas import EXTRACT_COLUMNS
from churnlens.session import folder_exists
from churnlens.streaming.ingest import landing_stream


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/committed"
    return spark.read.schema("epoch long").parquet(path) if folder_exists(spark, path) else None


def contributions(batch: DataFrame) -> DataFrame:
    """Version state of the batch's customers that keeps of each row only what it adds to the KPIs, and why it may not count."""
    added = {
        "reason": rejection_reason(F.lit(False)),
        "monthly_charges": F.col("MonthlyCharges"),
        "churn_flag": C.churn_flag("Churn"),
        "clv_score": C.clv_score("tenure", "MonthlyCharges"),
    }
    order = ("exported_at", "batch_id")
    rows = batch.select("customerID", *order, *[c.alias(name) for name, c in added.items()], row_hash(*EXTRACT_COLUMNS).alias("mark"))
    return fold_by_key(rows, "customerID", lambda some: version_state(some, "customerID", order, list(added), "mark"))


def sums_of_state(state: DataFrame, buckets: int) -> DataFrame:
    """Per bucket, the additive parts of the executive KPIs over its accepted customers."""
    accepted = resolve_versions(state, "customerID").where(~F.col("conflicting") & F.col("current.reason").isNull())
    return with_bucket(accepted.select("customerID", "current.*"), "customerID", buckets).groupBy("bucket").agg(*executive_parts())


def kpis_of_sums(sums: DataFrame) -> DataFrame:
    """The executive KPI row from the parts of all buckets."""
    counts = ("_n", "_churned", "_c_n", "_r_n", "_clv_n")
    totals = {c: F.sum(c) for c in sums.columns if c != "bucket"}
    return executive_summary(sums.agg(*[(F.coalesce(t, F.lit(0)) if c in counts else t).alias(c) for c, t in totals.items()]))


def fold_batch(root: str, buckets: int = BUCKETS):
    """A ``foreachBatch`` function folding a micro-batch into the state and publishing the KPI row.

    ``buckets`` counts for the first epoch of a new state.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        committed = _committed(spark, root)
        previous = None
        if committed is not None:
            previous = committed.where(F.col("epoch") < epoch_id).agg(F.max("epoch")).first()[0]
        catalogue = dict.fromkeys(range(buckets), epoch_id) if previous is None else read_catalogue(spark, f"{root}/buckets", previous)
        count = len(catalogue)
        batch_path = f"{root}/batch_state/epoch={epoch_id}"
        with_bucket(contributions(batch), "customerID", count).write.mode("overwrite").parquet(batch_path)
        state = spark.read.parquet(batch_path)
        schema, before = state.schema, {bucket: catalogue[bucket] for bucket in touched_buckets(state)}
        catalogue |= dict.fromkeys(before, epoch_id)
        merging = previous is not None and bool(before)
        if merging:
            states = [with_part(s, "customerID") for s in (read_buckets(spark, f"{root}/state", schema, before), state)]
            state = merge_version_states(*states, key="customerID", within=["bucket", "part"]).drop("part")
        write_buckets(state, f"{root}/state", epoch_id, dealt=merging)
        sums = sums_of_state(spark.read.schema(schema).parquet(f"{root}/state/v={epoch_id}"), count)
        if previous is not None:
            untouched = spark.read.parquet(f"{root}/sums/epoch={previous}").where(~F.col("bucket").isin(*before))
            sums = untouched.unionByName(sums)
        sums.coalesce(1).write.mode("overwrite").parquet(f"{root}/sums/epoch={epoch_id}")
        kpis_of_sums(spark.read.parquet(f"{root}/sums/epoch={epoch_id}")).write.mode("overwrite").parquet(f"{root}/kpis/epoch={epoch_id}")
        write_catalogue(spark, f"{root}/buckets", epoch_id, catalogue)
        spark.range(1).select(F.lit(epoch_id).cast("long").alias("epoch")).write.mode("overwrite").parquet(
            f"{root}/committed/e={epoch_id}"
        )

    return write


def start_kpi_stream(
    spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = landing_stream(spark, landing_dir).writeStream.foreachBatch(fold_batch(root)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI row of the newest committed epoch."""
    committed = _committed(spark, root)
    if committed is None:
        raise RuntimeError(f"no committed epoch under {root}")
    latest = committed.agg(F.max("epoch")).first()[0]
    return spark.read.parquet(f"{root}/kpis/epoch={latest}")


def kpis_available(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far (resuming from the checkpoint) and return the current KPI row."""
    start_kpi_stream(spark, landing_dir, root, checkpoint_dir).awaitTermination()
    return current_kpis(spark, root)
