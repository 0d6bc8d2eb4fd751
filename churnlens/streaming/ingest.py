"""Stream landed extract files into a de-duplicated staging table.

The stream reads the landing folder with the declared export schema and
appends each micro-batch through ``foreachBatch``:

* rows are de-duplicated within the micro-batch;
* rows already staged are removed with a null-safe anti-join against the
  staging partitions of the micro-batch's own ``batch_id`` values only
  (exact copies share their ``batch_id``), so the work per micro-batch does not
  grow with the staging table;
* the result is written to partitions ``batch_id=…/_epoch=<epoch>`` with dynamic
  partition overwrite.  A replayed epoch (after a stop between the write and
  Spark's commit) rewrites exactly its own partitions and ignores them when
  checking for existing rows, so no row is lost or repeated.

Late rows, landing weeks after newer batches, are kept: nothing is dropped by
a watermark, and no per-row state is held by the stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.versions import fold_by_key, row_hash
from churnlens.schemas import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from churnlens.session import folder_exists

STAGING_SCHEMA = T.StructType(EXTRACT_SCHEMA.fields + [T.StructField("_epoch", T.LongType(), True)])


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract files under ``landing_dir`` (any depth) as a stream with the declared schema."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The staging table: every distinct landed row once, with the 23 extract columns."""
    return spark.read.schema(STAGING_SCHEMA).parquet(staging_dir).select(*EXTRACT_COLUMNS)


def _anti_join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond, "left_anti")


def distinct_rows(batch: DataFrame) -> DataFrame:
    """Each row of ``batch`` once.

    Copies share their hash.  Dealt out by it, no task holds a whole input split to find them.
    """
    marked = batch.select(*EXTRACT_COLUMNS, row_hash(*EXTRACT_COLUMNS).alias("_mark"))
    return fold_by_key(marked, "_mark", lambda some: some.dropDuplicates()).select(*EXTRACT_COLUMNS)


def append_new_rows(staging_dir: str):
    """A ``foreachBatch`` function appending the micro-batch's not-yet-staged distinct rows."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = distinct_rows(batch)
        # One id per landing day in this micro-batch: a short list, used to prune staging partitions.
        ids = [r[0] for r in batch.select("batch_id").distinct().collect()]
        if not ids:
            return
        if folder_exists(spark, staging_dir):
            staged = spark.read.schema(STAGING_SCHEMA).parquet(staging_dir)
            staged = staged.where(F.col("batch_id").isin(*ids) & (F.col("_epoch") != epoch_id)).select(*EXTRACT_COLUMNS)
            rows = _anti_join_null_safe(rows, staged, EXTRACT_COLUMNS)
        (
            # Range-partitioning on (batch_id, customerID) gives each task a contiguous run of
            # batches, so files stay close to one per batch, while a very large batch still
            # spreads over several tasks.
            rows.repartitionByRange(F.col("batch_id"), F.col("customerID"))
            .withColumn("_epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "_epoch")
            .parquet(staging_dir)
        )

    return write


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what has landed and stops."""
    writer = (
        landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(append_new_rows(staging_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(spark: SparkSession, landing_dir: str, staging_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far (resuming from the checkpoint) and return the staging table."""
    start_ingest(spark, landing_dir, staging_dir, checkpoint_dir).awaitTermination()
    return read_staging(spark, staging_dir)
