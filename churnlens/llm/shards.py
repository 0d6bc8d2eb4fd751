"""Documents dealt out to shards of nearly equal size, equal texts together.

Groups of equal texts are scheduled longest first: the largest group left goes to
the shard with the least bytes, which a heap yields.  Groups are first counted by
size, exactly up to 1,024 bytes and in steps of a thousandth above that.  So the
schedule has at most some 60,000 steps however many groups there are, and groups
of one step are told apart by their number within it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.texts import documents, stored

SHARDS = 8
#: Leading bits of a group's size that tell its step.
STEP_BITS = 10


def schedule(steps: Iterable[tuple[int, int, int]], shards: int) -> dict[int, list[int]]:
    """For each step, how many of its groups go to each shard.

    ``steps`` has (step, groups, bytes), longest groups first.  Equal groups are
    placed several at a time: as many as fit before another shard has less, or
    whole rounds once the shards are level.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    dealt = {}
    for step, groups, size in steps:
        each, counts = size / groups, [0] * shards
        while groups:
            if groups >= shards and max(heap)[0] - heap[0][0] <= each:
                rounds = groups // shards
                counts = [n + rounds for n in counts]
                heap = [(load + rounds * each, shard) for load, shard in heap]  # order is kept
                groups -= rounds * shards
                continue
            load, shard = heapq.heappop(heap)
            room = heap[0][0] - load if heap else groups * each
            number = min(groups, max(1, int(room // each)))
            heapq.heappush(heap, (load + number * each, shard))
            counts[shard] += number
            groups -= number
        dealt[step] = counts
    return dealt


def numbered(df: DataFrame, key: str, order: tuple[str, ...], name: str, cells: int = 1024) -> DataFrame:
    """Add ``name``: the rows of each ``key`` numbered from 0 without gaps.

    Rows are spread over hashed cells, numbered inside their cell and moved on
    by the number of rows in the cells before, so no task gets all rows of a key.
    """
    df = df.withColumn("cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(key, "cell").agg(F.count("*").alias("rows"))
    offsets = sizes.select(key, "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy(key, "cell").orderBy(*order))
    return df.withColumn("nth", nth).join(offsets, [key, "cell"]).withColumn(name, F.col("offset") + F.col("nth") - 1).drop("cell", "nth", "offset")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    The size is the text's UTF-8 bytes plus one for a separator.  A null text
    counts as empty and goes with the empty ones.  Repeated rows are each placed,
    side by side in one shard.  Slots number the rows of a shard from 0.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    rows = stored(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest")), "sizes")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    width = F.expr(f"shiftleft(1L, greatest(0, length(bin(bytes)) - {STEP_BITS}))")
    groups = groups.withColumn("step", F.col("bytes") - F.pmod(F.col("bytes"), width))
    steps = groups.groupBy("step").agg(F.count("*").alias("groups"), F.sum("bytes").alias("bytes")).collect()
    dealt = schedule(sorted(steps, reverse=True), shards)
    bounds = []
    for step, counts in dealt.items():
        ends = [sum(counts[: i + 1]) for i in range(shards)]
        bounds.append((step, ends))
    table = docs.sparkSession.createDataFrame(bounds, "step long, ends array<long>")
    placed = numbered(groups, "step", ("digest",), "number", cells=64).join(F.broadcast(table), "step")  # a row for each step
    shard = F.size(F.filter("ends", lambda end: end <= F.col("number")))
    placed = stored(rows.join(placed.select("digest", shard.alias("shard")), "digest"), "shards")
    return numbered(placed, "shard", ("doc_id", "digest"), "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes; adding a shard would move documents, so none is foretold."""
    placed = assign_shards(documents(spark, sf_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
