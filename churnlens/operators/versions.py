"""Resolve landed record versions to one current version per key.

A key's current version is its row with the greatest ordering tuple.  Several
different rows tied at the top make the key *conflicting*.  Everything is one
aggregation: per key, the greatest ``(order, hash, row)`` and the least
``(-order, hash)`` both pick a top row, the first the one with the greatest and
the second the one with the least hash of the tied rows, so the two hashes differ
when different rows tie.  The row itself is shuffled, sorted and stored once, and
exact copies of a row need no separate pass.  :func:`fold_by_key` says how rows
reach the task that folds them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Keys with more rows than this, and more than ``BUSY_SHARE`` of all, are folded where they are read.
BUSY_ROWS = 100_000
BUSY_SHARE = 0.01
#: Rows that one task is dealt to fold.  It sorts them in memory.
SHARE_ROWS = 250_000


def busy_keys(df: DataFrame, key: str, rows: int = BUSY_ROWS) -> tuple[list, int]:
    """The keys that hold more than ``rows`` rows and more than ``BUSY_SHARE`` of all, at most 1 / ``BUSY_SHARE``.

    Also how many rows the other keys have together.
    """
    frequent = df.stat.freqItems([key], BUSY_SHARE).first()[0]  # all such keys, and some rarer ones
    counts = df.groupBy(F.when(F.col(key).isin(frequent), F.col(key)).alias("found")).count().collect()
    busy = {row["found"]: row["count"] for row in counts if row["found"] is not None and row["count"] > rows}
    return list(busy), sum(row["count"] for row in counts) - sum(busy.values())


def deal_out(df: DataFrame, key: str, rows: int, share: int = SHARE_ROWS) -> DataFrame:
    """``df``, which has so many ``rows``, dealt out by ``key`` in shares of about ``share`` rows at most.

    Spark's own number of shares is kept unless they would be larger.
    """
    shares = -(-rows // share)
    if shares <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(key)
    return df.repartition(shares, key)


def fold_by_key(
    df: DataFrame, key: str, fold: Callable[[DataFrame], DataFrame], rows: int = BUSY_ROWS, share: int = SHARE_ROWS
) -> DataFrame:
    """``fold`` applied to the rows of each ``key``, which it must treat apart from those of other keys.

    Most keys have a row or two.  Combining these before the shuffle saves nothing,
    but it sorts whole input splits, which go to disk if they are large.  So rows
    are dealt out by key first, and sorted in the smaller shares.  There are more
    shares for more rows, so that these don't go to disk either.  Only the
    :func:`busy_keys` are combined in the tasks that read them, or one task would
    get all rows of such a key.
    """
    busy, others = busy_keys(df, key, rows)
    if not busy:
        return fold(deal_out(df, key, others, share))
    is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False))
    return fold(deal_out(df.where(~is_busy), key, others, share)).unionByName(fold(df.where(is_busy)))


def _order_values(order: Sequence[str], df: DataFrame) -> list[Column]:
    values = []
    for name in order:
        dtype = df.schema[name].dataType.typeName()
        values.append(F.unix_micros(F.col(name)) if dtype.startswith("timestamp") else F.col(name).cast("long"))
    return values


def row_hash(*columns: str) -> Column:
    """A 64-bit hash of the values of ``columns`` and of which are null, to tell the rows of one key apart."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def version_state(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str], mark: str | None = None
) -> DataFrame:
    """Per key: ``top`` (greatest order, greatest hash and its row), ``top_low`` (greatest order, least hash), ``rows``.

    ``top_low`` is null unless different rows tie, so it takes no room for most keys.

    The state of two inputs merges with :func:`merge_version_states`, so new
    batches can be folded into an earlier state without re-reading old rows.
    If only some ``columns`` of the rows are kept, ``mark`` names their :func:`row_hash` over all.
    """
    row = F.struct(*[F.col(c) for c in columns]).alias("r")
    mark = (F.col(mark) if mark else row_hash(*columns)).alias("h")
    vals = _order_values(order, df)
    hi = F.struct(*[v.alias(f"o{i}") for i, v in enumerate(vals)], mark, row)
    lo = F.struct(*[(-v).alias(f"o{i}") for i, v in enumerate(vals)], mark)
    keys = [key] if isinstance(key, str) else key
    state = df.groupBy(*keys).agg(F.max(hi).alias("top"), F.min(lo).alias("top_low"), F.count(F.lit(1)).alias("rows"))
    return state.withColumn("top_low", F.when(conflicting(), F.col("top_low")))


def with_low(state: DataFrame) -> DataFrame:
    """``state`` with ``top_low`` for every key, as it is needed to compare states."""
    names = [f.name for f in state.schema["top_low"].dataType.fields if f.name != "h"]
    same = F.struct(*[(-F.col(f"top.{o}")).alias(o) for o in names], F.col("top.h").alias("h"))
    return state.withColumn("top_low", F.coalesce("top_low", same))


def merge_version_states(*states: DataFrame, key: str, latest: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """Fold several version states into one; the result is as if all rows came at once.

    Of the further columns ``latest``, each key keeps the greatest value.  The
    columns ``within`` follow from the key.  Rows are dealt out by them if given,
    so that the result can be written in their partitions without a further shuffle.
    """
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    merged = with_low(union.repartition(*(within or [key]))).groupBy(*within, key).agg(
        F.max("top").alias("top"), F.min("top_low").alias("top_low"), F.sum("rows").alias("rows"),
        *[F.max(c).alias(c) for c in latest],
    )
    return merged.withColumn("top_low", F.when(conflicting(), F.col("top_low")))


def conflicting() -> Column:
    """Whether different rows tie at the top of a version state."""
    return F.coalesce(F.col("top.h") != F.col("top_low.h"), F.lit(False))


def resolve_versions(state: DataFrame, key: str) -> DataFrame:
    """``key, conflicting, rows, current`` where ``current`` is the row struct of the top version."""
    return state.select(
        key,
        conflicting().alias("conflicting"),
        F.col("rows"),
        F.col("top.r").alias("current"),
    )


def current_versions(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-conflicting key: its current version, columns unchanged."""
    state = fold_by_key(df, key, lambda rows: version_state(rows, key, order, columns))
    resolved = resolve_versions(state, key)
    return resolved.where(~F.col("conflicting")).select("current.*")


def duplicate_profile(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Per key: distinct rows and distinct values of ``version_col``.

    Exact copies collapse map-side in the distinct; the per-key count then
    combines partially, so hot keys stay spread over tasks.  Rows of one key and
    version are told apart by a 64-bit hash of all columns and of which are null,
    so only narrow rows are shuffled.
    """
    row = row_hash(*df.columns).alias("_row")
    distinct = df.select(key, version_col, row).distinct()
    return distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct(version_col).alias("versions")
    )
