"""Writing several independent result tables at once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_parquet_tables(
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]], root: str, files_per_table: int | None = None, workers: int = 8
) -> None:
    """Write each DataFrame to ``root/<name>`` (Parquet, overwrite), as concurrent Spark jobs.

    A value may also be a function returning the DataFrame; it is then built in
    the writing thread, so eager steps of building it (such as a checkpoint)
    overlap with the other writes too.

    The jobs are independent, so submitting them from a few driver threads lets
    Spark's scheduler interleave their tasks instead of running small jobs one
    after another.  By default each result keeps its own partitioning (adaptive
    execution already merges small shuffle partitions), so a large result is
    never funnelled through one task; ``files_per_table`` caps the file count
    for results known to be small.
    """

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        if callable(df):
            df = df()
        out = df.coalesce(files_per_table) if files_per_table else df
        out.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")

    run_concurrently(write, list(tables.items()), workers)


def run_concurrently(fn: Callable, items: list, workers: int = 8) -> None:
    """Apply ``fn`` to every item from a small thread pool, re-raising the first failure."""
    if not items:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        for future in [pool.submit(fn, item) for item in items]:
            future.result()
