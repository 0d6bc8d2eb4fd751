"""What the corpus operators share: the word rule, per-text tasks over Arrow batches, stored intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from churnlens.session import run_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
find_words = re.compile(WORD_PATTERN).findall

#: Rows handled at once inside a task, so that memory follows a few texts and not a whole Arrow batch.
SLICE = 512


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that lost executors cost no recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    docs: DataFrame, compute: Callable[..., Sequence[list]], columns: str, keep: Sequence[str] = ("doc_id",), also: Sequence[str] = ()
) -> DataFrame:
    """Columns ``keep`` of every row, then ``columns`` (a DDL string) as ``compute`` makes them from the texts.

    ``compute`` takes a list of texts (a null text is an empty one), then a list
    for each column in ``also``, and returns one list of values for each new
    column.  Every row gives exactly one row.  ``text`` can be kept too, and a
    column that is used twice is handed over once.
    """
    added = _parse_datatype_string(columns)
    schema = StructType([docs.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)
    names = list(dict.fromkeys([*keep, "text", *also]))
    kept_at, read_at = [names.index(c) for c in keep], [names.index(c) for c in ("text", *also)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                texts, *others = [part.column(i).to_pylist() for i in read_at]
                made = compute([t or "" for t in texts], *others)
                kept = [part.column(at).cast(arrow.field(i).type) for i, at in enumerate(kept_at)]
                new = [pa.array(values, arrow.field(len(keep) + i).type) for i, values in enumerate(made)]
                yield pa.RecordBatch.from_arrays(kept + new, schema=arrow)

    return docs.select(*names).mapInArrow(run, schema)
