"""Turns a documents table into token ids for training, in five stages.

Toxic documents go, then near-duplicates and documents that hold benchmark
questions.  Secrets in what is left are blanked out, and the texts are encoded.
Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bpe import encode_texts, tokenizer_definition
from churnlens.llm.contamination import without_leaks
from churnlens.llm.secrets import scan_texts
from churnlens.llm.simhash import one_of_each
from churnlens.llm.texts import documents, stored
from churnlens.llm.toxicity import score_toxicity, toxicity_model


def whole_rows(docs: DataFrame) -> DataFrame:
    """``text``, and ``row`` with all other columns, so that no column's name gets in an operator's way."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    kept = score_toxicity(whole_rows(docs), model, ("row", "text")).where("score < 0.5")
    return kept.select(*[(F.col(c) if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets blanked out and the character count to match."""
    found = scan_texts(whole_rows(docs), ("row", "text"))
    changed = F.col("spans") != ""
    old = {c: F.col(c) if c == "text" else F.col("row")[c] for c in docs.columns}
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    columns = [(F.when(changed, new[c]).otherwise(old[c]) if c in new else old[c]).alias(c) for c in docs.columns]
    return found.select(*columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit integers) and their number, beside where it comes from."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_definition(), ("doc_id", "lang", "source"))
    return encoded.select("doc_id", "lang", "source", F.expr("length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
