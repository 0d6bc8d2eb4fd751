"""Every operator keeps one row for each input row, whatever the rows hold, and takes empty tables and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import bpe, contamination, line_quality, quality_rules, secrets, shards, simhash, substrings, token_counts, toxicity
from tests.llm.helpers import ODD_ROWS, prose, table

LABELLED = [(prose(i, 40), 0) for i in range(8)] + [(prose(i, 40) + " awful awful", 1) for i in range(8, 16)]
OPERATORS = {
    "secrets": secrets.scan_texts,
    "bpe": lambda docs: bpe.encode_texts(docs, bpe.tokenizer_definition()),
    "tokens": lambda docs: token_counts.count_tokens(docs, token_counts.unigram_vocabulary()),
    "simhash": simhash.near_duplicates,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.train(LABELLED)),
    "lines": lambda docs: line_quality.score_quality(docs, line_quality.train(LABELLED)),
    "substrings": substrings.remove_repeats,
    "rules": quality_rules.judge_quality,
    "shards": shards.assign_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_in_rows_out(spark, name):
    docs = table(spark, ODD_ROWS)
    clashing = [F.lit("mine").alias(c) for c in ("score", "ids", "digest", "print", "cell", "shard", "starts", "nth", "anchor")]
    found = OPERATORS[name](docs.select("*", *clashing)).collect()
    assert sorted(str(row["doc_id"]) for row in found) == sorted(str(doc_id) for doc_id, _ in ODD_ROWS)
    assert OPERATORS[name](table(spark, [])).count() == 0


def test_leaks_in_odd_rows_and_tables(spark):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "another text"), (3, "another text")], "item_id long, text string")
    docs = table(spark, ODD_ROWS)
    assert [(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(docs, items).collect()] == [(4, 3), (4, 3)]
    assert contamination.without_leaks(docs, items).count() == len(ODD_ROWS) - 1
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0
    assert contamination.find_leaks(table(spark, []), items).count() == 0


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    docs = table(spark, [*ODD_ROWS, (20, "password = s3cretValue9")]).withColumn("score", F.lit(1)).withColumn("row", F.lit(2))
    labels = spark.createDataFrame([(3, 1, 0), (5, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, str(tmp_path))
        texts = [r["text"] for r in docs.where("doc_id = 20").collect()] if "text" in docs.columns else texts
    assert texts == ["password = [secret]"]
    ids = [row["doc_id"] for row in docs.collect()]
    assert {3, 20} <= {*ids} and ids.count(3) == 1 and ids.count(None) == 2
