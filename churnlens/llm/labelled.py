"""Bounded samples of labelled documents, and the fold they are drawn from."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents that no classifier learns from: one fold by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int, chars: int = 50_000
) -> tuple[list[tuple[str, int]], tuple[float, float]]:
    """At most ``rows`` texts of each label value, chosen by a hash of the id, as (text, label), and what a text of each label counts.

    Texts of more than ``chars`` characters are left out, so the sample has a
    fixed size limit.  It only fits a classifier; scoring takes every document.
    The weights give both labels the shares that they have among all documents
    to learn from, however many of them the sample holds.

    Ids are chosen first, from ids and text lengths alone; then only the chosen
    documents' texts are brought together.  What reaches the driver is the
    sample, whatever the corpus.
    """
    known = labels.where(F.col(label).isin(0, 1) & learn).groupBy("doc_id").agg(F.max(label).alias("label"))
    written = docs.select("doc_id", F.length("text").alias("size")).where("size > 0").join(known, "doc_id")
    fits = F.col("size") <= chars
    totals = {row["label"]: row for row in written.groupBy("label").agg(F.count("*").alias("all"), F.count_if(fits).alias("fit")).collect()}
    chosen = []
    for value, total in totals.items():
        # ids below this hash are more than enough, so that no task has to sort and send many
        share = (rows + 10 * math.sqrt(rows) + 10) / max(1, total["fit"])
        ids = written.where(fits & (F.col("label") == value))
        if share < 1:
            ids = ids.where(F.xxhash64("doc_id") < int((share - 0.5) * 2**64))
        chosen.append(ids.select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    if not chosen:
        return [], (1.0, 1.0)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, chars))
    found = texts.join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id")  # at most ``rows`` ids of each label
    sample = found.groupBy("label", "doc_id").agg(F.min("text").alias("text")).collect()
    sample = sorted((row["label"], row["doc_id"], row["text"]) for row in sample)
    counts, total = Counter(value for value, _, _ in sample), sum(row["all"] for row in totals.values())
    weights = [totals[value]["all"] / total * len(sample) / counts[value] if counts[value] else 1.0 for value in (0, 1)]
    return [(text, value) for value, _, text in sample], (weights[0], weights[1])


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, where a row stands for ``counts`` rows; the last one is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = penalty * np.eye(x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (labels - chance)) - ridge @ weights
        curve = (x * (counts * chance * (1 - chance))[:, None]).T @ x + ridge
        weights += np.linalg.solve(curve, slope)
    return weights


def logistic(value: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))
