"""Document quality from a conditional random field over its lines.

Each line is good or bad.  What speaks for either are measures of the line, the
same measures of its neighbours, and the labels of its neighbours, which a
linear chain ties together.  Forward-backward gives each line's probability of
being good; weighted by length, these make the document's score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.labelled import held_out, labelled_sample
from churnlens.llm.texts import documents, find_words, map_texts

#: Labelled documents of each kind that the model learns from, at most, and steps of the ascent.
SAMPLE_ROWS = 1000
STEPS = 80
STEP_SIZE = 0.2
PENALTY = 1e-3
ACCEPTED = 0.7

#: Classes of ASCII characters that are counted in each line.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>@^~_={}[]\\", ".,;:", "!?", " \t\r\x0b\x0c")
TABLE = np.full(256, len(CLASSES), np.uint8)
for number, chars in enumerate(CLASSES):
    TABLE[np.frombuffer(chars.encode(), np.uint8)] = number


class LineModel(NamedTuple):
    """Weights of the measures, then what two good and two bad neighbours add."""

    weights: np.ndarray
    good_pair: float
    bad_pair: float


def line_measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For each line with a word: its measures and those of its neighbours, and its length in bytes."""
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    if not lines:
        return np.zeros((0, 1)), np.zeros(0)
    encoded = [line.encode() for line in lines]
    sizes = np.array([len(line) for line in encoded], float)
    shares = np.array([np.bincount(TABLE[np.frombuffer(line, np.uint8)], minlength=len(CLASSES) + 1)[:-1] for line in encoded]) / sizes[:, None]
    seen: set[str] = set()
    others = []
    for line in lines:
        words = find_words(line)
        others.append((np.log(len(words)), 1 - len({*words}) / len(words), line in seen, len(words) == 1))
        seen.add(line)
    own = np.column_stack([np.minimum(1, shares * (2, 10, 10, 10, 10, 2)), np.array(others, float) * (0.2, 2, 1, 1)])
    around = np.vstack([own[:1], own, own[-1:]])
    return np.column_stack([own, (around[:-2] + around[2:]) / 2, np.ones(len(own))]), sizes


def marginals(scores: list[float], good_pair: float, bad_pair: float) -> tuple[list[float], float, float]:
    """Each line's probability of being good, and the expected number of good and of bad neighbour pairs.

    ``scores`` are the log odds that a line's measures give by themselves.
    """
    good_tie, bad_tie = np.exp(good_pair), np.exp(bad_pair)
    odds = np.exp(np.clip(scores, -30, 30)).tolist()
    forward, good = [], odds[0] / (1 + odds[0])
    forward.append(good)
    for ratio in odds[1:]:
        up, down = ratio * (good * good_tie + 1 - good), good + (1 - good) * bad_tie
        good = up / (up + down)
        forward.append(good)
    found, good_pairs, bad_pairs = [forward[-1]], 0.0, 0.0
    for before in reversed(forward[:-1]):
        after = found[-1]
        from_good = before * good_tie / (before * good_tie + 1 - before)  # that the line before is good, if this one is
        from_bad = before / (before + (1 - before) * bad_tie)
        good_pairs += after * from_good
        bad_pairs += (1 - after) * (1 - from_bad)
        found.append(after * from_good + (1 - after) * from_bad)
    return found[::-1], float(good_pairs), float(bad_pairs)


def train(sample: list[tuple[str, int]], label_weights: tuple[float, float] = (1.0, 1.0)) -> LineModel:
    """Weights that make the labels likely, each document's label (1 good) standing for all its lines.

    A document counts as much as ``label_weights`` has for its label.
    """
    measured = [(line_measures(text)[0], label) for text, label in sample]
    measured = [(lines, label) for lines, label in measured if len(lines)]
    if not measured:
        return LineModel(np.zeros(1), 0.0, 0.0)
    lines = np.vstack([m for m, _ in measured])
    counts = np.array([len(m) for m, _ in measured])
    counted = np.array([label_weights[label] for _, label in measured])
    share = np.repeat(counted / counts, counts)  # long documents count no more than short ones
    labels = np.repeat([float(label) for _, label in measured], counts)
    ends = np.cumsum(counts)
    weights, pace = np.zeros(lines.shape[1] + 2), np.full(lines.shape[1] + 2, 1e-8)
    for _ in range(STEPS):
        scores = (lines @ weights[:-2]).tolist()
        chances, pairs = [], np.zeros(2)
        for end, count, weight, (_, label) in zip(ends, counts, counted, measured, strict=True):
            found, good, bad = marginals(scores[end - count : end], weights[-2], weights[-1])
            chances += found
            pairs += np.array([(count - 1) * label - good, (count - 1) * (1 - label) - bad]) * weight / count
        slope = np.concatenate([lines.T @ ((labels - np.array(chances)) * share), pairs]) / len(counts) - PENALTY * weights
        pace = 0.9 * pace + 0.1 * slope**2
        weights = weights + STEP_SIZE * slope / np.sqrt(pace + 1e-8)
        weights[-2:] = np.clip(weights[-2:], 0, 2)  # neighbours attract each other, within limits
    return LineModel(weights[:-2], float(weights[-2]), float(weights[-1]))


def score_text(text: str, model: LineModel) -> float:
    """The length-weighted probability that the lines of ``text`` are good; 0 without words."""
    lines, sizes = line_measures(text)
    if not len(lines):
        return 0.0
    chances, _, _ = marginals((lines @ model.weights).tolist(), model.good_pair, model.bad_pair)
    return min(1.0, float(np.dot(chances, sizes) / sizes.sum()))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every row; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few dozen numbers
    return map_texts(docs, lambda texts: ([score_text(text, shared.value) for text in texts],), "score double")


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from ``labels.quality`` outside the held-out fold."""
    docs = documents(spark, sf_dir)
    model = train(*labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality", ~held_out(4, 2), SAMPLE_ROWS))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
