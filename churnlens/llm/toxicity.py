"""Toxic documents by how well two dictionaries compress them.

zstandard trains one dictionary on ordinary text and another on toxic text.  A
text is cut into overlapping windows of a few words, and each is compressed twice:
with the ordinary dictionary alone, and with the toxic one in front of it.  What
ordinary text explains costs the same both times, so a window that gets shorter
speaks for toxicity.  How many windows shrink by how many bytes is counted for
several thresholds, whose weights are calibrated on labelled documents that the
dictionaries haven't seen.

Most of a toxic document is ordinary text.  The toxic dictionary is therefore
trained on what is left of toxic documents without the words that ordinary ones
use about as often.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.labelled import fit_logistic, held_out, labelled_sample, logistic
from churnlens.llm.texts import documents, map_texts

#: Labelled documents of each kind that the dictionaries are made from, at most.
SAMPLE_ROWS = 3000
#: A word tells of toxicity if this many toxic documents have it, at so many times the rate of ordinary ones.
TELLING_DOCUMENTS = 3
TELLING_SHARE = 0.01
TELLING_RATIO = 6.0
ORDINARY_BYTES, TOXIC_BYTES = 8000, 6000
#: Characters of a training sample, and how many samples a dictionary is trained on at most.
SAMPLE_CHARS = 200
SAMPLES = 60_000
LEVEL = 9
#: Words in a window, and from one window to the next.
WINDOW, STEP = 4, 2
#: Bytes that a window has to get shorter by.
THRESHOLDS = (1, 2, 3, 4, 6, 8)
PENALTY = 0.1

letters = re.compile(r"[^\W\d_]+").findall


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


class WindowScale:
    """Weighs windows: compressed length with the ordinary dictionary less that with the toxic one too."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._compress = []
        for content in (ordinary, toxic + ordinary):
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=64, dict_size=len(content), write_content_size=False, write_dict_id=False
            )
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)

    def differences(self, text: str) -> list[int]:
        words, (ordinary, both) = letters(text.lower()), self._compress
        starts = range(0, max(1, len(words) - WINDOW + STEP), STEP)
        windows = [f" {' '.join(words[start : start + WINDOW])} ".encode() for start in starts]
        return [len(ordinary(window)) - len(both(window)) for window in windows]


def evidence(differences: list[int]) -> list[float]:
    """For each threshold, how many windows reach it, and how large a share of the document they are, both damped."""
    hits = [sum([d >= threshold for d in differences]) for threshold in THRESHOLDS]
    return [math.log1p(n) for n in hits] + [math.log1p(200 * n / len(differences)) for n in hits]


def dictionary(texts: list[list[str]], size: int) -> bytes:
    """A dictionary that zstandard trains on word lists; with too few samples to train on, the samples themselves."""
    joined = [f" {' '.join(words)} " for words in texts if words]
    samples = [text[i : i + SAMPLE_CHARS].encode() for text in joined for i in range(0, len(text), SAMPLE_CHARS)][:SAMPLES]
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b" " * 8


def train(sample: list[tuple[str, int]], label_weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Dictionaries from every other (text, label) pair, weights of the thresholds from the rest; label 1 means toxic.

    A text counts as much as ``label_weights`` has for its label.  With fewer than
    two texts there is nothing to go by, and no text is called toxic.
    """
    texts: tuple[list, list] = [], []
    for text, label in sample[::2]:
        texts[label].append(letters(text.lower()))
    ordinary, toxic = (Counter(word for words in kind for word in {*words}) for kind in texts)
    least = max(TELLING_DOCUMENTS, TELLING_SHARE * len(texts[1]))
    rate = TELLING_RATIO * len(texts[1]) / max(1, len(texts[0]))
    telling = {word for word, n in toxic.items() if n >= least and n >= rate * (ordinary[word] + 1)}
    common = dictionary([[w for w in words if w not in telling] for words in texts[0]], ORDINARY_BYTES)
    special = dictionary([[w for w in words if w in telling] for words in texts[1]], TOXIC_BYTES)

    if len(sample) < 2:
        return ToxicityModel(special, common, (0.0,) * (2 * len(THRESHOLDS)) + (-30.0,))

    scale = WindowScale(special, common)
    labels = np.array([label for _, label in sample[1::2]], float)
    counted = np.where(labels == 1, label_weights[1], label_weights[0])
    features = np.array([evidence(scale.differences(text)) for text, _ in sample[1::2]]).reshape(-1, 2 * len(THRESHOLDS))
    return ToxicityModel(special, common, tuple(fit_logistic(features, labels, counted, PENALTY).tolist()))


@lru_cache(maxsize=2)
def window_scale(toxic: bytes, ordinary: bytes) -> WindowScale:
    """One scale for each worker process."""
    return WindowScale(toxic, ordinary)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score`` (0 to 1, higher for toxic) of every row, from the whole text.

    Null and empty texts get the score of a text without any evidence.  Repeated
    rows get equal scores, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of limited size

    def compute(texts: list[str]) -> tuple[list]:
        model = shared.value
        scale = window_scale(model.toxic, model.ordinary)
        found = [evidence(scale.differences(text)) for text in texts]
        return ([logistic(sum(w * x for w, x in zip(model.weights, (*one, 1.0), strict=True))) for one in found],)

    return map_texts(docs, compute, "score double", keep)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic``, learned outside the held-out fold."""
    return train(*labelled_sample(docs, labels, "toxic", ~held_out(5, 0), SAMPLE_ROWS))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, sf_dir)
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
