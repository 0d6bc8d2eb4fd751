"""Passages that repeat across documents, removed at every place but the first.

A passage repeats if it has 20 words or more that occur earlier in the corpus.
Each window of 20 words is looked up by its hash, and the words of all windows
that occur earlier go; this also covers windows across two earlier passages.

Indexing every window of a large corpus would cost many times its size.  Each
window is therefore filed under its anchor, the smallest hash among its runs of
five words.  Equal windows have equal anchors, and neighbouring windows mostly
share one, so counting anchors is cheap.  Only windows whose anchor occurs twice
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.texts import documents, find_words, map_texts, stored

#: Words in a window, and in the runs that its anchor is chosen from.
WINDOW_WORDS = 20
RUN_WORDS = 5
#: The start that stands for a whole document.
WHOLE = -1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive items."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length if count else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mixed(total)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def anchors(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of ``text``, the anchor of each window, and whether it is another place than the window before has."""
    words = find_words(text)
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    if len(words) < WINDOW_WORDS:
        return hashes, hashes[:0], np.zeros(0, bool)
    runs = run_hashes(hashes, RUN_WORDS)
    smallest = smallest_in_windows(runs, WINDOW_WORDS - RUN_WORDS + 1)
    moved = np.ones(len(smallest), bool)
    moved[1:] = (smallest[1:] != smallest[:-1]) | (runs[: len(smallest) - 1] == smallest[:-1])
    return hashes, smallest, moved


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, times, docs = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if doc is None:
                continue
            _, smallest, moved = anchors(text or "")
            values, counts = np.unique(smallest[moved], return_counts=True)
            found.append(values)
            times.append(counts)
            docs.append(np.full(len(values), doc, np.int64))
        if found:
            columns = np.concatenate(found).view(np.int64), np.concatenate(docs), np.concatenate(times).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "doc_id", "times"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a repeated anchor.  Equal ones at another place than the first in a batch are ``known`` to repeat."""
    for batch in batches:
        parts = []
        for doc, text, repeated in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if doc is None or not repeated:
                continue
            hashes, smallest, _ = anchors(text or "")
            starts = np.flatnonzero(np.isin(smallest, np.array(repeated, np.int64).view(np.uint64)))
            if len(starts):
                windows = run_hashes(hashes, WINDOW_WORDS)
                parts.append((windows[starts], smallest[starts], np.full(len(starts), doc, np.int64), starts))
        if not parts:
            continue
        window, anchor, doc, start = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((start, doc, anchor, window))
        window, anchor, doc, start = window[order], anchor[order], doc[order], start[order]
        new = np.ones(len(window), bool)
        new[1:] = (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        known = (doc != doc[first]) | (start != start[first])  # repeated rows of a document have the same places
        window = np.where(known, mixed(doc.astype(np.uint64) + mixed(start.astype(np.uint64))), window)  # these need no company
        columns = [window.view(np.int64), anchor.view(np.int64), doc, start, known]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "anchor", "doc_id", "start", "known"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``start`` of each window that also starts earlier; ``start`` is WHOLE for copies of an earlier document.

    Earlier means a smaller ``doc_id``, or the same one and an earlier word.
    """
    texts = docs.select("doc_id", "text")
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(digests.join(first, "digest").where("doc_id > first").select("doc_id"), "copies")
    single = texts.join(copies, "doc_id", "left_anti")

    found = single.mapInArrow(_anchor_rows, "anchor long, doc_id long, times long")
    repeated = found.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    wanted = found.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))
    # remove_repeats() joins the texts by the same column once more, so Spark deals them out only once
    windows = texts.join(wanted, "doc_id", "left").mapInArrow(
        _window_rows, "window long, anchor long, doc_id long, start long, known boolean"
    )
    order = Window.partitionBy("window", "anchor").orderBy("doc_id", "start")
    later = windows.withColumn("nth", F.dense_rank().over(order)).where("known or nth > 1").select("doc_id", "start")
    return later.union(copies.select("doc_id", F.lit(WHOLE).cast("long")))


def without_repeats(text: str, starts: list[int] | None) -> tuple[int, int, str]:
    """Words in ``text``, words covered by the windows at ``starts``, and the other words joined by spaces."""
    words = find_words(text)
    covered = np.zeros(len(words) + 1, np.int64)
    if starts and len(words) >= WINDOW_WORDS:
        if WHOLE in starts:
            return len(words), len(words), ""
        at = np.unique(np.array(starts))
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW_WORDS, -1)
    kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    return len(words), len(words) - len(kept), " ".join([words[i] for i in kept.tolist()])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words (joined by spaces) of every row.

    A null text has no words.  Rows without ``doc_id`` are kept whole and serve
    no other row as a source.  Repeated rows of one ``doc_id`` are one document:
    they get the same result and aren't duplicates of each other.
    """
    starts = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    marked = docs.select("doc_id", "text").join(starts, "doc_id", "left")

    def compute(texts: list[str], found: list) -> list:
        return list(zip(*[without_repeats(*row) for row in zip(texts, found, strict=True)], strict=True)) or [[], [], []]

    return map_texts(marked, compute, "n_words long, n_removed long, kept string", also=("starts",))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    cleaned = remove_repeats(documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
