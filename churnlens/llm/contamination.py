"""Benchmark questions that leaked into documents, also with other numbers, names and units.

Text is turned into a template first: numbers, units after a number, and names
(capitalised words inside a sentence) become placeholders, so a question asked
again with other values keeps its template.  A name of several words has one
placeholder, and so has a number with its unit.  Windows of template words that
documents share with a benchmark item are found by hash.  Windows on one diagonal
belong to one copy, and so do those on diagonals nearby that follow in order, as
after an inserted word.  A copy counts if it covers most of the item and if its
slots are filled consistently: each value of the item always stands for the same
value in the document.

The benchmark is the query set.  It goes to the tasks in blocks of limited size,
and each document is read once for each block, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from churnlens.llm.substrings import run_hashes
from churnlens.llm.texts import documents, find_words

#: Template words in a window; shorter items are one window.
WINDOW_WORDS = 8
#: Words that may be added or left out between two windows of one copy.
MAX_DRIFT = 8
#: Share of an item's words that matching windows must cover.
MIN_COVERED = 0.6
#: Characters of benchmark text in a block.
BLOCK_CHARS = 20_000_000
#: Words that a worker remembers before it starts anew.
CACHED_WORDS = 500_000

NUMBER, NAME = "<number>", "<name>"
number = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?").fullmatch
glued = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*([^\W\d_]+|°[CF])").fullmatch
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros percent degree degrees".split()
)
EDGES = ".,;:!?\"'()[]{}*_#&$%|<>"


class Templates:
    """Turns texts into template word hashes, remembering words."""

    placeholders = {kind: xxhash.xxh64_intdigest(kind) for kind in (NUMBER, NAME)}

    def __init__(self):
        self._place: dict[str, int] = {}
        #: For each known word: its hash at the start of a sentence and inside it, then whether it is a word at all,
        #: a number, a unit, the end of a sentence, and followed by a punctuation mark.
        self._hashes = np.zeros((2, CACHED_WORDS), np.uint64)
        self._flags = np.zeros((5, CACHED_WORDS), bool)

    def _describe(self, word: str) -> tuple[tuple[int, int], tuple[bool, bool, bool, bool, bool]]:
        if word.isalpha() and word.islower():  # most words
            plain = xxhash.xxh64_intdigest(word)
            return (plain, plain), (True, False, word in UNITS, False, False)
        value = word.strip(EDGES)
        lower = value.lower()
        plain = inside = xxhash.xxh64_intdigest(lower)
        is_number = bool(value) and not value.isalpha() and bool(number(value) or glued(value))
        if is_number:
            plain = inside = self.placeholders[NUMBER]
        elif value[:1].isupper() and value[1:].islower():
            inside = self.placeholders[NAME]
        ends = word.rstrip("\"')*_#&$%").endswith((".", "!", "?", ":"))
        return (plain, inside), (bool(value), is_number, lower in UNITS, ends, not word.endswith(value))

    def __call__(self, text: str) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Template word hashes of ``text``, its words, and the first and last of them that each hash stands for.

        Words without letters or digits aren't part of a template.
        """
        known, words = self._place, find_words(text)
        if len(known) + len(words) > self._flags.shape[1]:
            known.clear()
            if len(words) > self._flags.shape[1]:
                self._hashes, self._flags = np.zeros((2, len(words)), np.uint64), np.zeros((5, len(words)), bool)
        new, start = list({*words}.difference(known)), len(known)
        if new:
            hashes, flags = zip(*[self._describe(word) for word in new], strict=True)
            self._hashes[:, start : start + len(new)] = np.array(hashes, np.uint64).T
            self._flags[:, start : start + len(new)] = np.array(flags, bool).T
            known.update(zip(new, range(start, start + len(new)), strict=True))
        places = np.array([known[word] for word in words], np.int64)
        used = np.flatnonzero(self._flags[0, places])
        places = places[used]
        _, numbers, units, ends, stops = self._flags[:, places]
        first, counted = np.ones(len(places), bool), np.zeros(len(places), bool)
        first[1:], counted[1:] = ends[:-1], numbers[:-1]
        plain, inside = self._hashes[:, places]
        hashes = np.where(first, plain, inside)
        more = counted & units  # belongs to the word before
        names = (hashes == np.uint64(self.placeholders[NAME])) & ~more
        more[1:] |= names[1:] & names[:-1] & ~stops[:-1]
        begins = np.flatnonzero(~more)
        last = np.append(begins[1:], len(used))[: len(begins)] - 1
        return hashes[begins], words, np.column_stack([used[begins], used[last]])


def slot_value(words: list[str]) -> tuple[str, ...]:
    """The parts of a value in lower case; ``5km`` has the same as ``5 km``."""
    parts = [part for word in words if (part := word.strip(EDGES).lower())]
    if len(parts) == 1 and (found := glued(parts[0])):
        return parts[0][: found.start(1)], found[1]
    return tuple(parts)


class Leak(NamedTuple):
    item: int
    words: int
    covered: int
    changed: int


def aligned(diagonals: dict[int, list[int]], length: int, least: float) -> Iterator[dict[int, int]]:
    """Places of an item with their places in a document, for each possible copy that covers ``least`` places.

    ``diagonals`` has the starts of matching windows in the item by how far the
    document's are shifted.  A copy lies on one diagonal, or goes on from one to
    another within MAX_DRIFT, in order on both sides.
    """
    runs: list[tuple[int, int, int]] = []  # first place, end and shift of windows without a gap
    for shift, places in diagonals.items():
        covered = sorted({place + k for place in places for k in range(length)})
        if len(covered) >= least:
            yield {p: p + shift for p in covered}
        begin = covered[0]
        for a, b in zip(covered, [*covered[1:], None], strict=True):
            if b != a + 1:
                runs.append((begin, a + 1, shift))
                begin = b
    if len(diagonals) == 1:
        return
    chains: dict[int, list[tuple[int, int, tuple | None]]] = {}  # by shift: words covered, end, and the (run, start, chain before)
    for begin, end, shift in sorted(runs):
        best = end - begin, end, (shift, begin, end, None)
        for near in range(shift - MAX_DRIFT, shift + MAX_DRIFT + 1):
            for size, before, chain in chains.get(near, ()):
                start = max(begin, before, before + near - shift)  # after the chain on both sides
                if start < end and size + end - start > best[0]:
                    best = size + end - start, end, (shift, start, end, chain)
        chains.setdefault(shift, []).append(best)
        if best[0] >= least and best[2][3] is not None:
            found, chain = {}, best[2]
            while chain is not None:
                found.update((p, p + chain[0]) for p in range(chain[1], chain[2]))
                chain = chain[3]
            yield found


class BenchmarkIndex:
    """Windows of benchmark items by hash."""

    def __init__(self, texts: tuple[str, ...], covered: float = MIN_COVERED):
        self._least = covered
        self._templates = Templates()
        self._items = []
        for text in texts:
            hashes, words, used = self._templates(text)
            self._items.append((hashes, [slot_value(words[a : b + 1]) for a, b in used.tolist()]))
        hashes, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        self._short = sorted({len(words) for words, _ in self._items if 0 < len(words) < WINDOW_WORDS})
        for item, (words, _) in enumerate(self._items):
            if len(words):
                found = run_hashes(words, min(WINDOW_WORDS, len(words)))
                hashes.append(found)
                items.append(np.full(len(found), item))
                places.append(np.arange(len(found)))
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self._hashes, self._item, self._place = (np.concatenate(x)[order] for x in (hashes, items, places))
        self._filter = np.zeros(1 << 20, bool)  # by the first 20 bits of a hash: whether any window has them
        self._filter[self._hashes >> np.uint64(44)] = True

    def leaks(self, text: str) -> list[Leak]:
        """The items that ``text`` holds, at their best place."""
        words, written, used = self._templates(text)
        best: dict[int, Leak] = {}
        for length in (*self._short, WINDOW_WORDS):
            windows = run_hashes(words, length)
            starts = np.flatnonzero(self._filter[windows >> np.uint64(44)])  # few windows get past this
            low, high = (np.searchsorted(self._hashes, windows[starts], side) for side in ("left", "right"))
            copies: dict[int, dict[int, list[int]]] = {}
            for start, first, last in zip(starts.tolist(), low.tolist(), high.tolist(), strict=True):
                for row in range(first, last):
                    item, place = int(self._item[row]), int(self._place[row])
                    if min(WINDOW_WORDS, len(self._items[item][0])) == length:
                        copies.setdefault(item, {}).setdefault(start - place, []).append(place)
            for item, diagonals in copies.items():
                size = len(self._items[item][0])
                for found in aligned(diagonals, length, self._least * size):
                    at = {p: used[q].tolist() for p, q in found.items()}
                    changed = self._changed_slots(self._items[item][1], {p: slot_value(written[a : b + 1]) for p, (a, b) in at.items()})
                    if changed is not None:
                        leak = Leak(item, size, len(found), changed)
                        best[item] = max(best.get(item, leak), leak, key=lambda x: (x.covered, -x.changed))
        return list(best.values())

    @staticmethod
    def _changed_slots(item: list[tuple[str, ...]], found: dict[int, tuple[str, ...]]) -> int | None:
        """How many of the item's values have another one in the document; None if a value stands for two.

        Of a name or number with more parts on one side, the first parts are compared.
        """
        meaning: dict[str, str] = {}
        longer: set[str] = set()
        for place, value in found.items():
            for ours, theirs in zip(item[place], value, strict=False):
                if meaning.setdefault(ours, theirs) != theirs:
                    return None
            if len(item[place]) != len(value):
                longer.add(item[place][0])
        return sum(a != b or a in longer for a, b in meaning.items())


@lru_cache(maxsize=1)
def benchmark_index(texts: tuple[str, ...], covered: float) -> BenchmarkIndex:
    """One index for each worker process, with the words it has met."""
    return BenchmarkIndex(texts, covered)


def blocks(benchmark: DataFrame, chars: int) -> Iterator[list]:
    """The rows of ``benchmark`` in lists of about ``chars`` characters."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("length(text) > 0").toLocalIterator():
        block.append(row)
        size += len(row["text"])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = MIN_COVERED, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and ``changed_values`` for each item that a document holds.

    ``changed_values`` is 0 for verbatim copies.  Null and empty texts, on either
    side, match nothing.  Repeated items are each reported, repeated rows of
    ``docs`` as well; an empty benchmark gives an empty result.
    """
    schema = StructType([docs.schema["doc_id"], StructField("item_id", benchmark.schema["item_id"].dataType)])
    for name in ("item_words", "covered_words", "changed_values"):
        schema = schema.add(name, IntegerType())
    result = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark, block_chars):
        result = result.union(_leaks_of_block(docs, block, covered, schema))
    return result


def _leaks_of_block(docs: DataFrame, block: list, covered: float, schema: StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(([row["item_id"] for row in block], tuple(row["text"] for row in block)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        index = benchmark_index(texts, covered)
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for leak in index.leaks(text or ""):
                    rows.append(row)
                    found.append((ids[leak.item], leak.words, leak.covered, leak.changed))
            if rows:
                columns = [pa.array(list(column)) for column in zip(*found, strict=True)]
                columns = [batch.column(0).take(pa.array(rows)), columns[0], *[c.cast(pa.int32()) for c in columns[1:]]]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = MIN_COVERED, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    for block in blocks(benchmark, block_chars):
        docs = _clear_of_block(docs, tuple(row["text"] for row in block), covered)
    return docs


def _clear_of_block(docs: DataFrame, items: tuple[str, ...], covered: float) -> DataFrame:
    shared, place = docs.sparkSession.sparkContext.broadcast(items), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = benchmark_index(shared.value, covered)
        for batch in batches:
            yield batch.filter(pa.array([not index.leaks(text or "") for text in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items in every document, with the share of the item that is covered."""
    found = find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.withColumn("share", F.round(F.col("covered_words") / F.col("item_words"), 4))
