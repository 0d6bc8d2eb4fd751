"""Groups spelling variants: rare words one edit away from a much more frequent word.

Two words differ by one inserted, deleted or replaced character exactly if their
common prefix and common suffix together reach the longer length less one.  One
of the two then covers half of the longer word.  So words are brought together by
their first half, and by their last half, and compared there in dense tiles:
matrices of code points, padded to equal width, give the common lengths of all
pairs of two blocks at once.  What leaves a tile is one row for each word, not
one for each pair.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.texts import documents, stored

find_runs = re.compile("[A-Za-zÀ-ÿ]+").findall
#: One in so many pairs of document and word loses a character.
TYPING_ERRORS = 97
SHORTEST = 5
RAREST = 3
#: A word's form has at least so many times its occurrences.
FORM_RATIO = 2
#: Words of a group that meet in one task, before the group is dealt out in blocks.
BLOCK = 4096
#: Words in a tile, fewer if they are very long, and words counted at once in a task.
TILE = 256
TILE_POINTS = 1 << 16
COUNTED = 500_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in the whole texts of ``docs``.

    Words are runs of Latin letters with A-Z in lower case.  Some lose a
    character, chosen by a checksum of document and word, which stands for typing
    errors.  Null and empty texts have no words, each repeated row counts, and a
    null ``doc_id`` counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if text is None:
                    continue
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(find_runs(text.encode().lower().decode())).items():
                    check = zlib.crc32(word.encode(), start)
                    if check % TYPING_ERRORS == 0:
                        at = check % len(word)
                        word = word[:at] + word[at + 1 :]
                    counts[word] += n
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": [*counts], "n": [*counts.values()]})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array([*counts], pa.string()), "n": pa.array([*counts.values()], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str]) -> np.ndarray:
    """One row for each word, padded with zeros to the longest, transposed: a row holds the same place of all words."""
    padded = np.array(words)
    points = padded.view(np.uint32).reshape(len(words), -1)
    return np.ascontiguousarray(points.T.astype(np.uint8 if points.max() < 256 else np.uint32))


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters from the start all pairs of words of two blocks have in common."""
    alike, length = np.ones((a.shape[1], b.shape[1]), bool), np.zeros((a.shape[1], b.shape[1]), np.int32)
    for x, y in zip(a, b, strict=False):
        alike &= x[:, None] == y
        if not alike.any():
            break
        length += alike
    return length


class Tiles:
    """Compares words that are sorted by length and group, and sums up what each finds."""

    def __init__(self, rows: dict[str, list]):
        self.words, n = rows["word"], np.array(rows["n"])
        keys = [*zip(*(rows[c] for c in (*GROUP, "cell")), strict=True)]
        self.group = np.cumsum([False, *(one != other for one, other in zip(keys, keys[1:], strict=False))])
        self.turned, self.longer, self.block, self.mixed = (np.array(rows[c]) for c in ("turned", "longer", "block", "mixed"))
        self.sizes = np.array([len(w) for w in self.words])
        self.order = np.array(sorted(range(len(n)), key=lambda row: (-rows["n"][row], self.words[row])))
        self.place = np.argsort(self.order)
        self.near = np.zeros(len(n), np.int64)
        self.best = np.full(len(n), len(n))

    def compare(self) -> Iterator[tuple[str, int, int]]:
        """(word, number of its near words, row of the most frequent one) for each word that has any here."""
        tiles, start = [], 0
        for stop, size in enumerate((self.longer[1:] + 1).tolist(), 1):
            if stop - start == TILE or (stop - start + 1) * size > TILE_POINTS:
                tiles.append(slice(start, stop))
                start = stop
        tiles.append(slice(start, len(self.words)))
        ahead = [code_points(self.words[t]) for t in tiles]
        back = [code_points([w[::-1] for w in self.words[t]]) for t in tiles]
        for i, a in enumerate(tiles):
            for j in range(i, len(tiles)):
                if self.group[a.stop - 1] < self.group[tiles[j].start]:
                    break
                self._add(a, tiles[j], common_lengths(ahead[i], ahead[j]), common_lengths(back[i], back[j]))
        for row in np.flatnonzero(self.near).tolist():
            yield self.words[row], int(self.near[row]), int(self.order[self.best[row]])

    def _add(self, a: slice, b: slice, prefix: np.ndarray, suffix: np.ndarray) -> None:
        i, j = np.nonzero(prefix + suffix >= self.longer[a][:, None] - 1)
        prefix, x, y = prefix[i, j], i + a.start, j + b.start
        longer = self.longer[x]
        near = (x < y) & (self.group[x] == self.group[y]) & (np.maximum(self.sizes[x], self.sizes[y]) == longer)
        near &= ~self.turned[x] | (prefix < longer // 2)  # else their first halves bring them together too
        near &= ~self.mixed[x] | (self.block[x] != self.block[y])  # else they meet within their block
        x, y = x[near], y[near]
        for one, other in ((x, y), (y, x)):
            np.add.at(self.near, one, 1)
            np.minimum.at(self.best, one, self.place[other])


GROUP = ["longer", "turned", "half"]


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: ``n_near``, and the most frequent one (``near``, ``near_n``).

    ``words`` has distinct ``word`` values without null characters, and ``n``.
    Of equally frequent near words the first in code-point order counts.  Words
    of a large group are dealt out in blocks, and each pair of blocks meets in a
    task of its own.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    rows = words.select("word", "n", lengths).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"))
    rows = rows.withColumn("half", F.expr("if(turned, right(word, longer div 2), left(word, longer div 2))"))
    large = rows.groupBy(*GROUP).agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1)).cast("int")
    dealt = rows.join(large, GROUP, "left").select(*rows.columns, blocks.alias("blocks"))
    dealt = dealt.withColumn("block", F.expr("cast(pmod(xxhash64(word), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cell = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    dealt = dealt.select(*rows.columns, "block", cell.alias("cell"), (F.col("block") != F.col("other")).alias("mixed"))
    # blocks a and b meet in cell (a, b); rows of a cell with a = b aren't mixed
    sorted_rows = dealt.repartition(*GROUP, "cell").sortWithinPartitions(*GROUP, "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            found = [(word, near, rows["n"][best], rows["word"][best]) for word, near, best in Tiles(rows).compare()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["word", "n_near", "near_n", "near"])

    found = sorted_rows.mapInArrow(run, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Sorted rows in parts of at least a few tiles that never cut a group in two."""
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        if waiting.num_rows < 4 * TILE:
            continue
        keys = [waiting.column(c).to_pylist() for c in (*GROUP, "cell")]
        last, cut = [k[-1] for k in keys], waiting.num_rows
        while cut and all(k[cut - 1] == v for k, v in zip(keys, last, strict=True)):
            cut -= 1
        if cut:
            yield waiting.slice(0, cut).to_pydict()
            waiting = waiting.slice(cut)
    if waiting is not None and waiting.num_rows:
        yield waiting.to_pydict()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it, for every row of ``word`` and ``form``.

    A form is more frequent than its word, so no chain comes back.  Each round
    doubles the steps taken: a few rounds reach the end of any chain.
    """
    roots, moved = stored(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        moved = bool(joined.where("next is not null").limit(1).count())
        roots = joined.select("word", "root")
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every row of ``words`` with its near words' number, its ``form`` with ``form_n``, and its ``root``.

    The form is the most frequent near word, if it has at least twice the word's
    occurrences.  The root is where following the forms ends: the word itself if
    it has none.  An empty table gives an empty one.
    """
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    formed = stored(
        near.select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of all documents, each with the word it is probably a variant of."""
    words = count_words(documents(spark, sf_dir)).where((F.length("word") >= SHORTEST) & (F.col("n") >= RAREST))
    return spelling_variants(stored(words, "words"))
