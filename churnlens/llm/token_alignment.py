"""Which tokens of two tokenizers cover the same bytes, and how usual each pairing is in the corpus.

Both tokenizers cut a text into pieces.  Where both end a token at the same byte,
the text can be cut without breaking a token of either.  Such shared cuts are
found by divide and conquer: take a common end near the middle, then do the same
with both halves; a stretch without one is a group.  Within a group, an A and a
B token are linked if their bytes overlap.

No token of either vocabulary goes on past a space that follows other text.  So
each stretch up to such a space is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from bisect import bisect_left
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bpe import byte_symbols
from churnlens.llm.texts import documents, map_texts, stored

#: From a space to the next one that follows something else than white space.
find_stretches = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?+)*+").findall
#: How byte-level BPE vocabularies split a text before they merge.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stretches kept in a worker before it starts anew, and the longest kept.
CACHED_STRETCHES = 300_000
CACHED_LENGTH = 64
#: A pair of ids as one number: the A id above these bits, the B id below.
B_BITS = 32


class Stretch(NamedTuple):
    """Tokens, groups and links of a part of a text; ``groups`` is None if the tokens don't spell it."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str | None
    pairs: bytes


def shared_cuts(a: list[int], b: list[int]) -> list[int]:
    """Offsets at which both tokenizations end a token, given the ends of their tokens in ascending order.

    The last ends are equal.  The search for a common end starts at the middle A
    token and moves outwards, looking each end up in B by bisection.
    """
    found, open_parts = [], [(0, len(a) - 1, 0, len(b) - 1)]  # ends before the last one of each part
    while open_parts:
        a_from, a_to, b_from, b_to = open_parts.pop()
        if a_from >= a_to or b_from >= b_to:
            continue
        middle = (a_from + a_to) // 2
        for away in range(a_to - a_from + 1):
            i = middle + (away + 1) // 2 if away % 2 else middle - away // 2
            if not a_from <= i < a_to:
                continue
            j = bisect_left(b, a[i], b_from, b_to)
            if j < b_to and b[j] == a[i]:
                found.append(a[i])
                open_parts += [(a_from, i, b_from, j), (i + 1, a_to, j + 1, b_to)]
                break
    return [*sorted(found), a[-1]] if a else []


class Aligner:
    """Aligns texts between a byte-level BPE vocabulary (A) and a sentencepiece vocabulary (B)."""

    def __init__(self, a_definition: str, b_model: bytes):
        spec = json.loads(a_definition)
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        special = {token["content"] for token in spec["added_tokens"]}  # their strings in texts are plain text
        ranks = {bytes([byte_of[c] for c in token]): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._a = tiktoken.Encoding("a", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self._space = [self._b.piece_to_id("▁")]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self._a_sizes = np.zeros(max(ranks.values()) + 1, int)
        self._a_sizes[[*ranks.values()]] = [*map(len, ranks)]
        self._b_sizes = np.array([*map(len, self._b_bytes)])
        self._known: dict[str, Stretch] = {}

    def _learn(self, new: list[str]) -> dict[str, Stretch]:
        """Encodes stretches together, which is much faster than one by one, and aligns each."""
        new.sort(key=lambda s: s[-1].isspace())  # only those at the end of a text, which can't be followed by others
        inner = sum(not s[-1].isspace() for s in new)
        a = self._a.encode_ordinary("".join(new[:inner]))
        for stretch in new[inner:]:
            a += self._a.encode_ordinary(stretch)
        encoded = [found or self._space for found in self._b.encode([s[1:] for s in new], num_threads=1)]  # which puts the space back
        b = [*chain.from_iterable(encoded)]
        contents = [s.encode() for s in new]
        ends = np.cumsum([*map(len, contents)])
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        a_to, b_to = (np.searchsorted(a_ends, ends) + 1).tolist(), np.cumsum([*map(len, encoded)])
        late = np.diff(b_ends[b_to - 1] - ends, prepend=0).cumsum()  # by so much B's tokens have got out of step
        b_ends = (b_ends - np.repeat(np.concatenate([[0], late[:-1]]), np.diff(b_to, prepend=0))).tolist()
        a_ends, b_to = a_ends.tolist(), b_to.tolist()
        spelled = b"".join([self._b_bytes[i] for i in b]) == b"".join(contents)
        made, i, j = {}, 0, 0
        for stretch, content, i_to, j_to, ids in zip(new, contents, a_to, b_to, encoded, strict=True):
            if spelled or b"".join([self._b_bytes[x] for x in ids]) == content:
                made[stretch] = aligned(a[i:i_to], ids, a_ends[i:i_to], b_ends[j:j_to])
            else:
                made[stretch] = Stretch(0, 0, 0, None, b"")
            i, j = i_to, j_to
        return made

    def align(self, texts: list[str]) -> list[list[Stretch]]:
        """For each text, the stretches of a space and the text, in order."""
        cut, known = [find_stretches(" " + text) if text else [] for text in texts], self._known
        if len(known) > CACHED_STRETCHES:
            known.clear()
        new = [*set().union(*cut).difference(known)]
        made = self._learn(new) if new else {}
        known.update((s, found) for s, found in made.items() if len(s) <= CACHED_LENGTH)
        return [[known.get(s) or made[s] for s in stretches] for stretches in cut]


def aligned(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]) -> Stretch:
    """Groups and links of two tokenizations of the same bytes."""
    if a_ends == b_ends:
        pairs = [x << B_BITS | y for x, y in zip(a, b, strict=True)]
        return Stretch(len(a), len(b), len(a), ";".join([f"{x}|{y}" for x, y in zip(a, b, strict=True)]), array("q", pairs).tobytes())
    groups, pairs, i, j = [], [], 0, 0
    for cut in shared_cuts(a_ends, b_ends):
        i_from, j_from = i, j
        while True:  # both tokens at hand overlap; go on from the one that ends first
            pairs.append(a[i] << B_BITS | b[j])
            a_end, b_end = a_ends[i], b_ends[j]
            i += a_end <= b_end
            j += b_end <= a_end
            if a_end == b_end == cut:
                break
        groups.append(",".join([str(x) for x in a[i_from:i]]) + "|" + ",".join([str(y) for y in b[j_from:j]]))
    return Stretch(len(a), len(b), len(groups), ";".join(groups), array("q", pairs).tobytes())


@lru_cache(maxsize=1)
def aligner(a_definition: str, b_model: bytes) -> Aligner:
    """One aligner for each worker process, with the stretches it has met."""
    return Aligner(a_definition, b_model)


def vocabularies(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Contents of the two vocabulary files, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as a_file, open(os.path.join(folder, b), "rb") as b_file:
        return a_file.read(), b_file.read()


def align_texts(docs: DataFrame, definitions: tuple[str, bytes], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, token, group and link counts, a digest of the ``groups``, and the linked id ``pairs`` with their ``times``.

    Groups read ``a1,a2|b1;a3|b2``.  A null or empty text, and one that a
    tokenizer changes, has no tokens and an empty digest.  Rows are handled one
    by one: repeated rows give repeated results, other columns are ignored, and
    an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definitions)  # two vocabulary files, whatever the corpus

    def compute(texts: list[str]) -> list[list]:
        rows = []
        for parts in aligner(*shared.value).align(texts):
            if not parts or any([p.groups is None for p in parts]):
                rows.append((0, 0, 0, 0, "", [], []))
                continue
            n_a, n_b, n_groups, groups, pairs = zip(*parts, strict=True)
            linked = np.frombuffer(b"".join(pairs), np.int64)
            found, times = np.unique(linked, return_counts=True)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            rows.append((sum(n_a), sum(n_b), sum(n_groups), len(linked), digest, found, times))
        return [*map(list, zip(*rows, strict=True))]

    columns = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    return map_texts(docs, compute, columns, keep)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of ``rows`` that have it linked, and whether that is the ``best`` count of its A id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("rows"))
    a = F.shiftright("pair", B_BITS).alias("a")
    most = counts.groupBy(a).agg(F.max("rows").alias("most"))
    return counts.select("*", a).join(most, "a").select("pair", "rows", (F.col("rows") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the most usual for their A id, and ``count_sum`` over all links.

    ``aligned`` is a stored result of :func:`align_texts` that holds ``nth``, a
    number of each row.  The counts are joined by pair at any corpus size.
    """
    links = aligned.select("nth", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    links = links.toDF("nth", "pair", "times").join(count_pairs(aligned).hint("shuffle_hash"), "pair")
    sums = links.groupBy("nth").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum")
    )
    return aligned.join(sums, "nth", "left").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token groups and links of every document between two vocabularies, and how usual its links are."""
    docs = documents(spark, sf_dir).select("doc_id", "text", F.monotonically_increasing_id().alias("nth"))
    aligned = stored(align_texts(docs, vocabularies(), ("nth", "doc_id")), "alignment")
    return weigh_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
