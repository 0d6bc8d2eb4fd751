"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

A merge-by-merge encoder rescans a word after each merge.  Here each prefix of a
word stores one thing: the last token of its encoding.  That token is unique.
It is the vocabulary token that ends at the prefix, and that forms a compatible
pair with the last token of what is left of it: merging would never have joined
characters across the border of the two.  Following the stored tokens back from
the end of the word gives the exact ids.

The vocabulary file is a word-level BPE of the ``tokenizers`` library: NFC, lower
case, white space dropped, a suffix that marks word ends, byte-level symbols.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.texts import documents, find_words, map_texts

#: Closes a word inside the automaton; byte-level symbols never contain a space.
END = " "
NEVER = float("inf")
#: Entries kept in a worker's caches of words and token pairs before they start anew.
CACHED_WORDS = 200_000
CACHED_PAIRS = 300_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordBpe:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_of = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(pattern).findall
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._special, self._has_special = special.split, special.search
        self._spaced = {i: " " + t for i, t in self.token_of.items()}
        self._symbols = str.maketrans({chr(b): s for b, s in byte_symbols().items()})
        self._rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self._rank[pair] = rank
            parts.setdefault(vocab[left + right], pair)
        self._edges: dict[int, tuple[list, list]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, tuple[bytes, str]] = {}
        self._encoded: dict[str, tuple[bytes, str]] = {}
        self._automaton = ahocorasick.Automaton()
        for token, i in sorted(vocab.items(), key=lambda item: self._rank.get(parts.get(item[1]), -1)):
            if i in parts:
                left, right = parts[i]
                if left not in self._edges or right not in self._edges or not self._compatible(left, right, self._rank[left, right]):
                    continue  # merging never yields this token
            elif len(token.removesuffix(suffix)) != 1:
                continue
            self._edges[i] = self._edge(i, parts, 0), self._edge(i, parts, 1)
            key = token.removesuffix(suffix) + END if token.endswith(suffix) else token
            self._automaton.add_word(key, (len(key), i))
        self._pairs.clear()
        self._automaton.make_automaton()

    def _edge(self, token: int, parts: dict, side: int) -> list[tuple[int, int, float]]:
        """The tokens that stand at one end of ``token`` while it grows: (token, made at rank, merged on at rank)."""
        found, until = [], NEVER
        while token in parts:
            born = self._rank[parts[token]]
            found.append((token, born, until))
            token, until = parts[token][side], born
        return [*found, (token, -1, until)][::-1]

    def _compatible(self, left: int, right: int, before: float = NEVER) -> bool:
        """True if merging the characters of both tokens never joins any across their border, up to rank ``before``."""
        lefts, rights = self._edges[left][1], self._edges[right][0]
        i = j = 0
        while True:
            (a, _, a_ends), (b, _, b_ends) = lefts[i], rights[j]
            rank = self._rank.get((a, b), NEVER)
            if rank < before and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:  # of equal merges the left one comes first
                i += 1
            else:
                j += 1

    def encode_word(self, symbols: str) -> tuple[int, ...]:
        """The ids of one word, given as byte-level symbols."""
        last: list[int | None] = [None] * (len(symbols) + 2)
        size = last.copy()
        pairs = self._pairs
        for end, (length, token) in self._automaton.iter(symbols + END):
            end += 1
            if last[end] is not None:
                continue
            if length != end:
                before = last[end - length]
                if before is None:
                    continue
                pair = before, token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self._compatible(before, token)
                if not fits:
                    continue
            last[end], size[end] = token, length
        ids, end = [], len(symbols) + 1
        while end:
            ids.append(last[end])
            end -= size[end]
        return tuple(ids[::-1])

    def _encode_piece(self, piece: str) -> tuple[bytes, str]:
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1")
        ids = self.encode_word(symbols.translate(self._symbols) if not symbols.isalnum() or symbols is not piece else piece)
        return self._packed(ids)

    def _packed(self, ids: tuple[int, ...]) -> tuple[bytes, str]:
        """Ids as bytes, and what they decode to after a space."""
        return array("I", ids).tobytes(), "".join([self._spaced[i] for i in ids])

    def _encode_run(self, run: str) -> tuple[bytes, str]:
        """Ids and decoded text of what stands between white space."""
        found = []
        for part in self._special(run) if self._has_special(run) else (run,):
            if part in self.special:
                found.append(self._packed((self.special[part],)))
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for piece in self._pieces(part.lower()):
                known = self._encoded.get(piece)
                if known is None:
                    if len(self._encoded) >= CACHED_WORDS:
                        self._encoded.clear()
                    known = self._encoded[piece] = self._encode_piece(piece)
                found.append(known)
        if len(found) == 1:
            return found[0]
        return b"".join([ids for ids, _ in found]), "".join([decoded for _, decoded in found])

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """The ids of ``text`` as little-endian 32-bit integers, and the text they decode to."""
        runs, known = find_words(text), self._words
        if len(known) + len(runs) > CACHED_WORDS:
            known.clear()
        for run in {*runs}.difference(known):
            known[run] = self._encode_run(run)
        found = [known[run] for run in runs]
        return b"".join([ids for ids, _ in found]), "".join([decoded for _, decoded in found])[1:]

    def encode(self, text: str) -> list[int]:
        return array("I", self.encode_and_decode(text)[0]).tolist()

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.token_of[i] for i in ids])


@lru_cache(maxsize=2)
def word_bpe(definition: str) -> WordBpe:
    """One tokenizer for each worker process, with the words it has met."""
    return WordBpe(definition)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a vocabulary file, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``ids`` (token ids as little-endian 32-bit integers) and ``decoded`` of every text.

    A null or empty text has no ids and decodes to an empty text.  Rows are
    handled one by one: repeated rows and any other columns change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, whatever the corpus

    def compute(texts: list[str]) -> tuple[list, list]:
        tokenizer = word_bpe(shared.value)
        found = [tokenizer.encode_and_decode(text) for text in texts]
        return [ids for ids, _ in found], [decoded for _, decoded in found]

    return map_texts(docs, compute, "ids binary, decoded string", keep)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_texts(documents(spark, sf_dir), tokenizer_definition())
    return encoded.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
