"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

The best segmentation of a word is the one with the highest sum of piece scores.
An Aho-Corasick automaton lists every vocabulary piece in the word, by where it
ends; for each prefix the dynamic programme keeps the best score and the number
of pieces that reach it.  Ties go to the longest last piece, as in the unigram
model of the ``tokenizers`` library, so counts agree with it exactly.

Text is cut as that library's Metaspace step does: a space becomes ``▁`` and
starts a word, and the first word gets one too.  A character outside the
vocabulary counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.texts import documents, map_texts

SPACE = "▁"
#: How far below the lowest piece score an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers before it starts anew.
CACHED_WORDS = 250_000


class UnigramCounter:
    """Counts the tokens of texts for a vocabulary of (piece, score) pairs."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        best = [float("-inf")] * (len(word) + 1)
        pieces = [0] * (len(word) + 1)
        best[0], done = 0.0, 0

        def settle(upto: int) -> None:
            """Let unknown characters end the prefixes up to ``upto``, once all pieces have."""
            nonlocal done
            while done < upto:
                char = word[done]
                if char not in self._automaton and best[done] + self._unknown > best[done + 1]:
                    best[done + 1] = best[done] + self._unknown
                    pieces[done + 1] = pieces[done] + len(char.encode())
                done += 1

        for last, (length, score) in self._automaton.iter(word):
            if done < last:
                settle(last)
            end = last + 1
            reached = best[end - length] + score
            if reached > best[end]:  # pieces come longest first, so the longest wins a tie
                best[end], pieces[end] = reached, pieces[end - length] + 1
        settle(len(word))
        return pieces[-1]

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        counts = self._counts
        marked = text.replace(SPACE, " ")
        words = marked.removeprefix(" ").split(" ") if marked else []
        if len(counts) + len(words) > CACHED_WORDS:
            counts.clear()
        for word in {*words}.difference(counts):
            counts[word] = self.count_word(SPACE + word)
        return sum([counts[word] for word in words])


@lru_cache(maxsize=2)
def unigram_counter(vocabulary: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """One counter for each worker process, with the words it has met."""
    return UnigramCounter(vocabulary)


def unigram_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a sentencepiece file, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return tuple((pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size()))


def count_tokens(docs: DataFrame, vocabulary: Sequence[tuple[str, float]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``n_tokens`` of every text; a null or empty text has none.

    Each row is counted by itself: repeated rows give repeated results, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))  # one vocabulary, whatever the corpus

    def compute(texts: list[str]) -> tuple[list]:
        counter = unigram_counter(shared.value)
        return ([counter.count(text) for text in texts],)

    return map_texts(docs, compute, "n_tokens long", keep)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(documents(spark, sf_dir), unigram_vocabulary())
