"""Document quality from rules that vote, weighed by how reliable each rule proves to be.

Asking a document to pass every rule rejects good ones as soon as one rule is
noisy.  Here each rule votes good, votes bad or abstains.  Expectation
maximisation estimates from the votes alone how far each vote can be trusted, and a
document stays if the votes make it more likely good than bad.  All of it runs as
column expressions; only the counts of vote patterns reach the driver, at most
three to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.texts import documents, stored

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes bad and when it votes good."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    mean_length, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    repeated, copied, capitals = F.col("n_repeat_words") / words, F.col("n_dup_lines") / lines, F.col("n_capitals") / F.greatest("word_chars", F.lit(1))
    return {
        "length": (F.col("n_words") < MIN_WORDS, F.col("n_words") >= 2 * MIN_WORDS),
        "word_length": ((mean_length < 2.5) | (mean_length > 12), mean_length.between(3.5, 9)),
        "symbols": (symbols > 0.2, symbols < 0.05),
        "symbol_runs": (F.col("n_symbol_runs") / words > 0.15, F.col("n_symbol_runs") / words < 0.04),
        "marks": (F.col("n_marks") / words > 0.6, F.col("n_marks") / words < 0.35),
        "repeated_words": (repeated > 0.3, repeated < 0.1),
        "copied_lines": (copied > 0.3, copied < 0.05),
        "capitals": (capitals > 0.4, capitals < 0.1),
    }


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def same(rows: Column, row: Column, at: Column) -> Column:
            return F.coalesce(F.get(rows, at)["h"] == row["h"], F.lit(False))

        places = bound(
            ordered,
            lambda rows: F.array_compact(
                F.transform(rows, lambda row, i: F.when(same(rows, row, i - 1) | same(rows, row, i + 1), row["i"]))
            ),
        )
        gaps = bound(F.sort_array(places), lambda at: F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    runs = bound(
        words,
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))
        ),
    )
    return bound(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules read, for every row; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    line_counts = bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = docs.select(
        "doc_id",
        counts.alias("words"),
        line_counts.alias("lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        (F.size(F.split(text, f"[{SYMBOLS}]+")) - 1).alias("n_symbol_runs"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", ""))).alias("n_marks"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
    )
    names = ("words.n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words",
             "lines.n_lines", "n_symbol_runs", "n_marks", "n_capitals")
    return found.select("doc_id", *[F.col(name).cast("long").alias(name.split(".")[-1]) for name in names])


def vote_weights(patterns: Mapping[Sequence[int], int], steps: int = 200) -> tuple[list[dict[int, float]], float]:
    """What each vote of each rule adds to the log odds of good quality, and the log odds before any vote.

    ``patterns`` counts each combination of votes (1 good, -1 bad, 0 none).
    Rules start as careful accusers: few documents are bad, a bad vote is rarely
    wrong, and good votes say little.  Expectation maximisation then re-estimates
    how often each rule votes so on good and on bad documents.  A vote never
    counts against its own meaning.  Without documents the start values stay.
    """
    width = len(next(iter(patterns), ()))
    given = [[{1: 0.8, 0: 0.18, -1: 0.02}] * width, [{1: 0.5, 0: 0.2, -1: 0.3}] * width]  # on good, on bad documents
    share, total = 0.9, sum(patterns.values())

    def weights() -> list[dict[int, float]]:
        logs = [{v: math.log(good[v] / bad[v]) for v in good} for good, bad in zip(*given, strict=True)]
        return [{1: max(0.0, w[1]), 0: 0.0, -1: min(0.0, w[-1])} for w in logs]

    for _ in range(steps if total else 0):
        weight, prior = weights(), math.log(share / (1 - share))
        seen = [[dict.fromkeys((1, 0, -1), 1.0) for _ in range(width)] for _ in range(2)]
        good = 0.0
        for votes, count in patterns.items():
            chance = 1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weight, votes, strict=True))))
            good += count * chance
            for j, vote in enumerate(votes):
                seen[0][j][vote] += count * chance
                seen[1][j][vote] += count * (1 - chance)
        given = [[{v: n / sum(rule.values()) for v, n in rule.items()} for rule in rules] for rules in seen]
        share = min(0.99, max(0.5, good / total))
    return weights(), math.log(share / (1 - share))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The measures of every row, ``base_failed`` for the two fixed limits, the ``probability`` of good quality, and ``kept``.

    ``base_failed`` holds for fewer than 50 words or more than half of the words
    in repeated runs; such documents are never kept.  Repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    counted = stored(measures(docs), "quality")
    vote = {name: F.when(bad, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0)) for name, (bad, good) in rules().items()}
    patterns = counted.groupBy(*[v.alias(name) for name, v in vote.items()]).count().collect()
    weights, prior = vote_weights({tuple(row[:-1]): row[-1] for row in patterns})
    odds = F.lit(prior)
    for cast, weight in zip(vote.values(), weights, strict=False):
        odds += F.when(cast == 1, weight[1]).when(cast == -1, weight[-1]).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "probability": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measures and verdict for every document."""
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    return judge_quality(documents(spark, sf_dir)).select(*columns)
