"""Small document tables for the corpus tests. All texts, ids and credentials in these tests are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark: SparkSession, texts: list, schema: str = SCHEMA) -> DataFrame:
    """A documents table with ids from 0, or with the given (id, text) pairs."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in pairs], schema)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiourstnl") for _ in range(rng.randint(2, 8))) for _ in range(words))


#: Null, empty and blank texts, repeated rows and keys, a null key, odd characters, one word that never ends.
ODD_ROWS = [
    (0, None), (1, ""), (2, " \t\n"), (3, prose(1, 60)), (3, prose(1, 60)), (4, prose(1, 60)), (4, "another text"),
    (None, prose(2, 30)), (None, None), (5, "x" * 200_000), (6, "ab " * 30_000), (7, "é漢😀\x00\x1c ﬁ Σ "), (8, 'token = "' + "a1" * 20),
]
