"""Token alignment and spelling variants, against plain searches over all pairs. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from churnlens.llm import spelling, token_alignment
from tests.llm.helpers import ODD_ROWS, prose, table


def plain_alignment(texts: list) -> list[tuple]:
    """The whole result by cutting whole texts and comparing the byte ranges of all tokens."""
    a_file, b_file = token_alignment.vocabularies()
    a_model, b_model = tokenizers.Tokenizer.from_str(a_file), sentencepiece.SentencePieceProcessor(model_proto=b_file)
    a_model.encode_special_tokens = True
    rows, holders, known = [], Counter(), token_alignment.aligner(a_file, b_file)
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        parts = [known._a.decode_single_token_bytes(i) for i in a], [known._b_bytes[i] for i in b]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append(None)
            continue
        ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
        groups, links, at = [], [], [0, 0]
        for cut in sorted({*ends[0]} & {*ends[1]}):
            to = [e.index(cut) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, ids[f:t])) for ids, f, t in zip((a, b), at, to)))
            at = to
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                if max(ends[0][i] - len(parts[0][i]), ends[1][j] - len(parts[1][j])) < min(ends[0][i], ends[1][j]):
                    links.append((x, y))
        holders.update({*links})
        rows.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    return [
        (len_a, len_b, len(groups), len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest())
        for len_a, len_b, groups, links in (row or (0, 0, [], []) for row in rows)
    ]


def test_alignment_equals_a_plain_search(spark, tmp_path):
    texts = [
        "the theory of the thing", "Unbelievable!  Two  spaces \n\n  and\tbreaks\r\n ", " starts and ends with a space ", "naïve Ünïcödé 漢字 😀 ﬁ",
        "<|endoftext|> <s> </s> <0x41>", "a▁b", "it's the's ' s", "", None, " wide space   end", "x" * 300, "\x1c \x1c a", prose(3, 40), "the", "\u2028 a\u00a0b \u3000\n\n c\u0300 \U0001f469\u200d\U0001f680 x\x00y", "١٢٣ ½ a1b2 --=+ \t",
        prose(4, 30) + " ▁ " + prose(4, 30),
    ]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [(*row[:6], row[6] if row[0] else "") for row in plain_alignment(texts)]
    assert [tuple(r)[1:] for r in found] == expected


def test_shared_cuts_of_random_ends():
    rng = random.Random(5)
    for size in (1, 2, 3, 20, 200):
        for chance in (0.1, 0.5, 1.0):
            a, b = ([i for i in range(1, size) if rng.random() < chance] + [size] for _ in range(2))
            assert token_alignment.shared_cuts(a, b) == sorted({*a} & {*b})


def test_alignment_of_odd_rows(spark, tmp_path):
    table(spark, ODD_ROWS).withColumn("pairs", F.lit("mine")).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignment(spark, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in ODD_ROWS)
    table(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_alignment.document_alignment(spark, f"{tmp_path}/none").count() == 0


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    form, near = {}, {}
    for word in counts:
        others = [w for w in counts if one_edit(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        near[word], form[word] = len(others), best if best and counts[best] >= 2 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = form[word], root, counts[word], near[word], counts.get(form[word])
    return found


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_variants_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(block)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(300)} | {"x" * 70_000, "x" * 70_001, "漢字", "漢子"}
    counts = {word: 2 ** rng.randint(0, 6) for word in words}
    found = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_variants(counts) and len(found) == len(counts)


def test_words_of_whole_texts(spark):
    docs = [*ODD_ROWS, (9, "Éa éA ÉA×b " * 3)]
    counts = Counter()
    for doc_id, text in docs:
        for run in spelling.find_runs("".join(c.lower() if c.isascii() else c for c in text or "")):
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if check % 97 else run[: check % len(run)] + run[check % len(run) + 1 :]] += 1
    found = spelling.count_words(table(spark, docs).withColumn("n", F.lit("mine"))).collect()
    assert {r["word"]: r["n"] for r in found} == counts
    assert spelling.spelling_variants(spelling.count_words(table(spark, []))).count() == 0
