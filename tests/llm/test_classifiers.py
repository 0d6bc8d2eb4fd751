"""Classifiers on held-out labels, quality measures against plain counting, leaked questions with changed values."""

from __future__ import annotations

import re
from collections import Counter

from churnlens.llm import line_quality, toxicity
from churnlens.llm.contamination import BenchmarkIndex
from churnlens.llm.quality_rules import judge_quality, vote_weights
from corpus_pipeline import whole_rows
from tests.llm.helpers import prose, table


def ranked_right(rows) -> float:
    """The share of (1, 0) label pairs that the scores put in order."""
    ones, zeros = ([r["score"] for r in rows if r["label"] == label] for label in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_held_out_documents_are_ranked(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, least in ((toxicity.document_toxicity, "toxic", 0.9), (line_quality.document_line_quality, "quality", 0.97)):
        scored = query(spark, folder).where("held_out").join(labels.selectExpr("doc_id", f"{label} label"), "doc_id").collect()
        assert ranked_right(scored) > least


def test_scores_follow_the_label_shares_of_all_documents(spark, tmp_path, monkeypatch):
    ids = range(600)
    table(spark, [prose(1, 60)] * len(ids)).write.parquet(f"{tmp_path}/documents.parquet")  # nothing in the text tells the labels apart
    spark.createDataFrame([(i, int(i % 10 > 0), int(i % 10 == 0)) for i in ids], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for operator, query, share in ((toxicity, toxicity.document_toxicity, 0.1), (line_quality, line_quality.document_line_quality, 0.9)):
        monkeypatch.setattr(operator, "SAMPLE_ROWS", 30)
        assert abs(query(spark, str(tmp_path)).first()["score"] - share) < 0.05


def test_windows_with_toxic_words_compress_better():
    sample = [(prose(i, 50) + (" dreadful" if i % 4 < 2 else ""), int(i % 4 < 2)) for i in range(80)]  # "dreadful" plays the insult
    model = toxicity.train(sample)
    scale = toxicity.WindowScale(model.toxic, model.ordinary)
    assert b"dreadfu" in model.toxic and b"dreadfu" not in model.ordinary
    assert max(scale.differences(f"{prose(1, 9)} Dreadful {prose(2, 9)}")) >= 4 > max(scale.differences(prose(3, 40)))


def test_line_chain_equals_all_labellings():
    scores, good, bad = [0.5, -2.0, 1.0, 0.2], 1.1, 0.4
    weight = {}
    for code in range(16):
        labels = [code >> i & 1 for i in range(4)]
        ties = sum(good if a and b else bad if a == b else 0 for a, b in zip(labels, labels[1:], strict=False))
        weight[tuple(labels)] = 2.718281828459045 ** (sum(s for s, x in zip(scores, labels, strict=True) if x) + ties)
    total = sum(weight.values())
    chances, pairs, _ = line_quality.marginals(scores, good, bad)
    for i, chance in enumerate(chances):
        assert abs(chance - sum(w for x, w in weight.items() if x[i]) / total) < 1e-9
    assert abs(pairs - sum(w * sum(a & b for a, b in zip(x, x[1:], strict=False)) for x, w in weight.items()) / total) < 1e-9


def test_quality_measures_equal_plain_counts(spark):
    texts = [prose(1, 80), "a b c a b c d\n\na b c\na b c\n x", "one # two\r\none # two\r\n", "Z" * 5, "", "a a a a", "\x1c \x0b é漢 |", (prose(2, 9) + " ") * 9]
    rows = {r["doc_id"]: r for r in judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len({*lines}), len(repeated), failed
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
    assert rows[0]["kept"] and not rows[7]["kept"]


def test_rules_that_agree_gain_weight():
    patterns = {(1, 1, 1): 900, (-1, -1, 1): 80, (-1, 1, 1): 5, (1, -1, 1): 5, (1, 1, -1): 60}  # the third accuses at random
    weights, prior = vote_weights(patterns)
    assert prior > 0
    assert min(weights[0][-1], weights[1][-1]) < -2 < weights[2][-1] <= 0


def test_questions_with_other_values_are_found():
    question = "Tom has 5 apples and gives 2 apples to Mary. How many apples does Tom owe Mary after 3 days?"
    index = BenchmarkIndex((question, prose(1, 30)))
    asked = question.replace("Tom", "Bob").replace("5", "17").replace("Mary", "Sue").replace("3 days", "9 weeks")
    (found,) = index.leaks(f"{prose(2, 10)} {asked} {prose(3, 10)}")
    assert found.item == 0 and found.changed == 5
    assert index.leaks(asked.replace("owe Sue", "owe Ann")) == []  # one value of the item stands for two
    assert index.leaks(question)[0].changed == 0
    for old, new in (("Mary", "Mary Ann"), ("3 days", "3days"), ("gives 2", "gladly gives 2"), ("How many", "So how very many")):
        (found,) = index.leaks(f"{prose(2, 10)} {question.replace(old, new)} {prose(3, 10)}")
        assert found.item == 0 and found.changed == (old == "Mary")
    assert index.leaks(prose(4, 200)) == []


def test_kept_texts_are_handed_over_once(spark):
    docs = table(spark, [prose(1, 30), None, ""])
    model = toxicity.train([])
    found = toxicity.score_toxicity(whole_rows(docs), model, ("row", "text"))
    assert "text" not in found.schema["row"].dataType.names
    assert [(r["row"]["doc_id"], r["text"]) for r in found.orderBy("row.doc_id").collect()] == [(0, prose(1, 30)), (1, None), (2, "")]
