from __future__ import annotations

from collections import Counter

import numpy as np

from logrill.llm import quality
from tests.llm.conftest import texts_by_id

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    blanks = "\t\n\x0b\x0c\r "
    words = "".join(" " if c in blanks else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(blanks)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


def test_statistics_match_plain_counts(docs, repeated_docs):
    texts = texts_by_id(docs)
    for frame in (docs, repeated_docs):
        rows = quality.text_statistics(frame).select("doc.doc_id", *COUNTS).collect()
        assert len(rows) == frame.count()
        for doc_id, *counts in rows:
            assert counts == plain_counts(texts.get(doc_id)), texts.get(doc_id)


def test_rules_tell_held_out_rows_apart():
    pick = np.random.default_rng(5)
    rows = pick.random((3000, len(quality.FEATURES)))
    bad = (rows[:, 0] > 0.7) | ((rows[:, 2] > 0.5) & (rows[:, 3] <= 0.3))
    rules = quality.cover(rows[:2000], bad[:2000])
    rejected = np.any([rule.covers(rows[2000:]) for rule in rules], axis=0)
    assert (rejected == bad[2000:]).mean() > 0.97
    assert str(rules[0]).startswith("reject if ")
    assert quality.cover(rows, np.zeros(3000, bool)) == [] == quality.cover(rows[:0], bad[:0])


def test_learned_rules_on_labelled_documents(spark, sf_small):
    """Learn from half of the labels and judge the other half."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rules = quality.learn_rules(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge(quality.text_statistics(docs), rules).select("doc.doc_id", "base_failed", "kept")
    held_out = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in held_out if r["quality"] == 1]
    bad = [r["kept"] for r in held_out if r["quality"] == 0]
    assert np.mean(good) > 0.98
    assert np.mean(bad) < 0.2


def test_kept_rows_are_unchanged(docs, no_docs):
    rules = quality.learn_rules(docs, docs.selectExpr("doc_id", "null as quality"))
    assert rules == []
    kept = quality.keep_good(docs, rules)
    assert kept.columns == docs.columns
    want = {i for i, text in texts_by_id(docs).items()
            if (c := plain_counts(text))[0] >= 50 and 100 * c[4] <= 50 * c[0]}
    assert {r["doc_id"] for r in kept.collect()} == want
    assert quality.keep_good(no_docs, rules).count() == 0
