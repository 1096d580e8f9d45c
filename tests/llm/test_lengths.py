from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from logrill.llm import lengths
from tests.llm.conftest import texts_by_id


def test_histogram_answers_every_limit(spark):
    counts = [0, 0, 1, 5, 5, 5, 1023, 1024, 1025, 9000, 9000, 70_000]
    rows = lengths.length_histogram(spark.createDataFrame([(i, n) for i, n in enumerate(counts)],
                                                          "doc_id bigint, n_tokens bigint")).collect()
    assert {r["n_tokens"] for r in rows} == set(counts)
    for r in rows:
        limit = r["n_tokens"]
        assert r["n_docs"] == counts.count(limit)
        assert r["n_longer"] == sum(n > limit for n in counts)
        assert r["share_within"] == pytest.approx(sum(n <= limit for n in counts) / len(counts))
        assert (r["total_tokens"], r["kept_tokens"]) == (sum(counts), sum(min(n, limit) for n in counts))


def test_counts_match_the_tokenizer(docs, no_docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    whole, texts = Tokenizer.from_file(path), texts_by_id(docs)
    for row in lengths.token_counts(docs, path).collect():
        assert row["n_tokens"] == len(whole.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)
    assert lengths.length_histogram(lengths.token_counts(no_docs, path)).count() == 0
