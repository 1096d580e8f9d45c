from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from logrill.llm import exact
from tests.llm.conftest import texts_by_id


def test_perfect_hash_gives_every_key_its_own_slot():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5000, 4), dtype=np.int64).astype(np.uint64)
    digests[:50, :3] = digests[0, :3]     # equal in all words but one
    arrays = exact.perfect_hash(digests)
    assert sorted(exact.slots_of(arrays, digests)) == list(range(5000))
    assert exact.perfect_hash(digests[:0]) == []


def test_the_largest_id_of_equal_texts_stays(docs):
    digests = exact.text_digests(docs)
    found = {r["doc_id"]: r for r in exact.resolve(digests, exact.build_index(digests)).collect()}
    texts = texts_by_id(docs)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        group = groups[text or ""]
        assert tuple(found[doc_id]) == (doc_id, max(group), len(group), doc_id == max(group),
                                        hashlib.sha256((text or "").encode()).hexdigest())


def test_known_texts_keep_the_registered_document(spark):
    old = spark.createDataFrame([(1, "a"), (9, "a"), (2, "b")], "doc_id bigint, text string")
    new = spark.createDataFrame([(20, "a"), (21, "c"), (22, "c"), (None, "d"), (None, None)],
                                "doc_id bigint, text string")
    index = exact.build_index(exact.text_digests(old))
    found = {tuple(r)[:4] for r in exact.resolve(exact.text_digests(new), index).collect()}
    assert found == {(20, 9, 2, False), (21, 22, 2, False), (22, 22, 2, True), (None, None, 1, True)}


def test_no_rows(docs, no_docs):
    empty = exact.text_digests(no_docs)
    index = exact.build_index(empty)
    assert exact.resolve(empty, index).count() == 0
    assert exact.resolve(exact.text_digests(docs), index).count() == docs.count()
