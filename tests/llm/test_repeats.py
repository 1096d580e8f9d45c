from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from logrill.llm import repeats


def plain_removal(texts: list[bytes], length: int) -> list[tuple[list, bytes]]:
    often = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if often[t[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone]))
        results.append(([tuple(e) for e in edges.reshape(-1, 2)], bytes(b for b, g in zip(t, gone) if not g)))
    return results


def made_up(seed: int) -> list[str]:
    """Texts that share passages, some periodic, some only a few bytes long."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 6)))  # noqa
    passages = [" ".join(word() for _ in range(pick.randint(5, 60))) for _ in range(6)]
    texts = ["", "é", "x" * 500, "ab " * 200, passages[0], passages[0]]
    for _ in range(40):
        parts = [pick.choice([*passages, "ab " * pick.randint(1, 60)]) if pick.random() < 0.5
                 else " ".join(word() for _ in range(pick.randint(1, 80))) for _ in range(pick.randint(1, 5))]
        texts.append(pick.choice(["", " "]).join(parts))
    return texts


@pytest.mark.parametrize(("seed", "length", "shard"), [(1, 40, 4096), (2, 40, 3), (3, 150, 4096), (4, 150, 2), (5, 16, 1)])
def test_removal_matches_counting_every_string(spark, seed, length, shard):
    texts = made_up(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs.repartition(3), length, shard).collect()}
    for i, (spans, kept) in enumerate(plain_removal([t.encode() for t in texts], length)):
        assert [tuple(s) for s in rows[i]["spans"]] == spans, i
        assert bytes(rows[i]["kept"]) == kept
        assert rows[i]["n_bytes"] == len(texts[i].encode())


def test_suffixes_are_sorted_and_prefixes_counted():
    data = np.frombuffer(made_up(9)[20].encode() * 2 + b"aaaaaaaaaaaaaaaaaaaaaaaa", np.uint8)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    words = sum(padded[i:i + len(data)] << np.uint64(56 - 8 * i) for i in range(8))
    order, equal = repeats.suffix_array(words, len(data))
    suffixes = [data[i:].tobytes() for i in order]
    assert suffixes == sorted(suffixes)
    shared = repeats.common_prefixes(words, order, equal, len(data))
    for a, b, n in zip(suffixes, suffixes[1:], shared[1:]):
        assert a[:n] == b[:n] and a[n:n + 1] != b[n:n + 1]


def test_odd_rows(docs, repeated_docs, no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
    assert repeats.remove_repeats(docs).count() == docs.count()
    for row in repeats.remove_repeats(repeated_docs).collect():
        # Every text of 400 bytes or more occurs twice.
        assert len(row["kept"]) == (row["n_bytes"] if row["n_bytes"] < 400 else 0)
