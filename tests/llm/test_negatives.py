from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrill.llm import negatives, vectors

SCHEMA = "vec_id bigint, label int, embedding array<float>, x string, block string, part string, found string"


def _rows(spark, vecs, labels, ids=None):
    """Vectors as a table whose extra columns clash with names that the search uses."""
    ids = range(len(vecs)) if ids is None else ids
    rows = [(None if i is None else int(i), label, None if v is None else [None if c is None else float(c) for c in v],
             "x", "b", None, "f") for i, label, v in zip(ids, labels, vecs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _plain(ids, labels, x, is_anchor, positives=5, negatives=3):
    found = []
    score = x.astype(object) @ x.astype(object).T
    for k in (k for k in range(len(ids)) if is_anchor(ids[k])):
        order = sorted(range(len(ids)), key=lambda j: (-score[k, j], ids[j]))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:positives]:
            near = [j for j in order if labels[j] != labels[k]
                    and 50 * score[k, p] <= 100 * score[k, j] <= 95 * score[k, p]][:negatives]
            found += [(ids[k], ids[p], i + 1, ids[j], score[k, p], score[k, j]) for i, j in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("largest, dims", [(1, 3), (127, 64), (5000, 200), (2 ** 27, 70)])
def test_scores_are_exact(largest, dims):
    pick = np.random.default_rng(dims)
    left, right = (pick.integers(-largest, largest + 1, (n, dims)) for n in (20, 33))
    left[0], right[0], right[1] = largest, largest, -largest
    primes = negatives.primes_for(dims * largest ** 2)
    assert np.array_equal(negatives.exact_scores(left, right, primes), left @ right.T)


def test_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    pick = np.random.default_rng(2)
    x = pick.integers(-3, 9, (300, 6))      # small numbers, so many scores are equal
    x[100:160] = x[7]
    labels = [int(n) for n in pick.integers(0, 4, 300)]
    labels[3] = 77      # an anchor without positives
    rows = _rows(spark, x, labels)
    found = negatives.mine(vectors.whole_vectors(rows, scale=1), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(range(300), labels, x, lambda i: i % 3 == 0)


def test_odd_rows(spark):
    """Unusable vectors take no part, and a repeated row counts once."""
    nan, inf = float("nan"), float("inf")
    vecs = [[4, 0], [4, 1], [2, 0], [3, 0], [3, 0], None, [nan, 1], [inf, 1], [None, 1], [], [1, 2, 3], [1e30, 0], [9, 9], [9, 9]]
    labels = [0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, None, 1]
    ids = [0, 1, 2, 3, 3, *range(5, 13), None]
    found = negatives.mine(vectors.whole_vectors(_rows(spark, vecs, labels, ids), scale=1), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 3, 16, 12), (0, 1, 2, 2, 16, 8)]


def test_no_rows(spark):
    none = _rows(spark, [], [])
    assert negatives.mine(vectors.whole_vectors(none, scale=1), F.lit(True)).count() == 0
    alone = _rows(spark, [[1, 2]], [3])
    assert negatives.mine(vectors.whole_vectors(alone, scale=1), F.lit(True)).count() == 0
