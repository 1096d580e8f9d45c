"""Ordered scans against plain-Python results, with hot and NULL keys and
many blocks, so carries across block boundaries are exercised."""

import random

from logrill.operators.scan import gap_sessions, prefix_max_before, running_count, with_blocks
from tests.brute import running_counts, sessions


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None, ""]
    return [(i, rng.choice(keys), rng.randrange(0, 50_000)) for i in range(n)]


def test_running_count_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    got = {r.seq: r.n for r in running_count(df, ["k"], ["seq"], num_blocks=16).collect()}
    want = dict(zip([s for s, _, _ in rows], running_counts([k for _, k, _ in rows])))
    assert got == want


def test_blocks_are_contiguous_and_balanced(spark):
    df = spark.createDataFrame([(i,) for i in range(5000)], "seq long")
    from pyspark.sql import functions as F
    blocked = with_blocks(df, ["seq"], 10)
    spans = blocked.groupBy("_blk").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n"))
    spans = sorted(spans.collect(), key=lambda r: r.lo)
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    assert max(r.n for r in spans) < 2 * 5000 / 10


def test_prefix_max_before_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    got = {r.seq: r.m for r in prefix_max_before(df, "t", ["seq"], "m", num_blocks=16).collect()}
    highest, want = None, {}
    for s, _, t in rows:
        want[s] = highest
        highest = t if highest is None else max(highest, t)
    assert got == want


def test_gap_sessions_match_python(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    got = {(r.k, r.session_start): (r.session_last + 400, r.n)
           for r in gap_sessions(df, ["k"], "t", 400, num_blocks=12).collect()}
    assert got == sessions([(k, t) for _, k, t in rows], 400)


def test_gap_exactly_one_gap_apart_shares_a_session(spark):
    df = spark.createDataFrame([("k", 0), ("k", 10000), ("k", 20001)], "k string, t long")
    got = sorted((r.session_start, r.session_last, r.n) for r in gap_sessions(df, ["k"], "t", 10000).collect())
    assert got == [(0, 10000, 2), (20001, 20001, 1)]
