"""Time, count and session windows, and the replayed watermark."""

from pyspark.sql import functions as F

from logrill.operators.windows import (
    count_windows, event_time_windows, replay_watermark, sessions, sliding_counts, tumbling_counts)
from tests.brute import replay


def _one_key(spark, times):
    return spark.createDataFrame([(i, "k", t) for i, t in enumerate(times)], "seq long, ch string, t long")


def test_tumbling_counts(spark):
    df = _one_key(spark, [0, 4999, 5000, 9999, 10000])
    got = sorted((r.window_start_ms, r.window_end_ms, r.n) for r in tumbling_counts(df, ["ch"], "t", 10000).collect())
    assert got == [(0, 10000, 4), (10000, 20000, 1)]


def test_sliding_counts(spark):
    df = _one_key(spark, [0, 4999, 5000, 9999, 10000])
    got = sorted((r.window_start_ms, r.n) for r in sliding_counts(df, ["ch"], "t", 10000, 5000).collect())
    assert got == [(-5000, 2), (0, 4), (5000, 3), (10000, 1)]
    assert sum(n for _, n in got) == 2 * 5


def test_count_windows_fire_every_second_row(spark):
    df = _one_key(spark, list(range(13)))
    got = [r.n for r in count_windows(df, ["ch"], ["seq"], size=10, slide=2).orderBy("i").collect()]
    assert got == [2, 4, 6, 8, 10, 10]


def test_null_channel_is_a_window_key(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, 6), (3, "", 7)], "seq long, ch string, t long")
    got = sorted((("<null>" if r.ch is None else r.ch), r.n) for r in tumbling_counts(df, ["ch"], "t", 10).collect())
    assert got == [("", 1), ("<null>", 2)]


def test_sessions(spark):
    df = _one_key(spark, [0, 10000, 20001])
    got = sorted((r.session_start_ms, r.session_end_ms, r.n) for r in sessions(df, ["ch"], "t", 10000).collect())
    assert got == [(0, 20000, 2), (20001, 30001, 1)]


# The late-data trace: lines in arrival order, 4 s windows and a 4 s delay.
TRACE = [("a", 1000), ("a", 3999), ("a", 1000), ("b", 7999), ("a", 2000), ("b", 8000), ("a", 3000),
         ("a", 3500), ("b", 11000), ("b", 11001), ("a", 4500), ("b", 16000)]


def test_replay_trace(spark):
    df = spark.createDataFrame([(i + 1, k, t) for i, (k, t) in enumerate(TRACE)], "seq long, key string, ts long")
    marked = event_time_windows(df, "ts", ["seq"], 4000, 4000)
    late = sorted(r.seq for r in marked.where("late").collect())
    assert late == [5, 7, 8]
    sets = {(r.key, r.window_start_ms): sorted(r.s) for r in
            marked.where(~F.col("late")).groupBy("key", "window_start_ms").agg(F.collect_set("ts").alias("s")).collect()}
    assert sets == {("a", 0): [1000, 3999], ("a", 4000): [4500], ("b", 4000): [7999],
                    ("b", 8000): [8000, 11000, 11001], ("b", 16000): [16000]}
    watermarks = [r.watermark for r in replay_watermark(df, "ts", ["seq"], 4000).orderBy("seq").collect()]
    assert watermarks[:6] == [None, -3000, -1, -1, 3999, 3999]


def test_replay_matches_python_on_random_disorder(spark):
    import random
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(2000):
        t += rng.randrange(0, 300)
        rows.append((i, rng.choice("abc"), t - rng.choice([0, 0, 0, 50, 2000, 9000])))
    df = spark.createDataFrame(rows, "seq long, key string, ts long")
    marked = event_time_windows(df, "ts", ["seq"], 4000, 4000).collect()
    kept, late = replay(rows, 4000, 4000)
    assert sorted(r.seq for r in marked if r.late) == [r[0] for r in late]
    assert len(marked) == len(rows)


def test_times_near_the_bigint_limits_do_not_overflow(spark):
    top, bottom = 2**63 - 1, -2**63
    df = spark.createDataFrame([(1, "k", bottom), (2, "k", top), (3, "k", top - 9000)], "seq long, key string, ts long")
    marked = {r.seq: (r.window_start_ms, r.late) for r in event_time_windows(df, "ts", ["seq"], 4000, 4000).collect()}
    assert marked[2][1] is False and marked[3][1] is True
    ends = {r.window_start_ms: r.window_end_ms for r in tumbling_counts(df, ["key"], "ts", 4000).collect()}
    assert ends[marked[2][0]] is None
