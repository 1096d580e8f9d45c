"""Streaming jobs against their batch results, across micro-batches and restarts."""

import collections
import os
import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from logrill.operators.decode import decode_startup
from logrill.operators.scan import running_count
from logrill.plans import devices, streams
from logrill.sources.topic import TopicSource
from logrill.streaming.closing import ClosingWindows
from logrill.streaming.jobs import (
    LiveWindows, final_word_totals, replay_tick_windows, run_until_caught_up, running_word_counts, fan_out_startup,
    start_batches, window_sets_from_kept)
from logrill.streaming.state import count_window_firings, running_counts_per_row
from tests.brute import replay


def _feed(spark, rows, schema, folder, files, order):
    """Write rows as several Parquet files that arrive in ``order``."""
    return _feed_table(spark.createDataFrame(rows, schema), folder, files, [order])


def _feed_table(df, folder, files, order):
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(folder, name), (1_600_000_000 + i, 1_600_000_000 + i))
    return TopicSource(path=folder)


def test_word_counts_survive_restart(spark, scratch):
    lines = [(i, f"w{i % 7} w{i % 3}  x") for i in range(300)]
    first = os.path.join(scratch, "feed1")
    topic = _feed(spark, lines[:150], "seq long, value string", first, 3, "seq")
    out, ckpt = os.path.join(scratch, "wc"), os.path.join(scratch, "wc-ckpt")
    run_until_caught_up(running_word_counts(topic.read_stream(spark), out, ckpt))
    # more lines arrive in the same folder; the restarted query reads only those
    extra = spark.createDataFrame(lines[150:], "seq long, value string")
    extra.coalesce(1).write.mode("append").parquet(first)
    run_until_caught_up(running_word_counts(topic.read_stream(spark), out, ckpt))
    got = {r.word: r.n for r in final_word_totals(spark, out).collect()}
    want = {}
    for _, v in lines:
        for t in v.split(" "):
            if t:
                want[t] = want.get(t, 0) + 1
    assert got == want
    printed = spark.read.text(os.path.join(out, "printed")).collect()
    assert any(r.value.startswith("word> (x,") for r in printed)


def test_replayed_tick_windows_equal_batch_replay(spark, scratch):
    import random
    rng = random.Random(5)
    rows, t = [], 10_000
    for i in range(1200):
        t += rng.randrange(0, 400)
        rows.append((i, f"{rng.choice('ab')} {t - rng.choice([0, 0, 100, 5000, 12000])}"))
    rows.append((1200, "bad line"))
    topic = _feed(spark, rows, "seq long, value string", os.path.join(scratch, "ticks"), 6, "seq")
    out = os.path.join(scratch, "tw")
    query, rp = replay_tick_windows(topic.read_stream(spark), out, os.path.join(scratch, "tw-ckpt"))
    run_until_caught_up(query)
    parsed = [(s, v.split(" ")[0], int(v.split(" ")[1])) for s, v in rows if v != "bad line"]
    kept, late = replay(parsed, 4000, 4000)
    assert sorted(r.seq for r in rp.late_rows(spark).collect()) == [r[0] for r in late]
    sets = {(r.key, r.window_start_ms): list(r.ts_set) for r in window_sets_from_kept(rp.kept_rows(spark), 4000).collect()}
    want = {}
    for _, k, ts, start in kept:
        want.setdefault((k, start), set()).add(ts)
    assert sets == {k: sorted(v) for k, v in want.items()}
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 1


def _startup_rows(n):
    """Start-up topic messages made up for these tests, plus one broken body."""
    import datetime
    chans = ["appstore", "appstore", "web", None, " web"]
    base = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    rows = []
    for i in range(n):
        ch = chans[i % len(chans)]
        body = ('{"mid":"m%d","ch":%s,"ts":%d}' % (i % 4, "null" if ch is None else '"%s"' % ch, 1000 * i)).encode()
        rows.append((None, body, "app_startup", i % 2, i, base + datetime.timedelta(seconds=i), 0))
    rows.append((None, b"{bad", "app_startup", 0, n, base + datetime.timedelta(seconds=n), 0))
    return rows


_TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                 "timestampType int")


def test_fan_out_totals_and_payloads_match_batch(spark, scratch):
    rows = _startup_rows(400)
    topic = _feed(spark, rows, _TOPIC_SCHEMA, os.path.join(scratch, "topic"), 4, "offset")
    out = os.path.join(scratch, "fan")
    query, fan = fan_out_startup(topic.read_stream(spark), out, os.path.join(scratch, "fan-ckpt"))
    run_until_caught_up(query)
    batch = decode_startup(topic.read(spark), keep=("partition", "offset", "timestamp"))
    want = {(r.partition, r.offset): r.n for r in
            running_count(batch, ["ch"], ["timestamp", "partition", "offset"]).collect()}
    payloads = fan.publish(spark).collect()
    assert {(r.src_partition, r.src_offset): int(r.value.rsplit(":", 1)[1]) for r in payloads} == want
    hashed = {r.field: r.value for r in fan.hash_entries(spark).collect()}
    assert hashed == {"appstore": "160", "web": "80", "null": "80", " web": "80"}
    from logrill.sinks.services import read_folder_service
    docs = read_folder_service(spark, os.path.join(out, "index"), "index_name string, document string")
    assert docs.count() == 400
    assert spark.read.parquet(os.path.join(out, "table")).count() == 400


def test_state_functions_match_batch(spark, scratch):
    rows = _startup_rows(300)
    topic = _feed(spark, rows, _TOPIC_SCHEMA, os.path.join(scratch, "topic2"), 5, "offset")
    stream = decode_startup(topic.read_stream(spark), keep=("partition", "offset", "timestamp"))
    per_row = running_counts_per_row(stream, "ch", ["timestamp", "partition", "offset"], ["partition", "offset"])
    fired = count_window_firings(stream, "ch", ["timestamp", "partition", "offset"], ["offset"], 10, 2)
    q1 = per_row.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "c1")) \
        .trigger(availableNow=True).start(os.path.join(scratch, "o1"))
    q2 = fired.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "c2")) \
        .trigger(availableNow=True).start(os.path.join(scratch, "o2"))
    run_until_caught_up(q1)
    run_until_caught_up(q2)
    batch = decode_startup(topic.read(spark), keep=("partition", "offset", "timestamp"))
    want = {(r.partition, r.offset): r.n for r in
            running_count(batch, ["ch"], ["timestamp", "partition", "offset"]).collect()}
    got = {(r.partition, r.offset): r.n for r in spark.read.parquet(os.path.join(scratch, "o1")).collect()}
    assert got == want
    fired_rows = spark.read.parquet(os.path.join(scratch, "o2")).collect()
    assert all(r.i % 2 == 0 and r.n == min(r.i, 10) for r in fired_rows)
    assert len(fired_rows) == sum(n // 2 for n in (120, 60, 60, 60))


def test_topic_copy_resumes_after_a_stop(spark, scratch):
    from logrill.streaming.jobs import copy_topic
    rows = _startup_rows(60)
    folder = os.path.join(scratch, "topic3")
    topic = _feed(spark, rows[:30], _TOPIC_SCHEMA, folder, 2, "offset")
    out, ckpt = os.path.join(scratch, "landed"), os.path.join(scratch, "landed-ckpt")
    run_until_caught_up(copy_topic(topic.read_stream(spark), out, ckpt))
    spark.createDataFrame(rows[30:], _TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    run_until_caught_up(copy_topic(topic.read_stream(spark), out, ckpt))
    run_until_caught_up(copy_topic(topic.read_stream(spark), out, ckpt))
    landed = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert landed == sorted((r[3], r[4]) for r in rows)


def test_micro_batches_release_their_scan_tables(spark, scratch):
    from logrill.session import checkpoint_root
    root = checkpoint_root(spark).replace("file:", "", 1)
    before = {d for d in os.listdir(root) if d.startswith("scan-input-")}
    rows = _startup_rows(120)
    topic = _feed(spark, rows, _TOPIC_SCHEMA, os.path.join(scratch, "topic4"), 3, "offset")
    query, _ = fan_out_startup(topic.read_stream(spark), os.path.join(scratch, "fan4"),
                               os.path.join(scratch, "fan4-ckpt"), sinks=("hash", "topic"))
    run_until_caught_up(query)
    after = {d for d in os.listdir(root) if d.startswith("scan-input-")}
    assert after <= before
    snapshots = [d for d in os.listdir(os.path.join(scratch, "fan4", "totals")) if d.startswith("epoch=")]
    assert 1 <= len(snapshots) <= 2


def _counted(held):
    return held.groupBy("key", "window_start_ms").agg(F.sum("n").alias("n"))


def test_windows_close_once_however_the_feed_is_cut(spark, scratch):
    """Against a plain replay, with a stop after every file; each window is emitted once."""
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), rng.choice("ab"), i * 40 - rng.choice([0, 0, 0, 300, 2500, 9000, -4000 * (i % 97 == 0)]))
            for i in range(900)]
    progress, kept = {}, collections.Counter()
    for _, source, key, ts in rows:
        start = ts - ts % 1000
        if len(progress) < 3 or start + 999 > min(progress.values()) - 500:
            kept[key, start] += 1
        progress[source] = max(ts, progress.get(source, ts))
    schema = "seq long, source int, key string, ts long"
    for files in (1, 5):
        out, feed = f"{scratch}/{files}", f"{scratch}/feed{files}"
        topic = _feed(spark, rows, schema, feed, files, "seq")
        windows = ClosingWindows(out, "ts", ["seq"], 1000, 500, ["key"], _counted, "source", [0, 1, 2])
        stream = topic.read_stream(spark)
        run_until_caught_up(windows.start(stream, f"{out}-checkpoint"))
        found = windows.results(spark).collect()
        assert len(found) == len(kept) and {(r.key, r.window_start_ms): r.n for r in found} == kept
    assert windows.closed.read(spark).select("epoch").distinct().count() > 1
    # What is carried doesn't hold closed windows.
    open_starts = {r[0] for r in windows.open.read(spark).where("epoch = 4").select("window_start_ms").collect()}
    assert open_starts and min(open_starts) + 999 > min(progress.values()) - 500


def test_hourly_devices_equal_the_reference_sql(spark, sf_small, scratch):
    table = spark.read.parquet(f"{sf_small}/startup_messages.parquet")
    _feed_table(table, f"{scratch}/startup_messages.parquet", 4, ["timestamp", "partition", "offset"])
    got = collections.Counter(map(tuple, streams.startup_hourly_active_devices(spark, scratch).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW startup_messages AS SELECT * FROM read_parquet('{sf_small}/startup_messages.parquet')")
    assert got == collections.Counter(con.execute(streams.HOURLY_DEVICES_SQL).fetchall())
    again = streams.startup_hourly_active_devices(spark, scratch, f"{scratch}/kept").collect()
    assert sorted(again, key=str) == sorted(
        streams.startup_hourly_active_devices(spark, scratch, f"{scratch}/kept").collect(), key=str)


def test_first_startup_of_a_day_gives_way_to_an_earlier_one(spark, sf_small, scratch):
    """Files arrive in reverse order, then again after a restart."""
    table = spark.read.parquet(f"{sf_small}/startup_messages.parquet").withColumn("back", -F.unix_millis("timestamp"))
    _feed_table(table, f"{scratch}/startup_messages.parquet", 3, ["back"])
    con = duckdb.connect()
    con.execute(f"CREATE VIEW startup_messages AS SELECT * FROM read_parquet('{sf_small}/startup_messages.parquet')")
    want = collections.Counter(con.execute(devices.DAILY_ACTIVE_SQL).fetchall())
    for _ in range(2):
        rows = devices.startup_daily_active_devices_job(spark, scratch, f"{scratch}/active").collect()
        assert collections.Counter(map(tuple, rows)) == want


def test_payloads_and_hash_updates_go_out_with_each_micro_batch(spark, scratch):
    from logrill.sinks.services import read_folder_service
    topic = _feed(spark, _startup_rows(200), _TOPIC_SCHEMA, f"{scratch}/in-order", 4, "offset")
    query, fan = fan_out_startup(topic.read_stream(spark), f"{scratch}/sent", f"{scratch}/sent-checkpoint",
                                 sinks=("hash", "topic"), in_order=True)
    run_until_caught_up(query)
    batch = decode_startup(topic.read(spark), keep=("partition", "offset", "timestamp"))
    want = {(r.partition, r.offset): r.n for r in
            running_count(batch, ["ch"], ["timestamp", "partition", "offset"]).collect()}
    sent = spark.read.parquet(f"{scratch}/sent/topic")
    assert sent.select("epoch").distinct().count() == 4
    assert {(r.src_partition, r.src_offset): int(r.value.rsplit(":", 1)[1]) for r in sent.collect()} == want
    last = {}
    for epoch in range(4):
        rows = read_folder_service(spark, f"{scratch}/sent/hash/epoch={epoch}", "hash_name string, field string, value string")
        last |= {r.field: r.value for r in rows.collect()}
    assert last == {r.field: r.value for r in fan.hash_entries(spark).collect()}


def test_micro_batches_run_few_tasks(spark, scratch):
    """Persisted frames and streams with state too: their shuffles follow the rows."""
    stream = _feed(spark, [(i,) for i in range(100)], "id long", f"{scratch}/few", 1, "id").read_stream(spark)
    counted = stream.groupBy((F.col("id") % 5).alias("id")).count()
    for name, df, mode in (("plain", stream, "append"), ("state", counted, "update")):
        widths = []

        def process(batch, epoch_id):
            frame = batch.groupBy(F.col("id") % 3).agg(F.count(F.lit(1))).persist()
            frame.count()
            widths.append(frame.rdd.getNumPartitions())
            frame.unpersist()

        run_until_caught_up(start_batches(df, process, f"{scratch}/few-{name}", output_mode=mode))
        assert widths == [1]


def test_live_windows_read_the_stream_once(spark, scratch):
    rows = [(i, None if i % 5 == 0 else f"c{i % 3}") for i in range(90)]
    stream = _feed(spark, rows, "offset long, ch string", f"{scratch}/live", 3, "offset").read_stream(spark)
    windows = LiveWindows(f"{scratch}/out", order=["offset"])
    run_until_caught_up(windows.start(stream, f"{scratch}/live-ckpt"))
    assert len([*Path(scratch, "live-ckpt").rglob("commits")]) == 1
    found = windows.counts(spark).collect()
    sizes = collections.Counter(ch for _, ch in rows)
    for kind, times in (("tumbling", 1), ("sliding", 2)):
        counted = collections.Counter()
        for row in found:
            if row["kind"] == kind:
                counted[row["ch"]] += row["n"]
        assert counted == {ch: times * n for ch, n in sizes.items()}
    fired = collections.Counter((row["ch"], row["i"], row["n"]) for row in found if row["kind"] == "count")
    assert fired == collections.Counter((ch, i, min(i, 10)) for ch, n in sizes.items() for i in range(2, n + 1, 2))


def test_window_sets_in_order_echo_rows_and_keep_bad_lines(spark, scratch):
    lines = ["a 1000", "b 2000 more", "a", "a 9000", "", "a 1500", "b x"]
    _feed(spark, [*enumerate(lines)], "seq long, value string", f"{scratch}/tick_lines.parquet", 2, "seq")
    sets = streams.window_sets_in_order(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.key, r.window_start_ms, r.ts_set) for r in sets) == [("a", 0, [1000]), ("a", 8000, [9000]), ("b", 0, [2000])]
    echo = spark.read.text(f"{scratch}/out/data/echo").collect()
    assert sorted(r.value for r in echo) == [f"textkey:> ({row},1)" for row in ("a,1000", "a,1500", "a,9000", "b,2000")]
    rejects = spark.read.parquet(f"{scratch}/out/data/rejects").collect()
    assert sorted((r.seq, r.value) for r in rejects) == [(2, "a"), (4, ""), (6, "b x")]


CATCHING_UP = [
    streams.startup_channel_totals_job,
    streams.startup_hourly_active_devices,
    streams.tumbling_counts_in_order,
    streams.hourly_counts_in_order,
    streams.window_sets_in_order,
    streams.streaming_word_count_job,
    devices.startup_daily_active_devices_job,
    streams.startup_window_counts_live,
    streams.startup_tumbling_counts_native,
    streams.startup_multi_sink_fan_out,
]


@pytest.mark.parametrize("job", CATCHING_UP, ids=[job.__name__ for job in CATCHING_UP])
def test_small_files_are_read_many_at_a_time(spark, sf_small, scratch, monkeypatch, job):
    for table, order in (("startup_messages", "timestamp"), ("corpus_lines", "file_path"), ("tick_lines", "seq")):
        _feed_table(spark.read.parquet(f"{sf_small}/{table}.parquet"), f"{scratch}/{table}.parquet", 6, [order])
    for module in (streams, devices):
        monkeypatch.setattr(module, "work_dir", lambda spark, name: f"{scratch}/out")
    job(spark, scratch).collect()
    checkpoints = [*Path(scratch, "out").rglob("commits")]
    # A watermark may add a micro-batch without rows.
    assert checkpoints and all(len([*folder.glob("[0-9]*")]) <= 2 for folder in checkpoints)
