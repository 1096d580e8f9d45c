"""Start-up jobs on the test tables (regular and odd) against plain Python."""

import collections
import os

import duckdb
import pytest

from logrill.plans import startup
from tests.brute import decode_startup, running_counts, sessions, replay


def _valid(folder):
    rows = duckdb.sql(f"SELECT partition, \"offset\", epoch_us(timestamp), value "
                      f"FROM '{folder}/startup_messages.parquet'").fetchall()
    out = []
    for p, o, tus, v in rows:
        rec = decode_startup(v)
        if rec is not None:
            out.append((p, o, tus, rec))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def valid(folder):
    return _valid(folder)


def test_decoded_records(spark, folder, valid):
    got = {(r.partition, r.offset): tuple(r)[2:] for r in startup.parse_startup_logs(spark, folder).collect()}
    assert got == {(p, o): tuple(rec.values()) for p, o, _, rec in valid}
    rejected = {(r.partition, r.offset) for r in startup.startup_parse_quarantine(spark, folder).collect()}
    assert rejected.isdisjoint(got)


def test_running_counts_and_payloads(spark, folder, valid):
    arrival = sorted(valid, key=lambda x: (x[2], x[0], x[1]))
    counts = running_counts([rec["ch"] for _, _, _, rec in arrival])
    want = {(p, o): (rec["ch"], n) for (p, o, _, rec), n in zip(arrival, counts)}
    got = {(r.partition, r.offset): (r.ch, r.n) for r in startup.channel_count_every_row(spark, folder).collect()}
    assert got == want
    payloads = {(r.src_partition, r.src_offset): r.value for r in startup.startup_topic_payloads(spark, folder).collect()}
    assert payloads == {k: f"{'null' if ch is None else ch}:{n}" for k, (ch, n) in want.items()}
    last_n = {(r.ch, r.i): (r.trigger_partition, r.trigger_offset, r.n) for r in startup.window_last_n(spark, folder).collect()}
    assert last_n == {(ch, n): (k[0], k[1], min(n, 10)) for k, (ch, n) in want.items() if n % 2 == 0}
    totals = collections.Counter(rec["ch"] for _, _, _, rec in valid)
    hashed = {r.field: r.value for r in startup.channel_totals(spark, folder).collect()}
    assert hashed == {("null" if ch is None else ch): str(n) for ch, n in totals.items()}


def test_windows_and_sessions(spark, folder, valid):
    tumbling, sliding = collections.Counter(), collections.Counter()
    for _, _, tus, rec in valid:
        clock = tus // 1000
        tumbling[(rec["ch"], clock - clock % 10000)] += 1
        start = clock - clock % 5000
        sliding[(rec["ch"], start)] += 1
        sliding[(rec["ch"], start - 5000)] += 1
    assert {(r.ch, r.window_start_ms): r.n for r in startup.startup_tumbling_counts_job(spark, folder).collect()} == tumbling
    assert {(r.ch, r.window_start_ms): r.n for r in startup.window_sliding_count(spark, folder).collect()} == sliding
    by_channel = {(r.ch, r.session_start_ms): (r.session_end_ms, r.n)
                  for r in startup.window_session_by_channel(spark, folder).collect()}
    assert by_channel == sessions([(rec["ch"], tus // 1000) for _, _, tus, rec in valid], 1_800_000)
    by_device = {(r.mid, r.session_start_ms): (r.session_end_ms, r.n)
                 for r in startup.startup_sessions_by_device(spark, folder).collect()}
    assert by_device == sessions([(rec["mid"], rec["ts"]) for _, _, _, rec in valid], 1_800_000)


def test_event_time_hours(spark, folder, valid):
    arrival = sorted(valid, key=lambda x: (x[2], x[0], x[1]))
    kept, late = replay([((p, o), rec["ch"], rec["ts"]) for p, o, _, rec in arrival], 3_600_000, 3_600_000)
    counts = collections.Counter((ch, start) for _, ch, _, start in kept)
    got = {(r.ch, r.window_start_ms): r.n for r in startup.startup_event_time_hourly_counts(spark, folder).collect()}
    assert got == counts
    got_late = {(r.partition, r.offset): (r.ch, r.ts, r.window_start_ms) for r in startup.startup_late_rows(spark, folder).collect()}
    assert got_late == {pos: (ch, ts, start) for pos, ch, ts, start in late}


def test_routing_keeps_every_record_once(spark, folder, valid):
    merged = startup.startup_route_merge_job(spark, folder).collect()
    assert sorted((r.partition, r.offset) for r in merged) == sorted((p, o) for p, o, _, _ in valid)
    assert all((r.tag == "appstore") == (r.ch == "appstore") for r in merged)
    other = {(r.partition, r.offset) for r in startup.route_select_other(spark, folder).collect()}
    assert other == {(p, o) for p, o, _, rec in valid if rec["ch"] != "appstore"}


def test_documents_and_table_rows(spark, folder, valid):
    import json
    docs = {(r.partition, r.offset): json.loads(r.document) for r in startup.search_documents(spark, folder).collect()}
    assert docs == {(p, o): rec for p, o, _, rec in valid}
    rows = collections.Counter(tuple(r) for r in startup.startup_table_append_job(spark, folder).collect())
    assert rows == collections.Counter((rec["mid"], rec["uid"], rec["ch"], rec["area"], rec["ts"]) for _, _, _, rec in valid)


def test_key_partition_puts_each_channel_in_one_folder(spark, folder, valid):
    df = startup.key_partition(spark, folder)
    rows = df.select("partition", "offset", "ch", "ts", "_metadata.file_path").collect()
    assert sorted((r.partition, r.offset, r.ch, r.ts) for r in rows) == \
        sorted((p, o, rec["ch"], rec["ts"]) for p, o, _, rec in valid)
    folders = collections.defaultdict(set)
    for r in rows:
        folders[r.ch].add(os.path.dirname(r.file_path))
    assert all(len(f) == 1 for f in folders.values())
    assert len({next(iter(f)) for f in folders.values()}) == len(folders)


def test_many_small_blocks_give_the_same_answers(spark, data_dir):
    """Many blocks, so carries cross many block boundaries."""
    folder = os.path.join(data_dir, "sf0.01")
    valid = _valid(folder)
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        running = {(r.partition, r.offset): r.n for r in startup.channel_count_every_row(spark, folder).collect()}
        by_device = {(r.mid, r.session_start_ms): (r.session_end_ms, r.n)
                     for r in startup.startup_sessions_by_device(spark, folder).collect()}
        late = {(r.partition, r.offset) for r in startup.startup_late_rows(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    arrival = sorted(valid, key=lambda x: (x[2], x[0], x[1]))
    counts = running_counts([rec["ch"] for _, _, _, rec in arrival])
    assert running == {(p, o): n for (p, o, _, _), n in zip(arrival, counts)}
    assert by_device == sessions([(rec["mid"], rec["ts"]) for _, _, _, rec in valid], 1_800_000)
    _, dropped = replay([((p, o), rec["ch"], rec["ts"]) for p, o, _, rec in arrival], 3_600_000, 3_600_000)
    assert late == {pos for pos, _, _, _ in dropped}
