"""Inputs at the edge of what the jobs accept.  All values are made up for these tests."""

import datetime

import pytest
from pyspark.sql import functions as F
from logrill.functions.fields import format_general
from logrill.operators.windows import sessions
from logrill.plans import startup, streams
from logrill.sinks.files import read_grouped_by_key, write_grouped_by_key
from logrill.sources.topic import table_topic
from logrill.streaming.jobs import fan_out_startup, run_until_caught_up

TOPIC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _topic(bodies):
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    return [(None, body.encode(), "app_startup", i % 3, i, start + datetime.timedelta(seconds=i), 0)
            for i, body in enumerate(bodies)]


def test_only_one_strict_object_is_a_record(spark, scratch):
    bad = ['{"ts":1}{"ts":2}', "{'ts':3}", '{"ts":4,"uid":NaN}', '{"ts":5},{"ts":6}', '{"ts":7} x}', '{}][{}']
    good = ['{"ts":1}', ' {"ts":2,"uid":"a}{b"} \n', "{}"]
    spark.createDataFrame(_topic(bad + good), TOPIC).write.parquet(f"{scratch}/startup_messages.parquet")
    assert {r.offset for r in startup.parse_startup_logs(spark, scratch).collect()} == {6, 7, 8}
    assert {r.offset for r in startup.startup_parse_quarantine(spark, scratch).collect()} == set(range(6))
    assert {r.offset for r in startup.json_to_map(spark, scratch).collect()} == {6, 7, 8}


@pytest.mark.parametrize("by_partition", [True, False])
def test_streams_give_the_batch_answers_however_files_are_cut(spark, scratch, by_partition):
    hour = 3_600_000
    bodies = ['{"ch":"%s","ts":%d}' % ("ab"[i % 2], hour * (i // 10) - (5 * hour if i % 7 == 0 else 0)) for i in range(300)]
    rows = spark.createDataFrame(_topic(bodies), TOPIC)
    split = rows.repartition(3, "partition") if by_partition else rows.coalesce(1)
    split.write.parquet(f"{scratch}/startup_messages.parquet")
    batch = {tuple(r) for r in startup.startup_event_time_hourly_counts(spark, scratch).collect()}
    assert startup.startup_late_rows(spark, scratch).count() > 10
    assert {tuple(r) for r in streams.startup_event_time_hourly_counts(spark, scratch).collect()} == batch
    payloads = {tuple(r) for r in startup.startup_topic_payloads(spark, scratch).collect()}
    for _ in range(2):      # the second run resumes and adds nothing
        stream = table_topic(scratch, "startup_messages").read_stream(spark)
        query, fan = fan_out_startup(stream, f"{scratch}/out", f"{scratch}/checkpoint", sinks=("hash", "topic"))
        run_until_caught_up(query)
        assert {tuple(r) for r in fan.publish(spark).collect()} == payloads
        assert {(r.field, r.value) for r in fan.hash_entries(spark).collect()} == {("a", "150"), ("b", "150")}


def test_sessions_at_the_limits_of_bigint(spark):
    most, least = 2**63 - 1, -2**63
    times = spark.createDataFrame([("d", most), ("d", least), ("d", least + 5), ("d", 0)], "k string, t long")
    found = sorted(tuple(r)[1:] for r in sessions(times, ["k"], "t", 10).collect() if r.session_end_ms is not None)
    assert found == [(least, least + 15, 2), (0, 10, 1)]
    assert sessions(times, ["k"], "t", 10).count() == 3


def test_whole_numbers_of_any_size_are_integers(spark):
    values = spark.createDataFrame([(20240304000000000001.0,), (-3.0,), (0.5,), (1e22,), (-0.0,)], "x double")
    assert [r[0] for r in values.select(format_general(F.col("x"))).collect()] == [
        "20240304000000000000", "-3", "0.5", "10000000000000000000000", "0"]


def test_long_keys_have_folders_of_their_own(spark, scratch):
    keys = [None, "", "n", "x" * 300, "x" * 299 + "y", "渠" * 200]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "ch string, i int")
    write_grouped_by_key(rows, "ch", f"{scratch}/by-key")
    assert {r.i: r.ch for r in read_grouped_by_key(spark, f"{scratch}/by-key").collect()} == dict(enumerate(keys))
