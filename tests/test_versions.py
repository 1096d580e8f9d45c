"""Tables replaced partition by partition, and the jobs that keep them up to date."""

from __future__ import annotations

import collections
import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from logrill.plans import devices
from logrill.sinks.files import archive_files, by_file_size, write_lines
from logrill.sinks.versions import VersionedTable, upsert


def _rows(table, spark):
    return sorted(map(tuple, table.read(spark).collect()), key=str)


def test_a_write_replaces_only_its_partitions(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "id int, part string", "part")
    assert _rows(table, spark) == []
    names = ["a", "a=b/c %", "", "7"]
    table.replace(spark.createDataFrame([(i, n or "x") for i, n in enumerate(names)], "id int, part string"))
    table.replace(spark.createDataFrame([(10, "a=b/c %"), (11, "a=b/c %"), (12, "new")], "id int, part string"))
    assert _rows(table, spark) == sorted([(0, "a"), (10, "a=b/c %"), (11, "a=b/c %"), (12, "new"), (2, "x"), (3, "7")], key=str)
    assert table.read(spark, only={"a=b/c %"}).count() == 2 and table.versions(spark) == [2, 1]


def test_a_write_that_stops_midway_changes_nothing(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "id int, part string", "part")
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string"))
    broken = spark.range(40).repartition(4).select(
        F.when(F.col("id") == 39, F.raise_error(F.lit("stop")).cast("int")).otherwise(F.col("id").cast("int")).alias("id"),
        F.lit("a").alias("part"))
    with pytest.raises(Exception):
        table.replace(broken, {"note": spark.range(1)})
    assert _rows(table, spark) == [(1, "a"), (2, "b")] and table.side(spark, "note") is None
    table.replace(spark.createDataFrame([(3, "a")], "id int, part string"))
    assert _rows(table, spark) == [(2, "b"), (3, "a")] and table.side(spark, "note") is None


def test_upsert_keeps_the_larger_row_and_skips_what_is_known(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "key string, at int, part string", "part")
    first = spark.createDataFrame([("k", 1, "p"), ("k", 5, "p"), ("m", 2, "q")], "key string, at int, part string")
    upsert(table, first, ["key"], "at")
    upsert(table, first, ["key"], "at")
    assert table.versions(spark) == [1]
    upsert(table, spark.createDataFrame([("k", 4, "p"), ("m", 3, "q"), ("n", 1, "q")], first.schema), ["key"], "at")
    assert _rows(table, spark) == [("k", 5, "p"), ("m", 3, "q"), ("n", 1, "q")]
    assert table.partitions(spark) == {"p": "version=1/part=p", "q": "version=2/part=q"}


def test_refreshing_devices_again_changes_nothing(spark, odd_dir, scratch):
    first = sorted(devices.device_table_refresh_job(spark, odd_dir, scratch).collect(), key=str)
    versions = devices.device_table(scratch).versions(spark)
    assert sorted(devices.device_table_refresh_job(spark, odd_dir, scratch).collect(), key=str) == first
    assert devices.device_table(scratch).versions(spark) == versions
    assert len({row["mid"] for row in first}) == len(first) > 0


def test_a_grown_topic_leaves_no_startup_twice(spark, sf_small, scratch):
    messages = spark.read.parquet(os.path.join(sf_small, "startup_messages.parquet"))
    ends = messages.groupBy("partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b"))
    messages = messages.join(ends, "partition").withColumn("share", (F.col("offset") - F.col("a")) / (F.col("b") - F.col("a")))
    grown, whole = devices.clean_table(f"{scratch}/grown"), devices.clean_table(f"{scratch}/whole")
    for share in (0.4, 0.4, 0.7, 1.0):
        devices.land_clean_startups(messages.where(F.col("share") <= share), grown)
    devices.land_clean_startups(messages, whole)
    assert _rows(grown, spark) == _rows(whole, spark)
    assert grown.versions(spark) == [3, 2, 1]
    rejects = [table.side(spark, "rejects", every=True).select("partition", "offset") for table in (grown, whole)]
    assert sorted(rejects[0].collect()) == sorted(rejects[1].collect()) != []


def test_copies_count_once_and_a_day_lies_in_one_file(spark, scratch):
    # Messages made up for this test, some of them damaged on purpose.
    texts = [b'{"mid":"m%d","logDate":"2024-03-0%d","ts":%d}' % (i, i % 3 + 1, i) for i in range(60)]
    sent = [(b"k", text) for text in texts] + [(b"k", texts[0]), (None, texts[0]), (b"", texts[0]), (None, texts[0])]
    sent += [(None, b'{"mid":"x"}'), (None, b'{"mid":"x","logDate":""}'), (b"k", b'{"mid":'), (None, None), (b"k", b"\xff")]
    messages = spark.createDataFrame([(key, value, 0, offset, 1000 - offset) for offset, (key, value) in enumerate(sent)],
                                     "key binary, value binary, partition int, offset bigint, at bigint")
    messages = messages.withColumn("timestamp", F.timestamp_millis("at")).drop("at").repartition(4)
    table = devices.clean_table(f"{scratch}/t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        devices.land_clean_startups(messages, table)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # The last to be sent has the earliest time here, so it is the first copy.
    assert {(r.offset, r.copies) for r in table.read(spark).collect()} == {
        *((offset, 1) for offset in [*range(1, 60), 62, 64, 65]), (60, 2), (63, 2)}
    assert {(r.offset, r.value and bytes(r.value)) for r in table.side(spark, "rejects").collect()} == {
        (66, b'{"mid":'), (67, None), (68, b"\xff")}
    files = table.read(spark).select("day", F.input_file_name().alias("file")).distinct()
    assert sorted(r.day for r in files.collect()) == ["n", "v", "v2024-03-01", "v2024-03-02", "v2024-03-03"]


@pytest.mark.parametrize("seed", range(4))
def test_files_are_full_but_for_one(spark, scratch, seed):
    pick = random.Random(seed)
    sizes = [(b, pick.choice([0, 5, 20, 90, pick.randrange(600), 240, 260, 480, 990, 1500 * (seed % 2)]))
             for b in ("x", "y") for _ in range(pick.randrange(1, 150))]
    entries = spark.createDataFrame([(b, "é" * (n // 2)) for b, n in sizes], "bucket string, value string")
    write_lines(by_file_size(entries.repartition(3), 1000), f"{scratch}/{seed}", partition_by=["bucket"])
    files = archive_files(spark, f"{scratch}/{seed}").collect()
    assert all(f["bytes"] <= 1000 or f["lines"] == 1 for f in files)
    low = collections.Counter(f["bucket"] for f in files if f["bytes"] < 500)
    assert max(low.values(), default=0) <= 1
    assert sum(f["bytes"] for f in files) == sum(n // 2 * 2 + 1 for _, n in sizes)
