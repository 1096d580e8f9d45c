"""Archive buckets, file rolling and compressed round trips."""

import datetime
import os
from logrill.sinks.files import archive_files, read_archive, write_archive
from logrill.sources.topic import TopicSource

UTC = datetime.timezone.utc


def _messages(spark, n, values=None):
    """Telemetry messages made up for these tests."""
    t = datetime.datetime(2024, 3, 4, 5, 6, 7, tzinfo=UTC)
    rows = [("veh_track", 0, i, (values[i] if values else f"v{i}"), t) for i in range(n)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value string, arrival_time timestamp")


def test_files_hold_at_most_the_message_limit(spark, scratch):
    out = os.path.join(scratch, "arch")
    write_archive(_messages(spark, 25).coalesce(1), out, 1, "hour", max_messages_per_file=10)
    sizes = sorted(r.lines for r in archive_files(spark, out).collect())
    assert sizes == [5, 10, 10]


def test_messages_of_several_lines_stay_in_one_file(spark, scratch):
    out = os.path.join(scratch, "whole")
    write_archive(_messages(spark, 25, [f"{i}\n{i}\n{i}" for i in range(25)]).coalesce(1), out, max_messages_per_file=10)
    assert sorted(r.lines for r in archive_files(spark, out).collect()) == [15, 30, 30]


def test_values_split_into_lines_and_nulls_are_empty(spark, scratch):
    out = os.path.join(scratch, "arch2")
    values = ["a\nb", None, "", "x\r", "end\n"]
    write_archive(_messages(spark, 5, values), out, 1, "hour", compression="gzip")
    assert any(f.endswith(".gz") for _, _, fs in os.walk(out) for f in fs)
    lines = sorted(r.line for r in read_archive(spark, out).collect())
    assert lines == sorted(["a", "b", "", "", "x\r", "end", ""])


def test_bucket_scan_prunes_folders(spark, scratch):
    out = os.path.join(scratch, "arch3")
    write_archive(_messages(spark, 3), out, 1, "hour")
    df = read_archive(spark, out, "2024030400", "2024030404")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and df.count() == 0
    assert read_archive(spark, out, "2024030405", "2024030405").count() == 3


def test_tasks_share_the_buckets_of_a_streamed_archive(spark, scratch):
    """Merged into one task, a small micro-batch would write the files of all its buckets in turn."""
    start = datetime.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [("veh_track", 0, i, f"v{i}", start + datetime.timedelta(minutes=10 * i)) for i in range(24)]
    spark.createDataFrame(rows, _messages(spark, 1).schema).coalesce(1).write.parquet(f"{scratch}/log")
    write_archive(TopicSource(path=f"{scratch}/log").read_stream(spark), f"{scratch}/arch", 10, "minute",
                  checkpoint=f"{scratch}/checkpoint").awaitTermination()
    files = archive_files(spark, f"{scratch}/arch").collect()
    assert len(files) == len({f.bucket for f in files}) == 24
    assert len({f.file.split("-")[1] for f in files}) > 1


def test_progress_files_are_written_without_shell_commands(spark, scratch):
    key = "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.unset(key)
    _messages(spark, 3).write.parquet(f"{scratch}/log")
    topic = TopicSource(path=f"{scratch}/log")
    topic.read_stream(spark)
    assert spark.conf.get(key).endswith(".FileSystemBasedCheckpointFileManager")
    spark.conf.set(key, "a.choice.of.the.User")
    topic.read_stream(spark)
    chosen = spark.conf.get(key)
    spark.conf.unset(key)
    assert chosen == "a.choice.of.the.User"
