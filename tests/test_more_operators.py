"""Running totals, SequenceFile archives, line streams, native windows, reject reasons."""

import datetime
import os
import random

from pyspark.sql import functions as F

from logrill.operators.decode import classify_startup_rejects
from logrill.operators.scan import running_total
from logrill.sinks.files import read_sequence_files, write_sequence_files
from logrill.streaming.jobs import run_until_caught_up, tumbling_counts_stream


def test_running_total_matches_python(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["x", "x", "x", "y", None]), rng.randrange(-5, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = {r.seq: r.total for r in running_total(df, ["k"], ["seq"], "v", "total", num_blocks=9).collect()}
    sums, want = {}, {}
    for s, k, v in rows:
        sums[k] = sums.get(k, 0) + v
        want[s] = sums[k]
    assert got == want


def test_sequence_files_round_trip(spark, scratch):
    lines = spark.createDataFrame([("2024030400", "a"), ("2024030400", ""), ("2024030401", "x,y\tz"),
                                   ("2024030401", None)], "bucket string, value string")
    path = os.path.join(scratch, "seq")
    write_sequence_files(lines, path, codec="org.apache.hadoop.io.compress.GzipCodec")
    back = sorted(tuple(r) for r in read_sequence_files(spark, path).collect())
    assert back == sorted([("2024030400", "a"), ("2024030400", ""), ("2024030401", "x,y\tz"), ("2024030401", "")])


def test_native_tumbling_stream_emits_closed_windows(spark, scratch):
    base = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    rows = [(base + datetime.timedelta(seconds=s), "c") for s in range(0, 300, 3)]
    folder = os.path.join(scratch, "clock")
    spark.createDataFrame(rows, "timestamp timestamp, ch string").repartitionByRange(4, "timestamp") \
        .write.parquet(folder)
    for i, name in enumerate(sorted(p for p in os.listdir(folder) if p.startswith("part-"))):
        os.utime(os.path.join(folder, name), (1_600_000_000 + i, 1_600_000_000 + i))
    stream = spark.readStream.schema("timestamp timestamp, ch string").option("maxFilesPerTrigger", 1).parquet(folder)
    out = os.path.join(scratch, "win")
    run_until_caught_up(tumbling_counts_stream(stream, out, os.path.join(scratch, "ck2"), delay="30 seconds"))
    got = {r.window_start_ms: r.n for r in spark.read.parquet(out).collect()}
    start = int(base.timestamp() * 1000)
    assert got, "closed windows are emitted"
    assert all(n == 4 or n == 3 for n in got.values())
    assert max(got) < start + 300_000 - 30_000


def test_reject_reasons(spark):
    # made-up message bodies, several deliberately broken
    values = [None, b"\xff{}", b"{bad", b'{"ts":1} tail', b'{"ts":"x"}', b'{"ts":1}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = {r.offset: r.reason for r in classify_startup_rejects(df).collect()}
    assert got == {0: "null value", 1: "not utf-8", 2: "not one json object", 3: "not one json object", 4: "bad ts"}


def test_command_line_lists_and_runs_jobs(spark, sf_small, scratch, capsys):
    from logrill.__main__ import jobs, main
    available = jobs()
    assert "startup.startup_tumbling_counts_job" in available and "words.word_count_every_row" in available
    assert main([]) == 0 and "ticks.late_data_drop" in capsys.readouterr().out
    out = os.path.join(scratch, "cli")
    assert main(["ticks.late_data_drop", sf_small, out]) == 0
    assert spark.read.parquet(out).count() == 145


def test_session_stream_matches_batch_sessions_that_closed(spark, scratch):
    from logrill.operators.windows import sessions
    from logrill.streaming.jobs import session_counts_stream
    base = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    offsets = [0, 10, 40, 41, 100, 160, 161, 400, 460, 1000, 1060, 1061, 3000]
    rows = [(base + datetime.timedelta(minutes=m), ch) for m in offsets for ch in ("a", "b")]
    folder = os.path.join(scratch, "sess")
    spark.createDataFrame(rows, "timestamp timestamp, ch string").repartitionByRange(4, "timestamp") \
        .write.parquet(folder)
    for i, name in enumerate(sorted(p for p in os.listdir(folder) if p.startswith("part-"))):
        os.utime(os.path.join(folder, name), (1_600_000_000 + i, 1_600_000_000 + i))
    stream = spark.readStream.schema("timestamp timestamp, ch string").option("maxFilesPerTrigger", 1).parquet(folder)
    out = os.path.join(scratch, "sess-out")
    run_until_caught_up(session_counts_stream(stream, out, os.path.join(scratch, "sess-ck"), gap="60 minutes",
                                              delay="10 minutes"))
    streamed = {(r.ch, r.session_start_ms): (r.session_end_ms, r.n) for r in spark.read.parquet(out).collect()}
    batch_df = spark.createDataFrame(rows, "timestamp timestamp, ch string").select(
        "ch", F.unix_millis("timestamp").alias("t"))
    batch = {(r.ch, r.session_start_ms): (r.session_end_ms, r.n)
             for r in sessions(batch_df, ["ch"], "t", 3_600_000).collect()}
    assert streamed and all(batch[k] == v for k, v in streamed.items())
    assert len(streamed) >= len(batch) - 2


def test_documents_with_and_without_ids(spark):
    from logrill.sinks.services import index_documents
    df = spark.createDataFrame([(0, 5, "m", None)], "partition int, offset long, mid string, ch string")
    plain = index_documents(df, "idx", ["mid", "ch"]).first()
    assert plain.asDict() == {"index_name": "idx", "document": '{"mid":"m","ch":null}'}
    with_id = index_documents(df, "idx", ["mid"], doc_id=F.concat_ws("-", "partition", "offset")).first()
    assert with_id.doc_id == "0-5"


def test_bulks_of_ten_and_last_partial_bulk_flushed(spark, scratch):
    import json
    from logrill.sinks.services import folder_client_factory, read_folder_service, send_in_bulks
    docs = spark.createDataFrame([("idx", f'{{"n":{i}}}') for i in range(25)], "index_name string, document string")
    folder = os.path.join(scratch, "index")
    send_in_bulks(docs.coalesce(1), folder_client_factory(folder), bulk_size=10)
    files = [f for f in os.listdir(folder) if f.endswith(".jsonl")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as f:
        sizes = [len(json.loads(line)["bulk"]) for line in f]
    assert sizes == [10, 10, 5]
    assert read_folder_service(spark, folder, "index_name string, document string").count() == 25


def test_command_line_rejects_an_unknown_job(sf_small):
    import pytest
    from logrill.__main__ import main
    with pytest.raises(SystemExit):
        main(["no_such.job", sf_small, "/nonexistent/out"])
