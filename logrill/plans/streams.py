"""The streaming jobs, run over recorded feeds until caught up.

Each function reads a table of the folder as a stream (a recorded topic or
line feed), runs the checkpointed job into a fresh folder of the session's
shared work folder, and returns what the job's sinks hold afterwards.
Running a job again on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logrill.operators.decode import decode_startup
from logrill.operators.windows import window_end
from logrill.plans import startup, ticks, words
from logrill.session import work_dir
from logrill.sources.topic import table_topic
from logrill.streaming.closing import ClosingWindows
from logrill.streaming.jobs import (
    EpochTable, LiveWindows, WindowParts, copy_topic, fan_out_startup, final_word_totals,
    replay_startup_hours, replay_tick_windows, run_until_caught_up, running_word_counts, start_keyed_lines,
    tumbling_counts_stream, window_sets_from_kept)
from logrill.sinks.services import read_folder_service


def source_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Land the start-up topic as text messages; a second run from the same
    checkpoint resumes after the last message and adds nothing."""
    out = work_dir(spark, "topic-copy")
    topic = table_topic(folder, startup.TABLE)
    for _ in range(2):
        run_until_caught_up(copy_topic(topic.read_stream(spark), f"{out}/data", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/data").select("partition", "offset", "timestamp", "key", "value")


def streaming_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the line feed; the final total per word."""
    out = work_dir(spark, "word-stream")
    lines = table_topic(folder, words.TABLE).read_stream(spark)
    run_until_caught_up(running_word_counts(lines, f"{out}/data", f"{out}/checkpoint"))
    return final_word_totals(spark, f"{out}/data")


def startup_channel_totals_job(spark: SparkSession, folder: str, in_order: bool = False) -> DataFrame:
    """Running start-up totals per channel kept in a hash and published as
    ``ch:count`` payloads; returns the hash after all input.  A topic that
    arrives in order is published while it comes in."""
    out = work_dir(spark, "channel-totals")
    messages = table_topic(folder, startup.TABLE).read_stream(spark)
    query, fan = fan_out_startup(messages, f"{out}/data", f"{out}/checkpoint", sinks=("hash", "topic"), in_order=in_order)
    run_until_caught_up(query)
    fan.publish(spark)
    return fan.hash_entries(spark)


def startup_multi_sink_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """One pass over the topic feeding the hash, the payload topic, the search
    index and the relational table; returns rows delivered per sink."""
    out = work_dir(spark, "fan-out")
    messages = table_topic(folder, startup.TABLE).read_stream(spark)
    query, fan = fan_out_startup(messages, f"{out}/data", f"{out}/checkpoint")
    run_until_caught_up(query)
    delivered = {
        "hash": fan.hash_entries(spark).count(),
        "topic": fan.publish(spark).count(),
        "index": read_folder_service(spark, f"{out}/data/index", "index_name string, document string").count(),
        "table": EpochTable(f"{out}/data/table").read(spark).count(),
    }
    return spark.createDataFrame(list(delivered.items()), "sink string, rows bigint")


def window_sets_in_order(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Window sets of a key-time feed that arrives in order: each is emitted once, when the watermark passes its end.
    Bad lines go to a reject table, and parsed rows are echoed as labelled lines."""
    out = path or work_dir(spark, "tick-windows")

    def sets(held: DataFrame) -> DataFrame:
        return held.groupBy("key", "window_start_ms").agg(F.sort_array(F.collect_list("ts")).alias("ts_set")).select(
            "key", "window_start_ms", window_end(F.col("window_start_ms"), ticks.WINDOW_MS), "ts_set")

    windows = ClosingWindows(f"{out}/data", "ts", ["seq"], ticks.WINDOW_MS, ticks.DELAY_MS, ["key", "ts"], sets)
    lines = table_topic(folder, ticks.TABLE).read_stream(spark)
    run_until_caught_up(start_keyed_lines(lines, windows.process, f"{out}/data", f"{out}/checkpoint", ticks.ECHO_LABEL))
    return windows.results(spark)


def event_time_window_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Window sets of the key-time feed, replayed exactly from all that has arrived, in whatever order."""
    out = work_dir(spark, "tick-windows")
    lines = table_topic(folder, ticks.TABLE).read_stream(spark)
    query, replay = replay_tick_windows(lines, f"{out}/data", f"{out}/checkpoint",
                                        ticks.WINDOW_MS, ticks.DELAY_MS, ticks.ECHO_LABEL)
    run_until_caught_up(query)
    return window_sets_from_kept(replay.kept_rows(spark), ticks.WINDOW_MS)


def counts_in_order(spark: SparkSession, folder: str, ts: str, size_ms: int, delay_ms: int,
                    path: str | None = None) -> DataFrame:
    """Start-ups per channel and window of ``ts``, or of the message clock, from a
    topic that arrives in order; each window is emitted once, when it is complete."""
    out = path or work_dir(spark, "closing-counts")

    def counts(held: DataFrame) -> DataFrame:
        return held.select("ch", "window_start_ms", window_end(F.col("window_start_ms"), size_ms), "n")

    windows = ClosingWindows(f"{out}/data", ts, startup.ARRIVAL, size_ms, delay_ms, ["ch"], counts)
    run_until_caught_up(windows.start(startup.clock_ms(startup.decoded_stream(spark, folder, fields=("ch",))),
                                      f"{out}/checkpoint"))
    return windows.results(spark)


def hourly_counts_in_order(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Start-ups per channel and event-time hour under a one-hour watermark."""
    return counts_in_order(spark, folder, "ts", startup.HOUR_MS, startup.HOUR_MS, path)


def tumbling_counts_in_order(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Start-ups per channel per 10 seconds of the message clock.  A window is
    complete with the first message after it."""
    return counts_in_order(spark, folder, "clock", 10_000, 1, path)


def startup_event_time_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Start-ups per channel and event-time hour, replayed exactly from all that has arrived, in whatever order."""
    out = work_dir(spark, "startup-hours")
    messages = table_topic(folder, startup.TABLE).read_stream(spark)
    query, replay = replay_startup_hours(messages, f"{out}/data", f"{out}/checkpoint", startup.HOUR_MS)
    run_until_caught_up(query)
    kept = replay.kept_rows(spark)
    return (kept.groupBy("ch", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))
            .select("ch", "window_start_ms", window_end(F.col("window_start_ms"), startup.HOUR_MS), "n"))


def startup_tumbling_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start-ups per channel per 10-second window of the message clock, from
    the topic as a checkpointed stream; returns the windows once all are complete."""
    out = work_dir(spark, "tumbling-counts")
    records = startup.clock_ms(startup.decoded_stream(spark, folder, keep=("timestamp",), fields=("ch",)))
    windows = WindowParts(f"{out}/data", "ch", "clock", 10_000)
    run_until_caught_up(windows.start(records.select("ch", "clock"), f"{out}/checkpoint"))
    return windows.counts(spark)


def startup_window_counts_live(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling, sliding and count windows per channel on the live processing
    clock; the final count of every window (results depend on arrival)."""
    out = work_dir(spark, "live-windows")
    windows = LiveWindows(f"{out}/data")
    run_until_caught_up(windows.start(startup.decoded_stream(spark, folder, fields=("ch",)), f"{out}/checkpoint"))
    return windows.counts(spark)


def startup_tumbling_counts_native(spark: SparkSession, folder: str, delay: str = "1 minute") -> DataFrame:
    """Start-ups per channel per 10-second window of the message clock as a
    stream under Spark's own watermark (clock minus ``delay``): each window is
    appended once the watermark passes it; messages behind it are dropped and
    windows it has not yet passed stay open."""
    out = work_dir(spark, "tumbling-native")
    records = startup.decoded_stream(spark, folder, keep=("timestamp",), fields=("ch",)).select(
        F.col("timestamp").cast("timestamp").alias("timestamp"), "ch")
    run_until_caught_up(tumbling_counts_stream(records, f"{out}/data", f"{out}/checkpoint", delay=delay))
    return spark.read.parquet(f"{out}/data")


def startup_hourly_active_devices(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Active devices per channel and event-time hour, from the topic as a stream
    that arrives in order.  An hour closes for good once every partition has
    passed it by one hour; hours still open at the end come last."""
    out = path or work_dir(spark, "hourly-devices")
    topic = table_topic(folder, startup.TABLE)
    partitions = [row["partition"] for row in topic.read(spark).select("partition").distinct().collect()]

    def devices(held: DataFrame) -> DataFrame:
        return held.where("mid != ''").groupBy("ch", F.col("window_start_ms").alias("hour_start_ms")).agg(
            F.count(F.lit(1)).alias("devices"))

    windows = ClosingWindows(f"{out}/data", "ts", startup.ARRIVAL, startup.HOUR_MS, startup.HOUR_MS, ["ch", "mid"], devices,
                             "partition", partitions)
    records = decode_startup(topic.read_stream(spark), keep=tuple(startup.ARRIVAL), fields=("ch", "mid"))
    run_until_caught_up(windows.start(records, f"{out}/checkpoint"))
    return windows.results(spark)


# DuckDB statement over the table ``startup_messages``.  An hour's closing is the
# first position at which the last partition has sent a late enough time.
HOURLY_DEVICES_SQL = f"""
    WITH m AS (SELECT *, ts - (((ts % 3600000) + 3600000) % 3600000) AS hour,
                      row_number() OVER (ORDER BY timestamp, partition, "offset") AS i FROM ({startup.VALID_MESSAGES_SQL})),
    reached AS (SELECT h.hour, m.partition, min(m.i) AS i FROM (SELECT DISTINCT hour FROM m) h
                JOIN m ON m.ts - 3600000 >= h.hour + 3599999 GROUP BY ALL),
    closings AS (SELECT hour, max(i) AS i FROM reached GROUP BY hour
                 HAVING count(*) = (SELECT count(DISTINCT partition) FROM startup_messages))
    SELECT ch, m.hour AS hour_start_ms, count(DISTINCT mid) AS devices FROM m LEFT JOIN closings c USING (hour)
    WHERE mid <> '' AND (c.i IS NULL OR m.i <= c.i) GROUP BY ALL
"""
