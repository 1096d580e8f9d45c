"""Checkpointed streaming jobs.

Every job reads a stream, keeps its progress in a checkpoint folder, and
writes through a sink that makes a stop and restart safe:

* file sinks (archives, copies) commit each micro-batch once;
* ``foreachBatch`` sinks write each micro-batch into its own ``epoch=N``
  folder with overwrite, so a micro-batch replayed after a failure replaces
  its earlier attempt instead of adding to it (:class:`EpochTable`);
* state that must survive between micro-batches (running totals, the
  watermark of a replay) is itself an epoch table, read as of the epoch
  before the one being processed.

``run_until_caught_up`` runs a query with an ``availableNow`` trigger and
waits; for a long-running deployment start the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from logrill.operators.decode import VALID, decode_keyed_lines, decode_startup, keyed_line_rejects
from logrill.operators.scan import running_count
from logrill.operators.text import tokenize
from logrill.operators.windows import event_time_windows, sliding_counts, tumbling_counts, window_end
from logrill.sinks.files import labelled_line
from logrill.sinks.services import (
    folder_client_factory, hash_entries, index_documents, key_count_payloads, send_hash_entries, send_in_bulks)
from logrill.sources.topic import arrival_order
from logrill.functions.records import STARTUP_FIELDS

EPOCH = "epoch"

# Spark switches adaptive execution off for streams with state and, unless told
# otherwise, for persisted frames.  A small micro-batch then runs a task for every
# shuffle partition in each step.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
ARRIVAL = arrival_order()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


class EpochTable:
    """A Parquet table written one micro-batch at a time, idempotently.

    A snapshot table (``keep_last``) holds state of which only the latest
    epochs are read; after each write it deletes older epochs it wrote itself
    in this run, so state does not grow with the number of micro-batches."""

    def __init__(self, path: str, keep_last: int | None = None):
        self.path = path.rstrip("/")
        self.keep_last = keep_last
        self._written: list[int] = []

    def write(self, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={epoch_id}")
        if self.keep_last is None:
            return
        self._written.append(epoch_id)
        stale = [e for e in self._written if e <= epoch_id - self.keep_last]
        if stale:
            spark = df.sparkSession
            jvm = spark.sparkContext._jvm
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            for e in stale:
                folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{EPOCH}={e}")
                folder.getFileSystem(conf).delete(folder, True)
            self._written = [e for e in self._written if e > epoch_id - self.keep_last]

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return None

    def read_before(self, spark: SparkSession, epoch_id: int) -> DataFrame | None:
        """All rows written by earlier epochs (None when there are none)."""
        df = self.read(spark)
        return None if df is None else df.where(F.col(EPOCH) < epoch_id)

    def latest_before(self, spark: SparkSession, epoch_id: int) -> DataFrame | None:
        """The rows of the last epoch before ``epoch_id`` (a snapshot table).

        Micro-batch ids are consecutive, so the previous snapshot is read from
        its own folder without listing the others; only when that folder is
        missing (the first batch) is the table scanned."""
        try:
            return spark.read.parquet(f"{self.path}/{EPOCH}={epoch_id - 1}")
        except AnalysisException:
            pass
        df = self.read_before(spark, epoch_id)
        if df is None:
            return None
        last = df.agg(F.max(EPOCH)).first()[0]
        return None if last is None else df.where(F.col(EPOCH) == last).drop(EPOCH)


def start_batches(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", trigger_seconds: int | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``process``.

    What ``process`` does is batch work, so its shuffles, those of persisted frames
    too, become as wide as the rows need (see ``BATCH_SETTINGS``)."""
    def adaptively(batch: DataFrame, epoch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {key: conf.get(key) for key in BATCH_SETTINGS}
        try:
            for key, value in BATCH_SETTINGS.items():
                conf.set(key, value)
            process(batch, epoch_id)
        finally:
            for key, value in before.items():
                conf.set(key, value)

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(adaptively)
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ topic copy

def copy_topic(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Land topic messages (position, create time, key and value as text) in
    a Parquet folder; the file sink and checkpoint give exactly-once landing."""
    text = stream.select("partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
                         F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return (text.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


# ------------------------------------------------------------------ word count

def running_word_counts(lines: DataFrame, out: str, checkpoint: str, label: str = "word",
                        value: str = "value") -> StreamingQuery:
    """Running totals of non-empty tokens.  Each micro-batch's updated totals
    are kept (``out/updates``) and printed as ``label> (word,n)`` lines
    (``out/printed``)."""
    counts = tokenize(lines, value=value, drop_empty=True, token="word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    updates, printed = EpochTable(f"{out}/updates"), f"{out}/printed"

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()     # or each write would count the words again
        updates.write(batch, epoch_id)
        batch.select(labelled_line(label, ["word", "n"]).alias("value")).write.mode("overwrite") \
            .text(f"{printed}/{EPOCH}={epoch_id}")
        batch.unpersist()

    return start_batches(counts, process, checkpoint, output_mode="update")


def final_word_totals(spark: SparkSession, out: str) -> DataFrame:
    """The last total of every word (totals only grow, so the largest)."""
    return EpochTable(f"{out}/updates").read(spark).groupBy("word").agg(F.max("n").alias("n"))


# -------------------------------------------------- windows on the message clock

def tumbling_counts_stream(records: DataFrame, out: str, checkpoint: str, key: str = "ch",
                           size: str = "10 seconds", delay: str = "1 minute",
                           clock: str = "timestamp") -> StreamingQuery:
    """Rows per key and tumbling window of the clock column, each window
    emitted once when the watermark (clock minus ``delay``) passes its end."""
    windowed = (records.withWatermark(clock, delay)
                .groupBy(key, F.window(clock, size)).agg(F.count(F.lit(1)).alias("n"))
                .select(key, F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                        F.unix_millis(F.col("window.end")).alias("window_end_ms"), "n"))
    return (windowed.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))


class WindowParts:
    """Exact tumbling counts over a stream, however late a row is: each
    micro-batch stores its own count of every window it holds rows of, and a
    window's count is the sum of its parts."""

    def __init__(self, out: str, key: str, clock: str, size_ms: int):
        self.key, self.clock, self.size_ms = key, clock, size_ms
        self.parts = EpochTable(f"{out.rstrip('/')}/parts")

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start counting ``records`` (the key and a clock in epoch ms)."""
        def process(batch: DataFrame, epoch_id: int) -> None:
            self.parts.write(tumbling_counts(batch, [self.key], self.clock, self.size_ms), epoch_id)

        return start_batches(records, process, checkpoint)

    def counts(self, spark: SparkSession) -> DataFrame:
        window = (self.key, "window_start_ms", "window_end_ms")
        return self.parts.read(spark).groupBy(*window).agg(F.sum("n").alias("n"))


def session_counts_stream(records: DataFrame, out: str, checkpoint: str, key: str = "ch",
                          gap: str = "30 minutes", delay: str = "1 hour",
                          clock: str = "timestamp") -> StreamingQuery:
    """Gap sessions per key as a stream (``session_window``): a session closes
    ``gap`` after its last row and is appended once the watermark (clock minus
    ``delay``) passes its end.  Rows exactly one gap apart share a session."""
    sessions = (records.withWatermark(clock, delay)
                .groupBy(key, F.session_window(clock, gap)).agg(F.count(F.lit(1)).alias("n"))
                .select(key, F.unix_millis(F.col("session_window.start")).alias("session_start_ms"),
                        F.unix_millis(F.col("session_window.end")).alias("session_end_ms"), "n"))
    return (sessions.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))


class LiveWindows:
    """Per-key tumbling (10 s), sliding (10 s every 5 s) and count (10, 2)
    windows on the live processing clock, all fed by one pass over the stream.

    The clock is ``current_timestamp()`` (one value per micro-batch, the same
    when it is replayed), so the results depend on when rows arrive.  Each
    micro-batch stores its own count of every timed window, and a window's count
    is the sum of these parts.  Count windows take a micro-batch's rows in
    ``order`` and number them on from the totals before it.
    """

    def __init__(self, out: str, key: str = "ch", order: Sequence[str] = ARRIVAL):
        self.key, self.order = key, list(order)
        self.timed = {"tumbling": EpochTable(f"{out}/tumbling"), "sliding": EpochTable(f"{out}/sliding")}
        self.fired = EpochTable(f"{out}/count")
        self.totals = EpochTable(f"{out}/totals", keep_last=2)

    def start(self, records: DataFrame, checkpoint: str, trigger_seconds: int | None = None) -> StreamingQuery:
        clocked = records.select(self.key, *self.order, F.unix_millis(F.current_timestamp()).alias("_clock"))
        return start_batches(clocked, self.process, checkpoint, trigger_seconds=trigger_seconds)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.persist()
        self.timed["tumbling"].write(tumbling_counts(rows, [self.key], "_clock", 10_000), epoch_id)
        self.timed["sliding"].write(sliding_counts(rows, [self.key], "_clock", 10_000, 5_000), epoch_id)
        numbered = running_count(rows.select(self.key, *self.order), [self.key], self.order, out="i")
        totals = rows.groupBy(self.key).agg(F.count(F.lit(1)).alias("total"))
        previous = self.totals.latest_before(batch.sparkSession, epoch_id)
        if previous is not None:
            before = previous.select(F.col(self.key).alias("_key"), F.col("total").alias("_before"))
            numbered = numbered.join(F.broadcast(before), F.col(self.key).eqNullSafe(F.col("_key")), "left").withColumn(
                "i", F.col("i") + F.coalesce("_before", F.lit(0)))
            totals = totals.unionByName(previous).groupBy(self.key).agg(F.sum("total").alias("total"))
        self.fired.write(numbered.where("i % 2 = 0").select(self.key, "i", F.least("i", F.lit(10)).cast("bigint").alias("n")), epoch_id)
        self.totals.write(totals, epoch_id)
        rows.unpersist()

    def counts(self, spark: SparkSession) -> DataFrame:
        """``kind``, key, window bounds and ``n``; count windows have their row's number ``i`` instead of bounds."""
        window = (self.key, "window_start_ms", "window_end_ms")
        none = F.lit(None).cast("bigint")
        found = self.fired.read(spark).select(F.lit("count").alias("kind"), self.key, none.alias("window_start_ms"),
                                              none.alias("window_end_ms"), "n", "i")
        for kind, parts in self.timed.items():
            found = found.unionByName(parts.read(spark).groupBy(*window).agg(F.sum("n").alias("n"))
                                           .withColumns({"kind": F.lit(kind), "i": none}))
        return found


# ---------------------------------------------------------------- event time

def native_window_sets(events: DataFrame, out: str, checkpoint: str, size: str = "4 seconds",
                       delay: str = "4 seconds") -> StreamingQuery:
    """Distinct times per key and event-time window under Spark's own
    watermark (``withWatermark``: it advances between micro-batches, and rows
    for windows behind it are dropped).  Updates are kept per micro-batch;
    :func:`final_window_sets` reads the last update of each window."""
    timed = events.withColumn("_t", F.timestamp_millis(F.col("ts"))).withWatermark("_t", delay)
    sets = (timed.groupBy("key", F.window("_t", size)).agg(F.sort_array(F.collect_set("ts")).alias("ts_set"))
            .select("key", F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("window.end")).alias("window_end_ms"), "ts_set"))
    table = EpochTable(f"{out}/updates")
    return start_batches(sets, lambda b, e: table.write(b, e), checkpoint, output_mode="update")


def final_window_sets(spark: SparkSession, out: str) -> DataFrame:
    updates = EpochTable(f"{out}/updates").read(spark)
    latest = Window.partitionBy("key", "window_start_ms").orderBy(F.col(EPOCH).desc())
    return (updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .select("key", "window_start_ms", "window_end_ms", "ts_set"))


class ReplayEventTime:
    """Exact event-time windows over a stream, however its files are cut.

    Micro-batches only land their rows.  The watermark each row sees, the
    largest event time of all rows before it in ``order`` minus ``delay_ms``, is
    computed over everything that has landed, so the answer depends neither on
    how rows fall into micro-batches nor on the order files are read in.
    """

    def __init__(self, out: str, ts: str, order: Sequence[str], size_ms: int, delay_ms: int):
        self.ts, self.order, self.size_ms, self.delay_ms = ts, list(order), size_ms, delay_ms
        self.landed = EpochTable(f"{out.rstrip('/')}/landed")

    def process(self, valid: DataFrame, epoch_id: int) -> None:
        self.landed.write(valid, epoch_id)

    def _replayed(self, spark: SparkSession) -> DataFrame:
        return event_time_windows(self.landed.read(spark).drop(EPOCH), self.ts, self.order, self.size_ms, self.delay_ms)

    def kept_rows(self, spark: SparkSession) -> DataFrame:
        return self._replayed(spark).where(~F.col("late")).drop("late")

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """Rows whose window had already fired when they arrived."""
        return self._replayed(spark).where("late").drop("late")


def start_keyed_lines(lines: DataFrame, process: Callable[[DataFrame, int], None], out: str, checkpoint: str,
                      label: str = "textkey:") -> StreamingQuery:
    """Start a query that parses key-time lines and hands each micro-batch's rows to ``process``.
    Bad lines go to ``out/rejects``, and parsed rows are echoed as labelled lines (``out/echo``)."""
    rejects = EpochTable(f"{out}/rejects")

    def parse(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        rejects.write(keyed_line_rejects(batch), epoch_id)
        valid = decode_keyed_lines(batch)
        valid.select(labelled_line(label, ["key", "ts", "n"]).alias("value")) \
            .write.mode("overwrite").text(f"{out}/echo/{EPOCH}={epoch_id}")
        process(valid, epoch_id)
        batch.unpersist()

    return start_batches(lines, parse, checkpoint)


def replay_tick_windows(lines: DataFrame, out: str, checkpoint: str, size_ms: int = 4_000,
                        delay_ms: int = 4_000, label: str = "textkey:") -> tuple[StreamingQuery, ReplayEventTime]:
    """The key-time window job as a stream: parse lines (bad ones to
    ``out/rejects``), echo parsed rows as labelled lines (``out/echo``), and
    land them for the replay under the bounded-delay watermark."""
    replay = ReplayEventTime(out, "ts", ["seq"], size_ms, delay_ms)
    return start_keyed_lines(lines, lambda valid, epoch_id: replay.process(valid.select("seq", "key", "ts"), epoch_id),
                             out, checkpoint, label), replay


def window_sets_from_kept(kept: DataFrame, size_ms: int) -> DataFrame:
    return (kept.groupBy("key", "window_start_ms").agg(F.sort_array(F.collect_set("ts")).alias("ts_set"))
            .select("key", "window_start_ms", window_end(F.col("window_start_ms"), size_ms), "ts_set"))


# ----------------------------------------------------------- start-up fan-out

class StartupFanOut:
    """One pass over the start-up topic feeding up to four sinks per micro-batch.

    * ``hash``: running total per channel (``channel_count``); each micro-batch
      sets the fields of the channels it holds;
    * ``topic``: a ``ch:count`` payload per message, in arrival order.  If messages
      come in that order (``in_order``), each micro-batch publishes its own;
      otherwise :meth:`publish` does so for all messages that have landed;
    * ``index``: one JSON document per record, sent in bulks of 10;
    * ``table``: mid, uid, ch, area, ts appended per record.

    Running totals continue from the totals snapshot of the previous
    micro-batch, so a replayed micro-batch recomputes the same values.
    The decoded micro-batch is persisted once and shared by every sink.
    """

    def __init__(self, out: str, sinks: Sequence[str] = ("hash", "topic", "index", "table"),
                 hash_name: str = "channel_count", topic: str = "channel_sum", index_name: str = "test_esink",
                 in_order: bool = False):
        self.in_order = in_order
        self.out, self.sinks = out.rstrip("/"), set(sinks)
        self.hash_name, self.topic, self.index_name = hash_name, topic, index_name
        self.totals = EpochTable(f"{self.out}/totals", keep_last=2)
        self.landed = EpochTable(f"{self.out}/landed")
        self.rows = EpochTable(f"{self.out}/table")
        self.rejects = EpochTable(f"{self.out}/rejects")

    def process(self, messages: DataFrame, epoch_id: int) -> None:
        keep = ("partition", "offset", "timestamp", "value")
        marked = decode_startup(messages, keep=keep, on_bad="mark").persist()
        valid = marked.where(F.col(VALID)).drop(VALID, "value")
        self.rejects.write(marked.where(~F.col(VALID)).select("partition", "offset", "value"), epoch_id)
        if self.in_order and "topic" in self.sinks:
            self._publish_batch(valid, epoch_id)
        if "hash" in self.sinks or self.in_order:
            self._totals(messages.sparkSession, valid, epoch_id)
        if "topic" in self.sinks and not self.in_order:
            self.landed.write(valid.select("partition", "offset", "timestamp", "ch"), epoch_id)
        if "index" in self.sinks:
            docs = index_documents(valid, self.index_name, STARTUP_FIELDS)
            send_in_bulks(docs, folder_client_factory(f"{self.out}/index/{EPOCH}={epoch_id}"), bulk_size=10)
        if "table" in self.sinks:
            self.rows.write(valid.select("mid", "uid", "ch", "area", "ts"), epoch_id)
        marked.unpersist()

    def _totals(self, spark: SparkSession, valid: DataFrame, epoch_id: int) -> None:
        totals = valid.groupBy("ch").agg(F.count(F.lit(1)).alias("total"))
        previous = self.totals.latest_before(spark, epoch_id)
        if previous is not None:
            totals = totals.withColumn("here", F.lit(True)).unionByName(previous.withColumn("here", F.lit(False)))
            totals = totals.groupBy("ch").agg(F.sum("total").alias("total"), F.bool_or("here").alias("here"))
        else:
            totals = totals.withColumn("here", F.lit(True))
        totals = totals.persist()
        self.totals.write(totals.drop("here"), epoch_id)
        if "hash" in self.sinks:
            send_hash_entries(hash_entries(totals.where("here"), self.hash_name, "ch", "total"),
                              folder_client_factory(f"{self.out}/hash/{EPOCH}={epoch_id}"))
        totals.unpersist()

    def _payloads(self, counted: DataFrame) -> DataFrame:
        return key_count_payloads(counted.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                                                 "ch", "n"), "ch", "n", self.topic, keep=("src_partition", "src_offset"))

    def _publish_batch(self, valid: DataFrame, epoch_id: int) -> None:
        """The payloads of a micro-batch: its own running counts on top of the totals before it."""
        counted = running_count(valid.select(*ARRIVAL, "ch"), ["ch"], ARRIVAL)
        previous = self.totals.latest_before(valid.sparkSession, epoch_id)
        if previous is not None:
            before = previous.select(F.col("ch").alias("_ch"), "total")
            counted = counted.join(before, F.col("ch").eqNullSafe(F.col("_ch")), "left").withColumn(
                "n", F.col("n") + F.coalesce("total", F.lit(0)))
        EpochTable(f"{self.out}/topic").write(self._payloads(counted), epoch_id)

    def publish(self, spark: SparkSession) -> DataFrame:
        """What the topic holds.  Unless messages came in order, this first numbers
        each channel's messages over all that have landed, so the answer doesn't
        depend on how they fell into micro-batches."""
        if not self.in_order:
            counted = running_count(self.landed.read(spark).drop(EPOCH), ["ch"], ARRIVAL)
            self._payloads(counted).write.mode("overwrite").parquet(f"{self.out}/topic")
        return spark.read.parquet(f"{self.out}/topic").drop(EPOCH)

    def hash_entries(self, spark: SparkSession) -> DataFrame:
        """The hash after all micro-batches: one entry per channel."""
        last = self.totals.read(spark)
        final = last.where(F.col(EPOCH) == last.agg(F.max(EPOCH)).first()[0])
        return final.select(F.lit(self.hash_name).alias("hash_name"),
                            F.coalesce("ch", F.lit("null")).alias("field"), F.col("total").cast("string").alias("value"))


def fan_out_startup(messages: DataFrame, out: str, checkpoint: str,
                    sinks: Sequence[str] = ("hash", "topic", "index", "table"),
                    in_order: bool = False) -> tuple[StreamingQuery, StartupFanOut]:
    """Start the fan-out over a topic stream; returns the query and the sinks' reader."""
    fan = StartupFanOut(out, sinks, in_order=in_order)
    return start_batches(messages, fan.process, checkpoint), fan


def replay_startup_hours(messages: DataFrame, out: str, checkpoint: str,
                         hour_ms: int = 3_600_000) -> tuple[StreamingQuery, ReplayEventTime]:
    """Start-up counts per channel and event-time hour as a stream, with the
    one-hour watermark replayed exactly."""
    replay = ReplayEventTime(out, "ts", ["timestamp", "partition", "offset"], hour_ms, hour_ms)

    def process(batch: DataFrame, epoch_id: int) -> None:
        valid = decode_startup(batch, keep=("partition", "offset", "timestamp"), on_bad="drop", fields=("ch",))
        replay.process(valid.select("partition", "offset", "timestamp", "ch", "ts"), epoch_id)

    return start_batches(messages, process, checkpoint), replay
