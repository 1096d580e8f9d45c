"""Event-time windows of a stream that close for good.

Each source, such as a topic partition, has a progress: the largest event time
it has sent, minus the allowed delay.  The watermark is the lowest progress of
all sources.  A window closes with the first row that the watermark reaches its
end with; it is then emitted, once, and later rows for it are dropped.

Between micro-batches only two small tables are carried: the contents of the
open windows, reduced to what their result needs, and the position at which each
source first reached each window's end.  A restart reads these alone, never
windows that have closed.  Rows are placed by micro-batch, then by ``order``
within it, so a feed that arrives in order gives the same windows however it is
cut.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from logrill.operators.windows import window_start
from logrill.streaming.jobs import EPOCH, EpochTable, start_batches

START = "window_start_ms"


class ClosingWindows:
    """Tumbling windows of ``size_ms`` on the time column ``ts`` (epoch ms).

    An open window is held as one row for each distinct value of ``columns`` with
    their number ``n``, and ``finish`` turns such rows into results.  ``sources``
    lists all values of the column ``source``; without it there is one source.
    """

    def __init__(self, out: str, ts: str, order: Sequence[str], size_ms: int, delay_ms: int, columns: Sequence[str],
                 finish: Callable[[DataFrame], DataFrame], source: str | None = None, sources: Sequence[int] = (0,)):
        self.ts, self.order, self.size_ms, self.delay_ms = ts, list(order), size_ms, delay_ms
        self.columns, self.finish, self.source, self.sources = list(columns), finish, source, list(sources)
        self.reached = EpochTable(f"{out}/reached", keep_last=2)
        self.open = EpochTable(f"{out}/open", keep_last=2)
        self.closed = EpochTable(f"{out}/closed")

    def start(self, rows: DataFrame, checkpoint: str) -> StreamingQuery:
        return start_batches(rows, self.process, checkpoint)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Add a micro-batch, then emit the windows that it closes."""
        spark = batch.sparkSession
        rows = batch.select(
            *self.columns, window_start(F.col(self.ts), self.size_ms).alias(START),
            window_start(F.try_subtract(self.ts, F.lit(self.delay_ms + self.size_ms - 1).cast("bigint")),
                         self.size_ms).alias("_reach"),
            (F.col(self.source) if self.source else F.lit(0)).cast("int").alias("_source"),
            F.struct(F.lit(epoch_id).cast("bigint").alias(EPOCH), *self.order).alias("_at")).persist()
        self.reached.write(self._reached(rows, self.reached.latest_before(spark, epoch_id)), epoch_id)
        reached = self.reached.latest_before(spark, epoch_id + 1)

        known = self.open.latest_before(spark, epoch_id)
        starts = rows.select(START) if known is None else rows.select(START).unionByName(known.select(START))
        closings = self._closings(starts.distinct(), reached).persist()
        in_time = rows.join(closings, START, "left").where("_closing IS NULL OR _at <= _closing")
        held = in_time.groupBy(*self.columns, START).agg(F.count(F.lit(1)).alias("n"))
        if known is not None:
            held = held.unionByName(known).groupBy(*self.columns, START).agg(F.sum("n").alias("n"))
        held = held.join(closings, START, "left").persist()
        self.closed.write(self.finish(held.where("_closing IS NOT NULL").drop("_closing")), epoch_id)
        self.open.write(held.where("_closing IS NULL").drop("_closing"), epoch_id)
        for frame in (rows, closings, held):
            frame.unpersist()

    def _reached(self, rows: DataFrame, known: DataFrame | None) -> DataFrame:
        """Where each source first reached each window start; steps that a later window passed before are left out."""
        steps = rows.where("_reach IS NOT NULL").select("_source", "_reach", "_at")
        steps = steps if known is None else steps.unionByName(known)
        further = Window.partitionBy("_source").orderBy(F.desc("_reach")).rowsBetween(Window.unboundedPreceding, -1)
        return (steps.groupBy("_source", "_reach").agg(F.min("_at").alias("_at"))
                     .withColumn("_before", F.min("_at").over(further))
                     .where("_before IS NULL OR _at < _before").drop("_before"))

    def _closings(self, starts: DataFrame, reached: DataFrame) -> DataFrame:
        """The row with which each window closed, for those that have: the last source's first to reach it."""
        asked = starts.where(F.col(START).isNotNull()).select(
            F.explode(F.array(*[F.lit(source).cast("int") for source in self.sources])).alias("_source"), F.col(START).alias("_reach"),
            F.lit(None).cast(reached.schema["_at"].dataType).alias("_at"), F.lit(True).alias("_asked"))
        both = asked.unionByName(reached.withColumn("_asked", F.lit(False)))
        # Rows of equal reach count as further, too.
        first = F.min("_at").over(Window.partitionBy("_source").orderBy(F.desc("_reach")))
        found = both.withColumn("_first", first).where("_asked AND _first IS NOT NULL")
        return (found.groupBy(F.col("_reach").alias(START)).agg(F.max("_first").alias("_closing"), F.count(F.lit(1)).alias("_sources"))
                     .where(F.col("_sources") == len(self.sources)).drop("_sources"))

    def results(self, spark: SparkSession) -> DataFrame:
        """All windows emitted so far, and those still open as they stand."""
        still = self.open.read(spark)
        last = still.agg(F.max(EPOCH)).first()[0]
        return self.closed.read(spark).drop(EPOCH).unionByName(
            self.finish(still.where(F.col(EPOCH) == F.lit(last)).drop(EPOCH)))
