"""Time, count and session windows, and event time under a bounded-delay watermark.

Times are epoch milliseconds (``bigint``).  Windows are epoch-aligned and
half-open, ``[start, start + size)``; empty windows produce no row.  The
window arithmetic is plain integer math, so it runs inside whole-stage code
generation and aggregates with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from logrill.operators.scan import gap_sessions, prefix_max_before, running_count


def epoch_millis(column: str | Column, dtype: str | None = None) -> Column:
    """Epoch milliseconds of a timestamp column (a bigint passes through)."""
    c = F.col(column) if isinstance(column, str) else column
    if dtype is not None and dtype.startswith("timestamp"):
        return F.unix_millis(c.cast("timestamp"))
    return c.cast("bigint")


def window_start(t: Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Start of the window of ``size_ms`` (stepping by ``slide_ms``) whose start is
    the latest one not after ``t``."""
    step = slide_ms or size_ms
    return F.try_subtract(t, F.pmod(t, F.lit(step)))


def window_end(start: Column, size_ms: int) -> Column:
    """``window_end_ms``: the start plus the size (NULL past the bigint range)."""
    return F.try_add(start, F.lit(size_ms).cast("bigint")).alias("window_end_ms")


def tumbling_counts(df: DataFrame, keys: Sequence[str], t: str, size_ms: int,
                    n: str = "n") -> DataFrame:
    """Rows per key and tumbling window of ``size_ms`` on time column ``t`` (ms)."""
    start = window_start(F.col(t), size_ms)
    return (df.groupBy(*keys, start.alias("window_start_ms"))
              .agg(F.count(F.lit(1)).alias(n))
              .select(*keys, "window_start_ms", window_end(F.col("window_start_ms"), size_ms), n))


def sliding_counts(df: DataFrame, keys: Sequence[str], t: str, size_ms: int, slide_ms: int,
                   n: str = "n") -> DataFrame:
    """Rows per key and sliding window ``[k*slide, k*slide + size)`` holding them.

    Each row belongs to ``size / slide`` windows; it is expanded to each of
    their starts, then counted (a partial count runs before the shuffle).
    """
    tt = F.col(t)
    last = window_start(tt, size_ms, slide_ms)
    before = tt - size_ms
    first = before - F.pmod(before, F.lit(slide_ms)) + slide_ms
    starts = F.sequence(first, last, F.lit(slide_ms))
    return (df.select(*keys, F.explode(starts).alias("window_start_ms"))
              .groupBy(*keys, "window_start_ms")
              .agg(F.count(F.lit(1)).alias(n))
              .select(*keys, "window_start_ms", window_end(F.col("window_start_ms"), size_ms), n))


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                  slide: int) -> DataFrame:
    """Count windows of unit weights: on every ``slide``-th row of a key (in
    ``order``), the count over the key's last ``size`` rows.

    Adds ``i`` (the row's number within its key) and ``n = min(i, size)``; keeps
    only the firing rows.  An incomplete tail never fires.
    """
    numbered = running_count(df, keys, order, out="i")
    return (numbered.where(F.col("i") % slide == 0)
                    .withColumn("n", F.least(F.col("i"), F.lit(size)).cast("bigint")))


def sessions(df: DataFrame, keys: Sequence[str], t: str, gap_ms: int) -> DataFrame:
    """Gap sessions per key: ``keys, session_start_ms, session_end_ms, n`` where
    the end is the last time plus the gap."""
    found = gap_sessions(df, keys, t, gap_ms)
    return found.select(*keys, F.col("session_start").alias("session_start_ms"),
                        window_end(F.col("session_last"), gap_ms).alias("session_end_ms"), "n")


def replay_watermark(df: DataFrame, ts: str, order: Sequence[str], delay_ms: int,
                     out: str = "watermark") -> DataFrame:
    """Add the bounded-delay watermark each row sees on arrival: the largest
    ``ts`` of all rows before it in ``order``, minus ``delay_ms`` (NULL for the
    first row).  The watermark is global, shared by all keys."""
    with_max = prefix_max_before(df, ts, order, "_max_before")
    # Below the bigint range nothing can be late, so an underflow is no watermark.
    return with_max.withColumn(out, F.try_subtract("_max_before", F.lit(delay_ms).cast("bigint"))) \
        .drop("_max_before")


def mark_late(df: DataFrame, ts: str, watermark: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``late``: a row is late when its tumbling
    window has already fired, i.e. window end minus one is at most the
    watermark it saw.  A row behind the watermark whose window is open is kept."""
    start = window_start(F.col(ts), size_ms)
    # Compared as exact decimals, so times near the bigint limits cannot overflow.
    last_ms = start.cast("decimal(21,0)") + (size_ms - 1)
    late = F.coalesce(last_ms <= F.col(watermark).cast("decimal(21,0)"), F.lit(False))
    return df.withColumn("window_start_ms", start).withColumn("late", late)


def event_time_windows(df: DataFrame, ts: str, order: Sequence[str], size_ms: int,
                       delay_ms: int) -> DataFrame:
    """Replay rows in ``order`` under a bounded-delay watermark and tumbling
    event-time windows; adds ``watermark``, ``window_start_ms`` and ``late``."""
    return mark_late(replay_watermark(df, ts, order, delay_ms), ts, "watermark", size_ms)
