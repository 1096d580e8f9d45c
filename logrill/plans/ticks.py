"""Event-time analytics over ``key millis`` text lines.

Lines are parsed into ``(key, ts, 1)``; a bounded-delay watermark (the largest
time seen so far minus four seconds, shared by all keys) decides which rows
arrive after their four-second window has fired.  Those rows are dropped; the
others are grouped per key and window into counts or sets of distinct times.

The batch functions replay the lines in arrival order (``seq``) and give the
exact, repeatable result; :mod:`logrill.streaming.jobs` runs the same logic
as a checkpointed stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logrill.operators.decode import decode_keyed_lines, keyed_line_rejects
from logrill.operators.windows import event_time_windows, replay_watermark, window_end
from logrill.session import materialize, work_dir
from logrill.sinks.files import labelled_line, write_lines
from logrill.sources.tables import read_table

TABLE = "tick_lines"
WINDOW_MS = 4_000     # tumbling event-time window
DELAY_MS = 4_000      # out-of-orderness the watermark tolerates
ECHO_LABEL = "textkey:"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def parse_keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """``seq, key, ts, n = 1`` for every parseable line."""
    return decode_keyed_lines(lines(spark, folder)).select("seq", "key", "ts", F.col("n").cast("int"))


def keyed_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Store parsed events in one table and the lines that cannot be parsed,
    unchanged, in another; return the latter."""
    materialize(parse_keyed_events(spark, folder), "events")
    return materialize(keyed_line_rejects(lines(spark, folder)), "rejects")


def sink_labelled_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every parsed row as a line ``textkey:> (key,ts,1)`` to text files
    whose names and lines follow ``seq``; return the lines with their ``seq``.
    Without ``out``, the files go to the shared work folder."""
    events = parse_keyed_events(spark, folder)
    echoed = events.select("seq", labelled_line(ECHO_LABEL, ["key", "ts", "n"]).alias("line"))
    write_lines(echoed.orderBy("seq"), out or f"{work_dir(spark, 'echo')}/lines", value="line")
    return echoed


def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """For every parsed row, the watermark in force when it arrives."""
    events = parse_keyed_events(spark, folder).select("seq", "ts")
    return replay_watermark(events, "ts", ["seq"], DELAY_MS).select("seq", "ts", "watermark")


def _replayed(spark: SparkSession, folder: str) -> DataFrame:
    events = parse_keyed_events(spark, folder).select("seq", "key", "ts")
    return event_time_windows(events, "ts", ["seq"], WINDOW_MS, DELAY_MS)


def late_data_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Rows discarded because their window had already fired."""
    return _replayed(spark, folder).where(F.col("late")).select("seq", "key", "ts", "window_start_ms")


def window_event_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows per key and four-second event-time window."""
    kept = _replayed(spark, folder).where(~F.col("late"))
    return (kept.groupBy("key", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))
                .select("key", "window_start_ms", window_end(F.col("window_start_ms"), WINDOW_MS), "n"))


def event_time_window_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and window, the ascending set of distinct kept times.

    A window spans 4,000 ms, so a set holds at most 4,000 values."""
    kept = _replayed(spark, folder).where(~F.col("late"))
    return (kept.groupBy("key", "window_start_ms").agg(F.sort_array(F.collect_set("ts")).alias("ts_set"))
                .select("key", "window_start_ms", window_end(F.col("window_start_ms"), WINDOW_MS), "ts_set"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the table ``tick_lines`` that state what the jobs
# above return; the tests compare both.

_PARSED_SQL = """
    SELECT seq, parts[1] AS key, CAST(parts[2] AS BIGINT) AS ts, CAST(1 AS INTEGER) AS n
    FROM (SELECT seq, string_split(value, ' ') AS parts FROM tick_lines)
    WHERE regexp_full_match(coalesce(parts[2], ''), '[+-]?[0-9]+')
      AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
"""

KEYED_EVENTS_SQL = _PARSED_SQL

KEYED_EVENT_REJECTS_SQL = f"""
    SELECT seq, value FROM tick_lines
    WHERE seq NOT IN (SELECT seq FROM ({_PARSED_SQL}))
"""

LABELLED_LINES_SQL = f"""
    SELECT seq, 'textkey:> (' || key || ',' || CAST(ts AS VARCHAR) || ',1)' AS line
    FROM ({_PARSED_SQL})
"""

WATERMARK_SQL = f"""
    SELECT seq, ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 4000 AS watermark
    FROM ({_PARSED_SQL})
"""

_REPLAYED_SQL = f"""
    SELECT seq, key, ts, watermark, ts - (((ts % 4000) + 4000) % 4000) AS window_start_ms,
           coalesce(ts - (((ts % 4000) + 4000) % 4000) + 3999 <= watermark, false) AS late
    FROM ({WATERMARK_SQL}) JOIN ({_PARSED_SQL}) USING (seq, ts)
"""

LATE_ROWS_SQL = f"""
    SELECT seq, key, ts, window_start_ms FROM ({_REPLAYED_SQL}) WHERE late
"""

WINDOW_COUNTS_SQL = f"""
    SELECT key, window_start_ms, window_start_ms + 4000 AS window_end_ms, CAST(count(*) AS BIGINT) AS n
    FROM ({_REPLAYED_SQL}) WHERE NOT late GROUP BY key, window_start_ms
"""

WINDOW_SETS_SQL = f"""
    SELECT key, window_start_ms, window_start_ms + 4000 AS window_end_ms,
           list_sort(list_distinct(list(ts))) AS ts_set
    FROM ({_REPLAYED_SQL}) WHERE NOT late GROUP BY key, window_start_ms
"""
