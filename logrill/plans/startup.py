"""Start-up log analytics over the app start-up topic.

Every job decodes the topic's JSON messages into the twelve-field start-up
record (bad messages go to a reject table or stop the job), then counts
start-ups per channel in several ways: running totals, tumbling and sliding
windows on the message clock, count windows, gap sessions, and event-time
hours under a watermark.  Each function takes a session and the folder that
holds the ``startup_messages`` table and returns a DataFrame.

Arrival order is (create timestamp, partition, offset).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from logrill.functions.records import STARTUP_FIELDS, STARTUP_TEXT_FIELDS
from logrill.operators.decode import (
    classify_startup_rejects, decode_startup, message_field_maps, startup_rejects)
from logrill.operators.routing import co_map, select_tag, tag_channel
from logrill.operators.scan import running_count
from logrill.operators.windows import (
    count_windows, event_time_windows, sessions, sliding_counts, tumbling_counts)
from logrill.session import materialize, work_dir
from logrill.sinks.files import read_grouped_by_key, write_grouped_by_key
from logrill.sinks.services import (
    append_to_table, folder_client_factory, hash_entries, index_documents, key_count_payloads,
    send_in_bulks, table_rows, write_topic)
from logrill.sources.tables import read_table
from logrill.sources.topic import arrival_order, as_text_messages, table_topic

TABLE = "startup_messages"
POSITION = ("partition", "offset")
ARRIVAL = arrival_order()

HASH_NAME = "channel_count"     # hash that keeps the running total per channel
TOTALS_TOPIC = "channel_sum"    # topic that receives ch:count payloads
INDEX_NAME = "test_esink"       # search index of start-up records
SINK_COLUMNS = ("mid", "uid", "ch", "area", "ts")   # relational table columns, in order


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def decoded(spark: SparkSession, folder: str, keep=(*POSITION, "timestamp"),
            fields=tuple(STARTUP_TEXT_FIELDS)) -> DataFrame:
    """Valid start-up records (the text ``fields`` and ts) with the message
    columns in ``keep``."""
    return decode_startup(messages(spark, folder), keep=tuple(keep), on_bad="drop", fields=tuple(fields))


def decoded_stream(spark: SparkSession, folder: str, keep=(*POSITION, "timestamp"),
                   fields=tuple(STARTUP_TEXT_FIELDS)) -> DataFrame:
    """The topic as a stream of valid start-up records."""
    messages_stream = table_topic(folder, TABLE).read_stream(spark)
    return decode_startup(messages_stream, keep=tuple(keep), on_bad="drop", fields=tuple(fields))


def clock_ms(df: DataFrame) -> DataFrame:
    """Add ``clock``: the message create time in epoch ms, standing in for the
    processing clock so results can be replayed."""
    return df.withColumn("clock", F.unix_millis(F.col("timestamp").cast("timestamp")))


# ------------------------------------------------------------- decoding

def parse_startup_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded start-up records, one per valid message, with partition and offset."""
    return decoded(spark, folder, keep=POSITION).select(*POSITION, *STARTUP_FIELDS)


def startup_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store decoded records in one table and the messages that cannot be
    decoded, with their raw text, in another; return the latter."""
    materialize(parse_startup_logs(spark, folder), "startup-records")
    return materialize(startup_rejects(messages(spark, folder)), "startup-rejects")


def startup_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every undecodable message with the first reason it fails: ``null value``,
    ``not utf-8``, ``not one json object`` or ``bad ts``."""
    return classify_startup_rejects(messages(spark, folder))


def json_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each message holding one JSON object as a flat field-name to text map."""
    return message_field_maps(messages(spark, folder))


# ------------------------------------------------------ routing and merging

def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return tag_channel(decoded(spark, folder, keep=POSITION, fields=("mid", "ch")))


def startup_route_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split records into the appstore and other branches, map both to one
    record type and merge them back (duplicates kept)."""
    routed = _routed(spark, folder)
    appstore, other = select_tag(routed, "appstore"), select_tag(routed, "other")

    def as_tagged(tag: str):
        return lambda branch: branch.select(*POSITION, F.lit(tag).alias("tag"), "ch")

    return co_map(appstore, as_tagged("appstore"), other, as_tagged("other"))


def route_select_other(spark: SparkSession, folder: str) -> DataFrame:
    """The other branch: every record whose channel is not exactly appstore."""
    return select_tag(_routed(spark, folder), "other").select(*POSITION, "mid", "ch")


# ---------------------------------------------------------- running totals

def channel_count_every_row(spark: SparkSession, folder: str) -> DataFrame:
    """Running start-up count per channel, one row per message in arrival order."""
    records = decoded(spark, folder, fields=("ch",)).select(*POSITION, "timestamp", "ch")
    counted = running_count(records, ["ch"], ARRIVAL, out="n")
    return counted.select(*POSITION, "ch", "n")


def startup_topic_payloads(spark: SparkSession, folder: str, bootstrap_servers: str | None = None,
                           log: str | None = None) -> DataFrame:
    """Publish a ``ch:count`` payload for every message and return the payloads.
    They go to Kafka if servers are given, else to the message log ``log``, by
    default one in the shared work folder."""
    counted = channel_count_every_row(spark, folder).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "ch", "n")
    payloads = materialize(key_count_payloads(counted, "ch", "n", TOTALS_TOPIC, keep=("src_partition", "src_offset")),
                           "payloads")
    write_topic(payloads, bootstrap_servers, log or f"{work_dir(spark, TOTALS_TOPIC)}/log")
    return payloads


def channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The hash of running totals after all input: the latest total per channel
    equals the channel's count, so it is a plain grouped count."""
    counts = decoded(spark, folder, keep=(), fields=("ch",)).groupBy("ch").agg(F.count(F.lit(1)).alias("n"))
    return hash_entries(counts, HASH_NAME, "ch", "n")


# ------------------------------------------------------------- sink payloads

def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded record as a JSON document for the start-up index."""
    return index_documents(decoded(spark, folder, keep=POSITION), INDEX_NAME, STARTUP_FIELDS,
                           keep=POSITION)


def startup_search_index_job(spark: SparkSession, folder: str,
                             client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Send every record's document to the index in bulks of 10 (documents
    carry no id, so delivery is at least once) and return the documents.
    Without a client, the bulks land in a folder of the shared work folder."""
    docs = search_documents(spark, folder)
    factory = client_factory or folder_client_factory(work_dir(spark, "search-index"))
    send_in_bulks(docs.select("index_name", "document"), factory, bulk_size=10)
    return docs


def startup_table_append_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append mid, uid, ch, area and ts of every record to a relational table,
    binding by position, and return the table.  Without a table name, a
    Parquet table is created in the shared work folder."""
    rows = table_rows(decoded(spark, folder, keep=(), fields=("mid", "uid", "ch", "area")), SINK_COLUMNS)
    if table is None:
        location = work_dir(spark, "startup-table")
        table = f"startup_rows_{location.rsplit('-', 1)[-1]}"
        spark.sql(f"CREATE TABLE {table} (mid STRING, uid STRING, ch STRING, area STRING, ts BIGINT) "
                  f"USING parquet LOCATION '{location}'")
    append_to_table(rows, table)
    return spark.table(table)


def key_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Regroup records so each channel's rows lie in exactly one output
    partition (a folder per channel, NULL and empty apart), written by many
    tasks in parallel; returns partition, offset, ch and ts read back."""
    out = work_dir(spark, "by-channel")
    rows = decoded(spark, folder, keep=POSITION, fields=("ch",)).select(*POSITION, "ch", "ts")
    write_grouped_by_key(rows, "ch", out)
    return read_grouped_by_key(spark, out).select(*POSITION, "ch", "ts")


# ------------------------------------------------------------------ windows

def startup_tumbling_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start-ups per channel per 10-second window of the message clock."""
    records = clock_ms(decoded(spark, folder, keep=("timestamp",), fields=("ch",)).select("timestamp", "ch"))
    return tumbling_counts(records, ["ch"], "clock", 10_000)


def window_sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every 5 seconds, start-ups per channel over the last 10 seconds."""
    records = clock_ms(decoded(spark, folder, keep=("timestamp",), fields=("ch",)).select("timestamp", "ch"))
    return sliding_counts(records, ["ch"], "clock", 10_000, 5_000)


def window_last_n(spark: SparkSession, folder: str) -> DataFrame:
    """On every second start-up of a channel, the count over its last ten."""
    records = decoded(spark, folder, fields=("ch",)).select(*POSITION, "timestamp", "ch")
    fired = count_windows(records, ["ch"], ARRIVAL, size=10, slide=2)
    return fired.select("ch", "i", F.col("partition").alias("trigger_partition"),
                        F.col("offset").alias("trigger_offset"), "n")


def window_session_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per channel on the message clock, closed by a 30-minute gap."""
    records = clock_ms(decoded(spark, folder, keep=("timestamp",), fields=("ch",)).select("timestamp", "ch"))
    return sessions(records, ["ch"], "clock", 30 * 60 * 1000)


def startup_sessions_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each device by event time, closed by a 30-minute gap."""
    return sessions(decoded(spark, folder, keep=(), fields=("mid",)).select("mid", "ts"), ["mid"], "ts",
                    30 * 60 * 1000)


# ---------------------------------------------------------------- event time

HOUR_MS = 3_600_000


def _hourly_replay(spark: SparkSession, folder: str) -> DataFrame:
    records = decoded(spark, folder, fields=("ch",)).select(*POSITION, "timestamp", "ch", "ts")
    return event_time_windows(records, "ts", ARRIVAL, size_ms=HOUR_MS, delay_ms=HOUR_MS)


def startup_event_time_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Start-ups per channel per event-time hour; messages whose hour had
    already closed under the one-hour watermark are dropped."""
    kept = _hourly_replay(spark, folder).where(~F.col("late"))
    return (kept.groupBy("ch", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))
                .select("ch", "window_start_ms", (F.col("window_start_ms") + HOUR_MS).alias("window_end_ms"), "n"))


def startup_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The messages the hourly event-time count drops as late."""
    late = _hourly_replay(spark, folder).where(F.col("late"))
    return late.select(*POSITION, "ch", "ts", "window_start_ms")


# ----------------------------------------------------------- text messages

def topic_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's messages with key and value as text, and their position."""
    return as_text_messages(messages(spark, folder))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the table ``startup_messages``.  ``json_each`` lists
# every field of an object in order, so the last of repeated names is kept.

_OBJECTS = """
    SELECT partition, "offset", timestamp, txt,
           CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object
    FROM (SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM startup_messages)
"""

_LAST_FIELDS = f"""
    SELECT partition, "offset", e.key AS name, e.type AS type,
           CASE e.type WHEN 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN 'NULL' THEN NULL
                ELSE CAST(e.value AS VARCHAR) END AS text
    FROM ({_OBJECTS}) o, json_each(CASE WHEN o.is_object THEN o.txt ELSE '{{}}' END) e
    QUALIFY row_number() OVER (PARTITION BY partition, "offset", e.key ORDER BY e.id DESC) = 1
"""

_TEXT_COLUMNS = ",\n           ".join(
    f"max(f.text) FILTER (WHERE f.name = '{name}') AS \"{name}\"" for name in STARTUP_FIELDS[:-1])

_RECORDS = f"""
    SELECT partition, "offset", timestamp, {", ".join(f'"{c}"' for c in STARTUP_FIELDS[:-1])},
           CASE WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 0
                WHEN ts_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ts_text AS BIGINT)
                WHEN ts_type = 'DOUBLE' AND TRY_CAST(ts_text AS DOUBLE) = floor(TRY_CAST(ts_text AS DOUBLE))
                     AND abs(TRY_CAST(ts_text AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(ts_text AS DOUBLE) AS BIGINT)
                WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
           END AS ts
    FROM (SELECT o.partition, o."offset", o.timestamp,
                 {_TEXT_COLUMNS},
                 max(f.type) FILTER (WHERE f.name = 'ts') AS ts_type,
                 max(f.text) FILTER (WHERE f.name = 'ts') AS ts_text
          FROM ({_OBJECTS}) o LEFT JOIN ({_LAST_FIELDS}) f USING (partition, "offset")
          WHERE o.is_object
          GROUP BY o.partition, o."offset", o.timestamp)
"""

_VALID = VALID_MESSAGES_SQL = f"SELECT * FROM ({_RECORDS}) WHERE ts IS NOT NULL"

RECORDS_SQL = f"""
    SELECT partition, "offset", {", ".join(f'"{c}"' for c in STARTUP_FIELDS)} FROM ({_VALID})
"""

REJECTS_SQL = f"""
    SELECT partition, "offset", try(decode(value)) AS raw FROM startup_messages
    WHERE (partition, "offset") NOT IN (SELECT (partition, "offset") FROM ({_VALID}))
"""

FIELD_MAPS_SQL = f"""
    SELECT partition, "offset", map_from_entries(list({{'k': name, 'v': text}})) AS fields
    FROM ({_LAST_FIELDS}) GROUP BY partition, "offset"
    UNION ALL
    SELECT partition, "offset", MAP {{}}::MAP(VARCHAR, VARCHAR) FROM ({_OBJECTS})
    WHERE CASE WHEN is_object THEN json_keys(txt) = [] ELSE false END
"""

_RUNNING = f"""
    SELECT partition, "offset", ch,
           count(*) OVER (PARTITION BY ch ORDER BY timestamp, partition, "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM ({_VALID})
"""

RUNNING_COUNTS_SQL = f'SELECT partition, "offset", ch, CAST(n AS BIGINT) AS n FROM ({_RUNNING})'

PAYLOADS_SQL = f"""
    SELECT partition AS src_partition, "offset" AS src_offset, 'channel_sum' AS topic,
           coalesce(ch, 'null') || ':' || CAST(n AS VARCHAR) AS value
    FROM ({_RUNNING})
"""

LAST_TEN_SQL = f"""
    SELECT ch, CAST(n AS BIGINT) AS i, partition AS trigger_partition, "offset" AS trigger_offset,
           CAST(least(n, 10) AS BIGINT) AS n
    FROM ({_RUNNING}) WHERE n % 2 = 0
"""

CHANNEL_HASH_SQL = f"""
    SELECT 'channel_count' AS hash_name, coalesce(ch, 'null') AS field, CAST(count(*) AS VARCHAR) AS value
    FROM ({_VALID}) GROUP BY ch
"""

ROUTED_SQL = f"""
    SELECT partition, "offset", CASE WHEN ch = 'appstore' THEN 'appstore' ELSE 'other' END AS tag, ch
    FROM ({_VALID})
"""

OTHER_BRANCH_SQL = f"""
    SELECT partition, "offset", mid, ch FROM ({_VALID}) WHERE ch IS DISTINCT FROM 'appstore'
"""

TABLE_ROWS_SQL = f"SELECT mid, uid, ch, area, ts FROM ({_VALID})"

BY_CHANNEL_SQL = f'SELECT partition, "offset", ch, ts FROM ({_VALID})'

TOPIC_TEXT_SQL = """
    SELECT partition, "offset", timestamp, try(decode(key)) AS key, try(decode(value)) AS value FROM startup_messages
"""

_CLOCK = f"SELECT *, epoch_us(timestamp) // 1000 AS clock FROM ({_VALID})"

TUMBLING_SQL = f"""
    SELECT ch, w AS window_start_ms, w + 10000 AS window_end_ms, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT ch, clock - (((clock % 10000) + 10000) % 10000) AS w FROM ({_CLOCK}))
    GROUP BY ch, w
"""

SLIDING_SQL = f"""
    SELECT ch, w AS window_start_ms, w + 10000 AS window_end_ms, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT ch, unnest([s, s - 5000]) AS w
          FROM (SELECT ch, clock - (((clock % 5000) + 5000) % 5000) AS s FROM ({_CLOCK})))
    GROUP BY ch, w
"""


def _sessions_sql(key: str, t: str, source: str) -> str:
    return f"""
    SELECT {key}, min({t}) AS session_start_ms, max({t}) + 1800000 AS session_end_ms, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT {key}, {t}, sum(CASE WHEN prev IS NULL OR {t} - prev > 1800000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY {key} ORDER BY {t} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
          FROM (SELECT {key}, {t}, lag({t}) OVER (PARTITION BY {key} ORDER BY {t}) AS prev FROM ({source})))
    GROUP BY {key}, sid
"""


CHANNEL_SESSIONS_SQL = _sessions_sql("ch", "clock", _CLOCK)
DEVICE_SESSIONS_SQL = _sessions_sql("mid", "ts", _VALID)

_HOURLY = f"""
    SELECT partition, "offset", ch, ts, w AS window_start_ms, coalesce(w + 3599999 <= watermark, false) AS late
    FROM (SELECT *, ts - (((ts % 3600000) + 3600000) % 3600000) AS w,
                 max(ts) OVER (ORDER BY timestamp, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000 AS watermark
          FROM ({_VALID}))
"""

HOURLY_COUNTS_SQL = f"""
    SELECT ch, window_start_ms, window_start_ms + 3600000 AS window_end_ms, CAST(count(*) AS BIGINT) AS n
    FROM ({_HOURLY}) WHERE NOT late GROUP BY ch, window_start_ms
"""

LATE_MESSAGES_SQL = f'SELECT partition, "offset", ch, ts, window_start_ms FROM ({_HOURLY}) WHERE late'
