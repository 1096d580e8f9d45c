"""Devices and their start-ups, in tables that stay up to date.

The device table holds the latest known state of every device, from the
exported start-up table and the topic.  The clean start-up table holds every
start-up once, without the copies that producers resend, in one partition for
each day.  Both can be refreshed at any time: a refresh reads what is new,
replaces only the partitions it changes, and a second one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from logrill.functions.records import STARTUP_FIELDS
from logrill.operators.decode import VALID, decode_startup
from logrill.plans import exports, startup
from logrill.session import work_dir
from logrill.sinks.files import key_folder
from logrill.sinks.versions import VersionedTable, partition_of, upsert
from logrill.sources.topic import table_topic
from logrill.streaming.jobs import run_until_caught_up, start_batches

DEVICE_PARTITIONS = 16
POSITION = "timestamp timestamp, partition int, offset bigint"

# ---------------------------------------------------------------- device table

DEVICE_TABLE = (f"mid string, uid string, ch string, area string, ts bigint, source string, part string, "
                f"seen struct<ts: bigint, from_topic: boolean, {POSITION.replace(' ', ': ').replace(',: ', ', ')}, "
                f"file_name: string, line_no: bigint>")


def device_table(path: str) -> VersionedTable:
    """One row for each ``mid``.  ``seen`` orders what is known of a device: by
    ``ts``, then the topic before the exports, then the position in either."""
    return VersionedTable(path, DEVICE_TABLE, "part")


def _candidates(rows: DataFrame, source: str) -> DataFrame:
    """Rows as contents of the device table; missing positions are NULL."""
    def own(column: str, kind: str) -> Column:
        return (F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(column)

    seen = F.struct("ts", F.lit(source == "topic").alias("from_topic"), own("timestamp", "timestamp"),
                    own("partition", "int"), own("offset", "bigint"), own("file_name", "string"),
                    own("line_no", "bigint"))
    return rows.where("mid != ''").select("mid", "uid", "ch", "area", "ts", F.lit(source).alias("source"),
                                          partition_of("mid", DEVICE_PARTITIONS).alias("part"), seen.alias("seen"))


def device_table_refresh_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the exports into the device table, then bring it up to date from the topic."""
    table = device_table(path or f"{work_dir(spark, 'devices')}/table")
    upsert(table, _candidates(exports.loaded_rows(spark, folder), "export"), ["mid"], "seen")
    messages = startup.decoded(spark, folder, fields=("mid", "uid", "ch", "area"))
    upsert(table, _candidates(messages, "topic"), ["mid"], "seen")
    return table.read(spark).select("mid", "uid", "ch", "area", "ts", "source")


# --------------------------------------------------------- clean start-up table

RECORD = ", ".join(f"{name} string" for name in STARTUP_FIELDS[:-1]) + ", ts bigint"


def clean_table(path: str) -> VersionedTable:
    """Every start-up once, partitioned by day; ``copy_id`` is equal for its copies."""
    return VersionedTable(path, f"{POSITION}, {RECORD}, copies bigint, copy_id binary, day string", "day")


def _copy_id() -> Column:
    """A digest of a message's key and value; a missing key differs from an empty one."""
    size = F.coalesce(F.length("key"), F.lit(-1)).cast("string")
    return F.unhex(F.sha2(F.concat(F.encode(F.concat(size, F.lit(":")), "utf-8"),
                                   F.coalesce("key", F.lit(b"")), "value"), 256))


def _first_copies(rows: DataFrame) -> DataFrame:
    """One row for all copies of a start-up, from the first to arrive."""
    first = F.min(F.struct("timestamp", "partition", "offset", *STARTUP_FIELDS)).alias("first")
    return rows.groupBy("day", "copy_id").agg(first, F.sum("copies").alias("copies")).select(
        "first.*", "copies", "copy_id", "day")


def land_clean_startups(messages: DataFrame, table: VersionedTable) -> None:
    """Add the messages that arrived since the last run.

    The table remembers the last offset of each topic partition.  Days without
    new start-ups aren't touched.  Messages that can't be decoded go to the
    side table ``rejects``.
    """
    spark = messages.sparkSession
    messages = messages.select("key", "value", "timestamp", "partition", "offset")
    read = table.side(spark, "positions")
    if read is not None:
        read = read.select(F.col("partition").alias("_partition"), F.col("last").alias("_last"))
        messages = messages.join(read, F.col("partition") == F.col("_partition"), "left").where(
            F.col("_last").isNull() | (F.col("offset") > F.col("_last"))).drop("_partition")
        messages = messages.drop("_last")
    marked = decode_startup(messages, keep=("timestamp", "partition", "offset", "key", "value"), on_bad="mark")
    # Of the raw messages, only the bad ones are still needed once copies have their id.
    marked = marked.withColumns({"copy_id": _copy_id(), "value": F.when(~F.col(VALID), F.col("value"))}).drop("key").persist()
    positions = marked.groupBy("partition").agg(F.max("offset").alias("last"))
    if read is not None:
        positions = positions.unionByName(read.toDF("partition", "last")).groupBy("partition").agg(
            F.max("last").alias("last"))
    news = marked.where(VALID).select(
        F.col("timestamp").cast("timestamp").alias("timestamp"), "partition", "offset", *STARTUP_FIELDS,
        F.lit(1).cast("bigint").alias("copies"), "copy_id", key_folder("logDate").alias("day"))
    touched = {row["day"] for row in news.select("day").distinct().collect()}
    if touched or not marked.isEmpty():
        rejects = marked.where(~F.col(VALID)).select("partition", "offset", "value")
        # New messages and known start-ups are combined in one step, then each day's rows are brought
        # together: the table gets few files a day, and a large day still spreads over several tasks.
        startups = _first_copies(news.unionByName(table.read(spark, only=touched))).hint("rebalance", "day")
        table.replace(startups, side={"positions": positions, "rejects": rejects})
    marked.unpersist()


def clean_startups(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The clean start-up table of the topic in ``folder``, brought up to date."""
    table = clean_table(path or f"{work_dir(spark, 'clean-startups')}/table")
    land_clean_startups(startup.messages(spark, folder), table)
    return table.read(spark)


def startup_clean_table_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every start-up once, at the position of its first copy, with its number of copies."""
    return clean_startups(spark, folder, path).select("partition", "offset", *STARTUP_FIELDS, "copies")


# ---------------------------------------------------------- first of each day

ACTIVE = ("mid string, logDate string, logHour string, ch string, area string, ts bigint, partition int, offset bigint, "
          "arrival struct<timestamp: timestamp, partition: int, offset: bigint>, day string")


def daily_active_devices(messages: DataFrame, path: str) -> tuple[StreamingQuery, VersionedTable]:
    """Keep each device's first start-up of every day while ``messages``, a stream, comes in.

    First is by arrival order, also where a micro-batch brings an earlier message
    later; the row then gives way.  A micro-batch that is repeated after a stop
    changes nothing.
    """
    table = VersionedTable(f"{path}/table", ACTIVE, "day")

    def process(batch: DataFrame, epoch_id: int) -> None:
        records = decode_startup(batch, keep=("timestamp", "partition", "offset"),
                                 fields=("mid", "logDate", "logHour", "ch", "area"))
        arrival = F.struct(F.col("timestamp").cast("timestamp").alias("timestamp"), "partition", "offset")
        rows = records.where("mid != '' AND logDate != ''").withColumn("arrival", arrival)
        upsert(table, rows.withColumn("day", key_folder("logDate")), ["mid", "logDate"], "arrival", smallest=True)

    return start_batches(messages, process, f"{path}/checkpoint"), table


def startup_daily_active_devices_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each device's first start-up of every day, from the topic as a stream."""
    topic = table_topic(folder, startup.TABLE)
    query, table = daily_active_devices(topic.read_stream(spark), path or work_dir(spark, "daily-active"))
    run_until_caught_up(query)
    return table.read(spark).select("mid", "logDate", "logHour", "ch", "area", "ts", "partition", "offset")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables ``startup_messages`` and ``export_lines``.

DEVICE_TABLE_SQL = f"""
    SELECT mid, uid, ch, area, ts, source FROM (
        SELECT mid, uid, ch, area, ts, 'topic' AS source, timestamp, partition, "offset", NULL AS file_name, NULL AS line_no
        FROM ({startup.VALID_MESSAGES_SQL})
        UNION ALL
        SELECT mid, uid, ch, area, ts, 'export', NULL, NULL, NULL, file_name, line_no FROM ({exports.LOADED_ROWS_SQL}))
    WHERE mid <> ''
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts DESC NULLS LAST, source DESC, timestamp DESC, partition DESC,
                               "offset" DESC, file_name DESC, line_no DESC) = 1
"""

CLEAN_STARTUPS_SQL = f"""
    SELECT partition, "offset", {", ".join(f'v."{name}"' for name in STARTUP_FIELDS)},
           count(*) OVER (PARTITION BY m.key, m.value) AS copies
    FROM ({startup.VALID_MESSAGES_SQL}) v JOIN startup_messages m USING (partition, "offset")
    QUALIFY row_number() OVER (PARTITION BY m.key, m.value ORDER BY m.timestamp, partition, "offset") = 1
"""

DAILY_ACTIVE_SQL = f"""
    SELECT mid, "logDate", "logHour", ch, area, ts, partition, "offset" FROM ({startup.VALID_MESSAGES_SQL})
    WHERE mid <> '' AND "logDate" <> ''
    QUALIFY row_number() OVER (PARTITION BY mid, "logDate" ORDER BY timestamp, partition, "offset") = 1
"""
