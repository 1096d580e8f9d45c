"""File sinks: text lines, labelled lines, time-bucketed archives, delimited exports.

All writers accept batch or streaming frames.  Streaming writes go through
Spark's file sink, whose commit log in the output folder plus the query
checkpoint make a stop and restart lose and repeat nothing; a micro-batch
closes every file it opened, so ``trigger_seconds`` bounds how long a file
stays open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from logrill.functions.buckets import bucket_label
from logrill.operators.scan import running_total

# Tasks that write the buckets of a micro-batch of an archive.
BUCKET_WRITERS = 16

ARCHIVE_SCHEMA = StructType([StructField("value", StringType()), StructField("bucket", StringType())])


def write_lines(df: DataFrame, path: str, value: str = "value", *, partition_by: list[str] | None = None,
                max_lines_per_file: int | None = None, compression: str | None = None,
                mode: str = "append", checkpoint: str | None = None,
                trigger_seconds: int | None = None) -> StreamingQuery | None:
    """Write each row's ``value`` as one ``\\n``-terminated line (NULL as an
    empty line).  Streams need ``checkpoint``; the started query is returned."""
    cols = [F.coalesce(F.col(value).cast("string"), F.lit("")).alias("value")]
    out = df.select(*cols, *(partition_by or []))
    options = {"lineSep": "\n"}
    if max_lines_per_file:
        options["maxRecordsPerFile"] = str(max_lines_per_file)
    if compression:
        options["compression"] = compression
    if df.isStreaming:
        writer = out.writeStream.format("text").options(**options).outputMode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", checkpoint).start(path)
    writer = out.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return None


def labelled_line(label: str, fields: list[str]) -> Column:
    """``label> (f1,f2,...)``: a row rendered the way a print sink shows a tuple
    (numbers in plain decimal, NULL as ``null``)."""
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("null")) for f in fields]
    return F.concat(F.lit(f"{label}> ("), F.concat_ws(",", *parts), F.lit(")"))


# ---------------------------------------------------------------- archives

def archive_entries(messages: DataFrame, bucket_value: int, bucket_unit: str,
                    time_col: str = "arrival_time", value: str = "value") -> DataFrame:
    """One row per message: ``bucket`` label and ``value``, empty for NULL."""
    text = F.coalesce(F.col(value).cast("string"), F.lit(""))
    return messages.select(bucket_label(F.col(time_col), bucket_value, bucket_unit).alias("bucket"),
                           text.alias("value"))


def archive_lines(entries: DataFrame) -> DataFrame:
    """The lines an archive of ``entries`` holds: a value with newlines is several."""
    return entries.select("bucket", F.explode(F.split("value", "\n", -1)).alias("value"))


def write_archive(messages: DataFrame, path: str, bucket_value: int = 1, bucket_unit: str = "hour",
                  *, max_messages_per_file: int | None = 10_000, compression: str | None = None,
                  time_col: str = "arrival_time", checkpoint: str | None = None,
                  trigger_seconds: int | None = None) -> StreamingQuery | None:
    """Archive messages into one folder per time bucket (``bucket=<label>``).

    Each message is its value and a newline, whole in one file.  A micro-batch
    is small, so it is first brought together by bucket: each bucket gets one
    file, not one from every task.  With their number given, Spark doesn't merge
    the tasks of a small micro-batch into one, which would write all files in turn.
    """
    entries = archive_entries(messages, bucket_value, bucket_unit, time_col)
    if entries.isStreaming:
        cores = messages.sparkSession.sparkContext.defaultParallelism
        entries = entries.repartition(min(cores, BUCKET_WRITERS), "bucket")
    return write_lines(entries, path, partition_by=["bucket"], max_lines_per_file=max_messages_per_file,
                       compression=compression, checkpoint=checkpoint, trigger_seconds=trigger_seconds)


def messages_for_byte_limit(entries: DataFrame, max_bytes: int, value: str = "value") -> int:
    """A per-file message limit that keeps files near ``max_bytes``, from the mean
    encoded width (Spark's writers bound files by rows, not bytes)."""
    mean = entries.agg(F.avg(F.octet_length(F.col(value)) + 1)).first()[0]
    return max(1, int(max_bytes // max(mean or 1.0, 1.0)))


def by_file_size(entries: DataFrame, max_bytes: int) -> DataFrame:
    """``bucket, value`` with one partition for each file to write.

    No file exceeds ``max_bytes`` unless a single entry does, and at most one of a
    bucket is less than half full.  Entries of up to a quarter of the limit go by
    the bytes before them in their bucket, three quarters of the limit to a
    file.  Of larger ones those over half the limit stand alone, and the others
    share a file by two.  This leaves two files less than half full at most,
    which become one.
    """
    size = F.octet_length("value").cast("bigint") + 1
    kind = F.when(size * 4 <= max_bytes, 0).when(size * 2 <= max_bytes, 1).otherwise(2)
    rows = entries.select("bucket", "value", size.alias("_size"), kind.alias("_kind"),
                          F.monotonically_increasing_id().alias("_row"))
    small = F.col("_kind") == 0
    rows = running_total(rows.withColumn("_weight", F.when(small, F.col("_size")).otherwise(1)),
                         ["bucket", "_kind"], ["_row"], "_weight", "_upto")
    share = F.when(small, 3 * max_bytes // 4).otherwise(3 - F.col("_kind"))
    rows = rows.withColumn("_part", F.floor((F.col("_upto") - F.col("_weight")) / share))

    parts = rows.groupBy("bucket", "_kind", "_part").agg((F.sum("_size") * 2 < max_bytes).alias("_low"))
    bucket = Window.partitionBy("bucket")
    last = F.count(F.lit(1)).over(bucket) - F.when(F.count_if("_low").over(bucket) > 1, 1).otherwise(0)
    place = F.row_number().over(bucket.orderBy("_low", "_kind", "_part"))
    parts = parts.select("bucket", "_kind", "_part", F.least(place, last).alias("_place"), last.alias("_files"))
    buckets = parts.groupBy("bucket").agg(F.max("_files").alias("_files"))
    files = buckets.agg(F.sum("_files")).first()[0] or 1
    before = F.sum("_files").over(Window.orderBy("bucket")) - F.col("_files")
    parts = parts.drop("_files").join(buckets.select("bucket", before.alias("_before")), "bucket")
    number = (F.col("_before") + F.col("_place") - 1).cast("int")
    return rows.join(parts, ["bucket", "_kind", "_part"]).repartitionById(files, number).select("bucket", "value")


def read_archive(spark: SparkSession, path: str, first_bucket: str | None = None,
                 last_bucket: str | None = None) -> DataFrame:
    """Lines of an archive with their bucket.  Bucket bounds become partition
    filters, so only the matching folders are listed and read."""
    df = spark.read.schema(ARCHIVE_SCHEMA).option("lineSep", "\n").text(path)
    if first_bucket is not None:
        df = df.where(F.col("bucket") >= first_bucket)
    if last_bucket is not None:
        df = df.where(F.col("bucket") <= last_bucket)
    return df.select("bucket", F.col("value").alias("line"))


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Per archive file: bucket, file name, lines and bytes (newlines included)."""
    df = spark.read.schema(ARCHIVE_SCHEMA).option("lineSep", "\n").text(path)
    return (df.groupBy("bucket", F.col("_metadata.file_name").alias("file"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(F.octet_length("value") + 1).alias("bytes")))


# ---------------------------------------------------------- grouped by key

_KEY_DIR = "_key"
_NAME_CHARACTERS = 40


def key_folder(key: str):
    """Folder value for a key: ``n`` for NULL, ``v`` + the value otherwise, so
    NULL and the empty string get folders of their own.  A long value is cut,
    and a digest of the whole keeps its folder apart."""
    text = F.col(key).cast("string")
    short = F.concat(F.lit("l"), F.left(text, F.lit(_NAME_CHARACTERS)), F.lit("-"), F.sha2(text, 256))
    return (F.when(text.isNull(), F.lit("n"))
             .when(F.length(text) <= _NAME_CHARACTERS, F.concat(F.lit("v"), text)).otherwise(short))


def write_grouped_by_key(df: DataFrame, key: str, path: str, max_rows_per_file: int | None = None) -> None:
    """Write rows so that all rows of one key lie in one output partition (a
    folder).  Rows are not shuffled: every task writes its share of a key into
    that key's folder, so a key holding much of the data is written in parallel."""
    writer = df.withColumn(_KEY_DIR, key_folder(key)).write.mode("overwrite").partitionBy(_KEY_DIR)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.parquet(path)


def read_grouped_by_key(spark: SparkSession, path: str) -> DataFrame:
    """Read rows written by :func:`write_grouped_by_key`."""
    return spark.read.option("basePath", path).parquet(path).drop(_KEY_DIR)


# ------------------------------------------------------------ sequence files

def write_sequence_files(lines: DataFrame, path: str, key: str = "bucket", value: str = "value",
                         codec: str | None = None) -> None:
    """Write ``(key, value)`` text pairs as Hadoop SequenceFiles, the binary
    container some archive readers expect (``codec`` e.g.
    ``org.apache.hadoop.io.compress.GzipCodec``).  This format has no
    DataFrame writer, so the pairs go through the RDD API."""
    pairs = lines.select(F.col(key).cast("string"), F.coalesce(F.col(value).cast("string"), F.lit("")))
    pairs.rdd.map(tuple).saveAsSequenceFile(path, compressionCodecClass=codec)


def read_sequence_files(spark: SparkSession, path: str, key: str = "bucket", value: str = "line") -> DataFrame:
    """Read ``(key, value)`` text pairs written by :func:`write_sequence_files`."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(pairs, f"{key} string, {value} string")
