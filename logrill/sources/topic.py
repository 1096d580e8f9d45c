"""Topic sources: message logs with partition and offset, read in batch or as a stream.

A topic is read either from a Kafka cluster (``format("kafka")``, when the
connector is on the classpath) or from a folder of Parquet files holding
messages in the same shape (``key, value, topic, partition, offset,
timestamp, ...``), which is how recorded topics and test feeds are kept.
Both paths give the same columns, so every job downstream is indifferent to
which one it reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from logrill.session import ensure_stream_settings

# At most this many messages per micro-batch, as the archive jobs require.
DEFAULT_MAX_PER_BATCH = 10_000

# A job without such a limit catches up in micro-batches of this many bytes of files: few enough that
# their fixed costs don't add up, small enough that a restart repeats little.
CATCH_UP_BYTES = 256 << 20


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    Give ``bootstrap_servers`` to read Kafka, or ``path`` for a Parquet message
    log (``path_glob`` selects files in that folder).  ``topics`` restricts the
    log to some topics; ``group_id`` names the consumer group whose position is
    recorded by the streaming checkpoint.  With ``max_bytes_per_batch``, a stream
    of a Parquet log takes files up to that size at once, not one by one.
    """

    topics: tuple[str, ...] = ()
    bootstrap_servers: str | None = None
    path: str | None = None
    path_glob: str | None = None
    group_id: str = "logrill"
    max_per_batch: int = DEFAULT_MAX_PER_BATCH
    max_bytes_per_batch: int | None = None
    options: dict = field(default_factory=dict)

    def _kafka_reader(self, reader):
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", ",".join(self.topics))
                  .option("kafka.group.id", self.group_id)
                  .option("startingOffsets", "earliest"))
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self.topics and "topic" in df.columns:
            return df.where(F.col("topic").isin(*self.topics))
        return df

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages currently in the topic(s), as a batch."""
        if self.bootstrap_servers:
            return self._kafka_reader(spark.read).option("endingOffsets", "latest").load()
        reader = spark.read
        if self.path_glob:
            reader = reader.option("pathGlobFilter", self.path_glob)
        return self._restrict(reader.parquet(self.path))

    def read_stream(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """The topic(s) as an unbounded stream, at most ``max_per_batch``
        messages (Kafka) or one log file (Parquet) per micro-batch, or files of
        ``max_bytes_per_batch``, the oldest first."""
        ensure_stream_settings(spark)
        if self.bootstrap_servers:
            return (self._kafka_reader(spark.readStream)
                    .option("maxOffsetsPerTrigger", self.max_per_batch).load())
        if schema is None:
            schema = self.read(spark).schema
        reader = spark.readStream.schema(schema)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        else:
            reader = reader.option("maxFilesPerTrigger", 1)
        if self.path_glob:
            reader = reader.option("pathGlobFilter", self.path_glob)
        return self._restrict(reader.parquet(self.path))


def table_topic(folder: str, table: str, topics: tuple[str, ...] = (),
                max_bytes_per_batch: int | None = CATCH_UP_BYTES) -> TopicSource:
    """A topic recorded as the Parquet table ``table`` inside ``folder``: one
    file, or a folder of part files.  The path is a pattern that matches only
    this name, as a stream doesn't accept a plain path to a single file."""
    return TopicSource(topics=topics, path=f"{folder.rstrip('/')}/{{{table}.parquet}}", max_bytes_per_batch=max_bytes_per_batch)


def as_text_messages(messages: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (NULL stays NULL), with position."""
    return messages.select(
        "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def arrival_order() -> list[str]:
    """Arrival order of topic messages: create time, then partition and offset."""
    return ["timestamp", "partition", "offset"]
