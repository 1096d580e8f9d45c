"""Payloads and writers for external services: a key-value hash, a search
index, a message topic and a relational table.

Each sink is split in two: a DataFrame step that builds the payload rows
(plain Spark, testable, no service needed) and a transport that ships them
partition by partition.  Transports take a client factory, so a job can be
pointed at a real service or at a file-backed stand-in that keeps what it
receives in the shared work folder.

Delivery guarantees, as the services allow:

* hash: each update overwrites its field, so a replay leaves the same state;
* index and table appends: at least once (a retried task may resend), unless
  a document id is given for the index;
* topic: at least once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logrill.functions.records import record_json
from logrill.session import shared_files, ship_to_executors

# ------------------------------------------------------------------ payloads


def hash_entries(totals: DataFrame, hash_name: str, field: str, value: str,
                 order: Sequence[str] | None = None) -> DataFrame:
    """Hash entries ``hash_name, field, value`` from running totals; the last
    update per field (in ``order``) wins, as an overwrite does.  A NULL field
    is written as the text ``null``."""
    field_text = F.coalesce(F.col(field).cast("string"), F.lit("null"))
    rows = totals.select(field_text.alias("field"), F.col(value).cast("string").alias("value"),
                         *(order or []))
    if order:
        latest = rows.groupBy("field").agg(
            F.max_by("value", F.struct(*[F.col(c) for c in order])).alias("value"))
    else:
        latest = rows.groupBy("field").agg(F.last("value").alias("value"))
    return latest.select(F.lit(hash_name).alias("hash_name"), "field", "value")


def key_count_payloads(counts: DataFrame, key: str, count: str, topic: str,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Topic payloads ``key:count`` (a NULL key prints as ``null``), without a message key."""
    text = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("null")), F.lit(":"),
                    F.col(count).cast("string"))
    return counts.select(*keep, F.lit(topic).alias("topic"), text.alias("value"))


def index_documents(records: DataFrame, index_name: str, fields: Sequence[str],
                    keep: Sequence[str] = (), doc_id: Column | None = None) -> DataFrame:
    """One JSON document per record with exactly ``fields`` (NULL as null).

    Documents carry no id, so a resent bulk indexes them again (at least
    once).  Give ``doc_id`` (for example the message's topic position) to add
    a ``doc_id`` column: an index that upserts by id then keeps one copy."""
    extra = [doc_id.cast("string").alias("doc_id")] if doc_id is not None else []
    return records.select(*keep, F.lit(index_name).alias("index_name"), *extra,
                          record_json(*fields).alias("document"))


def table_rows(records: DataFrame, columns: Sequence[str], target_columns: Sequence[str] | None = None) -> DataFrame:
    """Rows for a table insert, in the given column order; renamed to the
    target's columns by position when those are given."""
    picked = records.select(*columns)
    if target_columns is not None:
        picked = picked.toDF(*target_columns)
    return picked


# ---------------------------------------------------------------- transports


def send_in_bulks(df: DataFrame, client_factory: Callable[[], object], bulk_size: int = 10) -> None:
    """Ship rows to a service in bulks of ``bulk_size`` per task; the last
    partial bulk is flushed.  The client needs ``send(rows)`` and ``close()``."""

    ship_to_executors(df.sparkSession)

    def ship(rows: Iterable) -> None:
        client = client_factory()
        bulk: list = []
        try:
            for row in rows:
                bulk.append(row.asDict())
                if len(bulk) >= bulk_size:
                    client.send(bulk)
                    bulk = []
            if bulk:
                client.send(bulk)
        finally:
            client.close()

    df.foreachPartition(ship)


def send_hash_entries(entries: DataFrame, client_factory: Callable[[], object], bulk_size: int = 500) -> None:
    """Upsert ``hash_name, field, value`` entries into a key-value store, task
    by task in bulks (the client's ``send`` sets each field, overwriting: a
    replay leaves the same state).  Entries should hold one row per field,
    e.g. from :func:`hash_entries`."""
    send_in_bulks(entries.select("hash_name", "field", "value"), client_factory, bulk_size=bulk_size)


class FolderClient:
    """A stand-in service that keeps what it receives in a shared folder: one
    file per task, one JSON line per bulk (``{"bulk": [row, ...]}``).  The file
    becomes visible only when the task closes the client, so a failed task
    leaves nothing behind and its retry sends again (at least once)."""

    def __init__(self, folder: str):
        self.files, path = shared_files(folder)
        self.files.create_dir(path)
        self.name = f"{path}/part-{uuid.uuid4().hex}.jsonl"
        self.out = self.files.open_output_stream(self.name + ".tmp")

    def send(self, rows: list[dict]) -> None:
        self.out.write((json.dumps({"bulk": rows}, ensure_ascii=False) + "\n").encode())

    def close(self) -> None:
        self.out.close()
        self.files.move(self.name + ".tmp", self.name)


def folder_client_factory(folder: str) -> Callable[[], FolderClient]:
    return lambda: FolderClient(folder)


def read_folder_service(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows a folder stand-in received (bulks unpacked), as ``schema``."""
    bulks = spark.read.schema(_bulk_schema(schema)).json(folder, pathGlobFilter="*.jsonl")
    return bulks.select(F.explode("bulk").alias("r")).select("r.*")


def _bulk_schema(schema: str) -> str:
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in
                       (part.strip().split(" ", 1) for part in schema.split(",")))
    return f"bulk array<struct<{fields}>>"


def append_to_table(rows: DataFrame, table: str) -> None:
    """Append to a catalog table, binding columns by position (``insertInto``)."""
    rows.write.insertInto(table, overwrite=False)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a JDBC table in batches (columns already in the target's names)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    rows.write.jdbc(url, table, mode="append", properties=props)


def write_topic(payloads: DataFrame, bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Publish ``topic, value`` rows: to Kafka when servers are given, else
    appended to a Parquet message log at ``path``."""
    if bootstrap_servers:
        (payloads.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).save())
    else:
        payloads.select("topic", F.lit(None).cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value")).write.mode("append").parquet(path)
