"""Exact duplicates, looked up in a minimal perfect hash of known texts.

The index holds every distinct SHA-256 digest of the texts registered so far.
Digests are dealt into shards of bounded size.  Within a shard a minimal
perfect hash gives each digest a slot of its own: keys that land alone in a
bit array own that bit, the others move on to the next, smaller array, and a
key's slot is the number of owned bits before its own.  The slot holds the
whole digest, the id of the document that stays and the number of copies.

A perfect hash also gives slots to digests it has never seen, so a lookup
compares all 32 bytes before it trusts a slot.  Digests that aren't members
are grouped among themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logrill.llm.common import stored
from logrill.session import ship_to_executors

SHARD_DIGESTS = 1 << 14     # digests per shard, on average
SPARE = 2                   # bits per key in each array

INDEX_SCHEMA = "shard bigint, widths array<bigint>, bits binary, digests binary, winners binary, copies binary"


@dataclass(frozen=True)
class DigestIndex:
    """One row per shard in ``table``; ``shards`` is the number digests are dealt by."""

    table: DataFrame
    shards: int


def _places(digests: np.ndarray, level: int, width: int) -> np.ndarray:
    """Where the digests (rows of four 64-bit words) fall in the array of a level."""
    one, other = digests[:, level % 4], digests[:, (level + 1) % 4]
    return ((one + np.uint64(level // 4) * other) % np.uint64(width)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """The bit arrays that give each of the distinct ``digests`` its own slot."""
    arrays = []
    while len(digests):
        width = SPARE * len(digests) + 1
        place = _places(digests, len(arrays), width)
        alone = np.bincount(place, minlength=width) == 1
        arrays.append(alone)
        digests = digests[~alone[place]]
    return arrays


def slots_of(arrays: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 where no array has its bit."""
    slots = np.full(len(digests), -1)
    left, before = np.arange(len(digests)), 0
    for level, owned in enumerate(arrays):
        place = _places(digests[left], level, len(owned))
        found = owned[place]
        slots[left[found]] = before + np.cumsum(owned)[place[found]] - 1
        before += int(owned.sum())
        left = left[~found]
    return slots


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest`` of every row; a NULL text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies"))


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(digests: DataFrame) -> DigestIndex:
    """Register all rows of ``doc_id, digest``.  The largest doc_id of equal texts stays."""
    ship_to_executors(digests.sparkSession)
    groups = stored(_grouped(digests))
    shards = -(-groups.count() // SHARD_DIGESTS) or 1

    def build(group: pa.Table) -> pa.Table:
        keys = _words(group["digest"])
        arrays = perfect_hash(keys)
        order = np.argsort(slots_of(arrays, keys))
        # A missing winner (no copy has a doc_id) is stored as the smallest integer.
        winners = group["winner"].fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.table({
            "shard": group["shard"][:1],
            "widths": pa.array([[len(a) for a in arrays]], pa.list_(pa.int64())),
            "bits": [np.packbits(np.concatenate(arrays)).tobytes()],
            "digests": [keys[order].tobytes()],
            "winners": [winners[order].tobytes()],
            "copies": [group["copies"].to_numpy()[order].tobytes()]})

    return DigestIndex(stored(_sharded(groups, shards).groupBy("shard").applyInArrow(build, INDEX_SCHEMA)), shards)


def resolve(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``doc_id, digest``.

    A text that the index knows keeps the registered document, and its group
    has the registered size.  Other texts are grouped among the given rows,
    where the largest doc_id stays.  Rows without a doc_id stay only if no copy
    has one.  Rows that repeat a document (same id, same text) share its answer.
    """
    ship_to_executors(digests.sparkSession)
    smallest = np.iinfo(np.int64).min

    def look_up(rows: pa.Table, shard: pa.Table) -> pa.Table:
        winner = rows["winner"].fill_null(smallest).to_numpy().copy()
        copies = rows["copies"].to_numpy().copy()
        if rows.num_rows and shard.num_rows:
            known = {name: shard[name][0].as_py() for name in shard.column_names}
            bits = np.unpackbits(np.frombuffer(known["bits"], np.uint8)).astype(bool)
            ends = np.cumsum(known["widths"])
            arrays = [bits[end - width:end] for end, width in zip(ends, known["widths"])]
            keys, held = _words(rows["digest"]), np.frombuffer(known["digests"], np.uint64).reshape(-1, 4)
            slot = slots_of(arrays, keys)
            member = (slot >= 0) & (held[slot] == keys).all(axis=1)
            winner[member] = np.frombuffer(known["winners"], np.int64)[slot[member]]
            copies[member] = np.frombuffer(known["copies"], np.int64)[slot[member]]
        return pa.table({"digest": rows["digest"], "keep_id": pa.array(winner, mask=winner == smallest),
                         "group_size": copies})

    groups = _sharded(_grouped(digests), index.shards)
    answers = (groups.groupBy("shard").cogroup(index.table.groupBy("shard"))
                     .applyInArrow(look_up, "digest binary, keep_id bigint, group_size bigint"))
    return digests.join(answers, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
