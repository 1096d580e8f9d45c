"""Near-duplicate documents by SimHash fingerprints.

A document's words are lower-cased (A-Z only) and read as shingles of a few
words, repeats included.  Each shingle is hashed to 64 bits; a bit of the
fingerprint is 1 where more than half the shingles have it set.  Documents
whose fingerprints differ in few bits are linked, and links are followed to
whole groups.

Links are found without comparing all pairs.  Fingerprints at most ``d`` bits
apart agree on at least one of ``d + 1`` slices of the 64 bits, so each
distinct fingerprint goes to one bucket per slice.  In a bucket, fingerprints
are sorted by Gray rank, which puts those with many equal bits side by side.
Runs of neighbours form the nodes of a tree; a node keeps the bits its whole
run shares as mask and pattern.  A search adds up the bits in which the query
differs from the pattern: over ``d``, the whole run is left out; if even all
free bits together can't exceed ``d``, the whole run is linked at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logrill.llm.common import stored, whole_groups
from logrill.llm.components import connected_components
from logrill.session import ship_to_executors, shuffle_partitions

HASH_SEED = 42
RUN = 16                # nodes below an upper node
FRONTIER = 1 << 20      # comparisons held in memory at once
CHUNK = 1 << 16         # shingle hashes counted at once

# Row v holds the eight bits of the byte value v, lowest first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one UTF-8 text; fewer words than a shingle make one shingle,
    no words at all give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[min(shingle_words, len(ends)) - 1:]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, (joined[a:b - 1] for a, b in zip(starts, last)),
                             repeat(HASH_SEED)), np.uint64, len(last))
    counts = np.zeros((8, 256), np.int64)
    for i in range(0, len(hashes), CHUNK):
        parts = hashes[i:i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.bincount((parts + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    bits = (2 * (counts @ BYTE_BITS) > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text", more: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``more`` and ``fingerprint`` (the 64 bits as a bigint) for every row."""
    ship_to_executors(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t or b"", shingle_words) for t in batch["text"].to_pylist()),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch({name: batch[name] for name in ("doc_id", *more)}
                                  | {"fingerprint": pa.array(prints.view(np.int64))})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *more, F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(bucket: np.ndarray, values: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The tree over sorted fingerprints, lowest nodes first.  No node spans two
    buckets; at the top each bucket has one node."""
    low, high, own = values, values, bucket
    levels: list[dict[str, np.ndarray]] = []
    first = np.arange(len(values))
    while True:
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        place = np.arange(len(own)) - np.repeat(starts, np.diff(np.r_[starts, len(own)]))
        cuts = np.flatnonzero(place % RUN == 0)
        below = np.diff(np.r_[cuts, len(own)])
        low, high = np.bitwise_and.reduceat(low, cuts), np.bitwise_or.reduceat(high, cuts)
        own, first = own[cuts], first[cuts]
        mask = ~(low ^ high)
        levels.append({"mask": mask, "pattern": low & mask, "child": cuts, "children": below, "first": first,
                       "free": np.bitwise_count(~mask).astype(np.int64)})
        if len(cuts) == len(starts):
            return levels


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` holds each row's smallest member."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def link_within_buckets(bucket: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``value, smallest linked value's row`` that connect everything in
    a bucket at most ``max_bits`` apart, with fewer pairs than values."""
    order = np.lexsort((gray_rank(values), bucket))
    bucket, values = bucket[order], values[order]
    levels = _levels(bucket, values)
    top = np.cumsum(np.r_[0, bucket[1:] != bucket[:-1]])
    root = np.arange(len(values))
    work = [(len(levels) - 1, np.arange(i, min(i + FRONTIER, len(values))), top[i:i + FRONTIER])
            for i in range(0, len(values), FRONTIER)]
    while work:
        depth, query, node = work.pop()
        level = levels[depth]
        apart = np.bitwise_count((values[query] ^ level["pattern"][node]) & level["mask"][node]).astype(np.int64)
        whole = apart + level["free"][node] <= max_bits
        if whole.any():
            # The run's other members find its first member in the same way.
            _merge(root, query[whole], level["first"][node[whole]])
        near = (apart <= max_bits) & ~whole
        query, node = query[near], node[near]
        step = FRONTIER // RUN
        for i in range(0, len(query), step):
            q, n = query[i:i + step], node[i:i + step]
            sizes = level["children"][n]
            q, below = np.repeat(q, sizes), np.repeat(level["child"][n], sizes) + _counts_up(sizes)
            if depth:
                work.append((depth - 1, q, below))
            else:
                later = below > q
                q, below = q[later], below[later]
                close = np.bitwise_count(values[q] ^ values[below]) <= max_bits
                _merge(root, q[close], below[close])
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _counts_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, .. size - 1 for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def near_duplicate_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """The rows of ``prints`` (``doc_id, fingerprint`` and others) with ``component_id`` and ``root``.

    ``component_id`` is the smallest doc_id among all documents that can be
    reached over links of at most ``max_bits`` differing bits, the document
    itself included.  Rows without a doc_id take part and are never the
    smallest; a group of only such rows has component_id NULL.  ``root`` is one
    of the group's fingerprints and tells all groups apart.  Repeated rows give
    repeated results, and no rows give none.
    """
    spark = prints.sparkSession
    ship_to_executors(spark)
    prints = stored(prints)
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    slices = max_bits + 1
    edges = [round(i * 64 / slices) for i in range(slices + 1)]
    keys = [F.struct(F.lit(i).alias("slice"), F.shiftrightunsigned("fingerprint", a)
                     .bitwiseAND(F.lit((1 << min(b - a, 63)) - 1 if b - a < 64 else -1)).alias("bits"))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    buckets = (distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
                       .select("key.slice", "key.bits", "fingerprint")
                       .repartition(shuffle_partitions(spark), "slice", "bits")
                       .sortWithinPartitions("slice", "bits"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["slice", "bits"]):
            part, bits = table["slice"].to_numpy(), table["bits"].to_numpy()
            bucket = np.cumsum(np.r_[0, (part[1:] != part[:-1]) | (bits[1:] != bits[:-1])])
            a, b = link_within_buckets(bucket, table["fingerprint"].to_numpy().view(np.uint64), max_bits)
            yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    groups = connected_components(buckets.mapInArrow(run, "a bigint, b bigint"))
    rooted = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                      .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(component, "fingerprint").select(*prints.columns, "component_id", "root")
