"""Pack documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  How well pieces fit depends on their lengths alone, so the
packing is planned on the number of pieces of each length: a table no larger
than the sequence length, whatever the size of the corpus.

Dominance (Martello and Toth) settles most of it.  A set of pieces dominates if
any packing can be changed to contain it at no cost:

* a piece with which nothing else fits stands alone;
* two pieces that fill a sequence exactly belong together;
* a piece beside which only one other fits takes the longest that does.

These sets are fixed for good.  Whatever they leave goes, longest first, to the
sequence with the least room that suffices.  Pieces then take their places in
the plan by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from logrill.llm.common import stored
from logrill.llm.words import encoder
from logrill.session import ship_to_executors, shuffle_partitions

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLAN = "length bigint, first_rank bigint, places bigint, first_sequence bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the pieces of every document.

    A document is its token ids and one closing ``end_id``, so an empty or NULL
    text is one piece of length 1.  The file is read here and sent to the
    executors.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode(text or b""), end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, PIECES)


def dominant_sets(left: dict[int, int], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Take dominating sets out of ``left`` (pieces by length) until there are none.

    Yields the lengths of a set and the number of sequences it fills.
    """
    for length in sorted(left, reverse=True):
        rest = capacity - length
        if not rest:
            yield (length,), left.pop(length)
        elif length >= rest:
            have, other = left.get(length, 0), left.get(rest, 0)
            pairs = have // 2 if length == rest else min(have, other)
            if pairs:
                yield (length, rest), pairs
                _take(left, length, pairs)
                _take(left, rest, pairs)
    settled = False
    while not settled:
        settled = True
        for length in sorted(left, reverse=True):
            while length in left:
                rest = capacity - length
                others = sorted(n for n, count in left.items() if n != length or count > 1)
                fitting = bisect_left(others, rest + 1)
                if not fitting:
                    yield (length,), left.pop(length)
                    settled = False
                    break
                smallest = others[0]
                repeats = left[smallest] - (smallest == length) > 1
                second = smallest if repeats else (others[1:] or [capacity])[0]
                if smallest + second <= rest:
                    break
                # Taking pieces away never makes room for another, so this holds for all of them.
                partner = others[fitting - 1]
                count = left[length] // 2 if partner == length else min(left[length], left[partner])
                yield (length, partner), count
                _take(left, length, count)
                _take(left, partner, count)
                settled = False


def _take(left: dict[int, int], length: int, count: int) -> None:
    left[length] -= count
    if not left[length]:
        del left[length]


def plan_packing(pieces: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given their number by length.

    A row ``length, first_rank, places, first_sequence, offset`` says that the
    pieces of that length ranked from ``first_rank`` on go to that many
    successive sequences from ``first_sequence`` on, each at ``offset``.
    """
    left = {length: count for length, count in pieces.items() if count}
    ranks: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, ranks[length], count, sequence, offset))
        ranks[length] += count

    for lengths, count in dominant_sets(left, capacity):
        offset = 0
        for length in lengths:
            place(length, count, sequences, offset)
            offset += length
        sequences += count
    # Open sequences as (room, first sequence, number), kept sorted by room.
    rooms: list[tuple[int, int, int]] = []
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            i = bisect_left(rooms, (length, 0, 0))
            if i < len(rooms):
                room, sequence, number = rooms.pop(i)
                used = min(count, number)
                if number > used:
                    insort(rooms, (room, sequence + used, number - used))
            else:
                per_sequence = capacity // length
                room, sequence, used = capacity, sequences, -(-count // per_sequence)
                sequences += used
            place(length, used, sequence, capacity - room)
            if room > length:
                insort(rooms, (room - length, sequence, used))
            count -= used
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (from :func:`token_pieces`) with ``sequence_id`` and ``offset``.

    Places within a sequence follow each other without gaps from 0.  Repeated
    rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)
    # Pieces of one length can be a large part of all, so they are ranked in parts.
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark))).alias("part")
    dealt = pieces.select("*", part)
    counts = stored(dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(by_length, capacity), PLAN)
    # At most one row for each length up to the capacity.
    places = F.broadcast(plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first_rank", "places", "first_sequence", "offset"))).alias("places")))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = (dealt.withColumn("rank", rank)
                   .join(counts.select("length", "part", before.alias("before")), ["length", "part"])
                   .withColumn("rank", F.col("rank") + F.col("before"))
                   .join(places, "length"))
    place = F.filter("places", lambda p: (F.col("rank") >= p["first_rank"])
                     & (F.col("rank") < p["first_rank"] + p["places"]))[0]
    return ranked.withColumn("place", place).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("place.first_sequence") + F.col("rank") - F.col("place.first_rank")).alias("sequence_id"),
        F.col("place.offset").alias("offset"))
