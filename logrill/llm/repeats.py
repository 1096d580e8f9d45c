"""Remove long byte strings that occur more than once in a corpus.

A string of ``length`` bytes that also starts anywhere else, in the same
document or another, is a repeat.  Every byte that a repeat covers is removed;
repeats are judged on the texts as given.

Most text repeats nothing, so it is set aside first.  Every string of
``length`` bytes has an anchor: the place inside it where a hash of the next
``SEED_BYTES`` bytes is smallest.  Equal strings have equal anchors, so only
texts around anchors that occur again are compared.  Where all bytes around two
anchors are equal, the whole stretch repeats.  A stretch can only share a string
with others if it shares one of a few shorter windows around the anchor, so
stretches that share none are set aside as well.

The other stretches are dealt into shards by their anchor.  A shard sorts its
suffixes by Larsson and Sadakane's refinement: ranks by the first bytes are
refined with the ranks further on, which doubles the compared length, and only
suffixes that still tie are sorted again.  Kasai's common prefixes of
neighbours then show which strings are equal.  An anchor with very many
different surroundings is spread over several shards; these pass on one hash
for each different string, and a binary search in all of them finds the strings
that other shards hold too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logrill.llm.common import whole_groups
from logrill.session import materialize, ship_to_executors, shuffle_partitions

SEED_BYTES = 128
WINDOWS = 4                 # parts of the surroundings, one of which equal strings share
SEGMENT = 1 << 20           # string starts looked at together
SHARD_STRETCHES = 4096      # stretches of one anchor in a shard, on average
SORTED_TOGETHER = 1 << 13   # stretches in one suffix array

_STEP = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 22) - 1)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)

ANCHORS = ("doc_key bigint, text_key bigint, first bigint, last bigint, places bigint, anchor bigint, around bigint, "
           "windows array<bigint>")
FOUND = "anchor bigint, around bigint, first bigint, last bigint, string bigint"


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    powers, filled = np.ones(count, np.uint64), 1
    while filled < count:
        more = min(filled, count - filled)
        powers[filled:filled + more] = powers[:more] * np.uint64(pow(base, filled, 1 << 64))
        filled += more
    return powers


class _Hashes:
    """Hashes of all substrings of a text, from one running sum."""

    up = down = np.ones(0, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self.up) <= len(data):
            _Hashes.up = _powers(_STEP, 2 * len(data) + 1)
            _Hashes.down = _powers(pow(_STEP, -1, 1 << 64), 2 * len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        mixed = (self.sums[first + size] - self.sums[first]) * self.down[first]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: first and last start, number
    of places the anchor has there, its hash, a hash of all bytes the strings
    cover, and a row of hashes for each of ``WINDOWS``.

    A string reaches some way to the left of its anchor and the rest to the
    right.  Window ``i`` holds the bytes that all strings have which reach ``i``
    to ``i + 1`` parts to the left.  It is 0 if the run has no such string.
    """
    seed = min(SEED_BYTES, length)
    hashes = _Hashes(data)
    seeds = hashes.of(np.arange(len(data) - seed + 1), seed)
    low = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
    width, reach = length - seed + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[:reach - width], low[width - reach:])
    place = (low & _PLACE).astype(np.int64)
    chosen = seeds[place]
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(place)] - 1
    moves = np.cumsum(np.r_[1, place[1:] != place[:-1]])
    part = -(-(length - seed) // WINDOWS)
    size = max(length - part, seed)
    windows = np.zeros((len(first), WINDOWS), np.uint64)
    for i in range(WINDOWS):
        start = place[first] - i * part
        held = (start >= first) & (start + size <= last + length)
        windows[held, i] = hashes.of(start[held], size) | np.uint64(1)
    return (first, last, moves[last] - moves[first] + 1, chosen[first],
            hashes.of(first, last - first + length) + (place[first] - first).astype(np.uint64), windows)


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of at least their first ``depth`` bytes, and for each
    place in it whether these bytes equal those of the suffix before.

    ``words`` holds the eight bytes from each position on as one number.
    """
    n = len(words)
    order = np.argsort(words)
    rank = np.zeros(n + 2 * depth, np.int64)

    def number(sorted_keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank suffixes by where their group of equal keys starts; return which groups tie."""
        new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
        start = np.flatnonzero(new)
        size = np.diff(np.r_[start, len(new)])
        rank[order[at]] = np.repeat(at[start], size) + 1
        return np.repeat(size > 1, size)

    open_at = np.arange(n)
    open_at = open_at[number(words[order], open_at)]
    known = 8
    while known < depth and len(open_at):
        suffixes = order[open_at]
        keys = rank[suffixes] << 32 | rank[suffixes + known]
        by_key = np.argsort(keys)
        order[open_at] = suffixes[by_key]
        open_at = open_at[number(keys[by_key], open_at)]
        known *= 2
    ranks = rank[order]
    return order, np.r_[False, ranks[1:] == ranks[:-1]]


def common_prefixes(words: np.ndarray, order: np.ndarray, equal: np.ndarray, depth: int) -> np.ndarray:
    """Equal first bytes of each suffix and the one before it in ``order``; just
    ``depth`` where ``equal`` says that they are as many or more.

    Where both a suffix and its neighbour are one byte further than the pair
    before them, and that pair's first bytes are equal, they share one byte less.
    Only the other pairs are compared.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    byte = words >> np.uint64(56)
    known = np.zeros(n, bool)
    known[order] = equal
    heads = np.r_[True, (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (byte[:-1] != byte[before[:-1]]) | known[:-1]]
    heads |= (before < 0) | known
    padded = np.r_[words, np.zeros(1, np.uint64)]
    shared = np.zeros(n, np.int64)
    shared[known] = depth
    left, done = np.flatnonzero(heads & ~known & (before >= 0)), 0
    while len(left):
        apart = padded[np.minimum(left + done, n)] ^ padded[np.minimum(before[left] + done, n)]
        ended = (apart != 0) | (np.maximum(left, before[left]) + done >= n)
        bits = apart[ended]
        shared[left[ended]] = done + sum((bits >> np.uint64(s)) == 0 for s in range(0, 64, 8))
        left, done = left[~ended], done + 8
    at = np.arange(n)
    head = np.maximum.accumulate(np.where(heads, at, 0))
    return (shared[head] - (at - head))[order]


def repeated_starts(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes occur again among the stretches.

    Returns, for every string start of all stretches in a row, its stretch,
    whether the string is repeated, and whether it is the first of its kind.
    """
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches])
    words = np.zeros(len(data), np.uint64)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(data)]
    order, equal = suffix_array(words, length)
    kind = np.cumsum(common_prefixes(words, order, equal, length) < length)
    within = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    is_start = within <= np.repeat(sizes, sizes) - length
    starts = order[is_start[order]]
    kinds = kind[is_start[order]]
    _, first, number, count = np.unique(kinds, return_index=True, return_inverse=True, return_counts=True)
    repeated, leading = np.zeros(len(data), bool), np.zeros(len(data), bool)
    repeated[starts] = count[number] > 1
    leading[starts[first]] = True
    return np.repeat(np.arange(len(sizes)), sizes)[is_start], repeated[is_start], leading[is_start]


def _runs(flags: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of set flags within a group."""
    joined = flags[1:] & flags[:-1] & (group[1:] == group[:-1])
    return np.flatnonzero(flags & ~np.r_[False, joined]), np.flatnonzero(flags & ~np.r_[joined, False])


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of every text (``doc_key, text_key, text``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, text in enumerate(batch["text"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for start in range(0, len(data) - length + 1, SEGMENT):
                    first, last, *rest = anchored(data[start:start + SEGMENT + length - 1], length)
                    parts.append((np.full(len(first), row), first + start, last + start, *rest))
            if parts:
                row, first, last, places, anchor, around, windows = map(np.concatenate, zip(*parts))
                yield pa.record_batch({
                    "doc_key": batch["doc_key"].take(pa.array(row)), "text_key": batch["text_key"].take(pa.array(row)),
                    "first": first, "last": last, "places": places,
                    "anchor": anchor.view(np.int64), "around": around.view(np.int64),
                    "windows": pa.ListArray.from_arrays(np.arange(0, windows.size + 1, WINDOWS, dtype=np.int32),
                                                        windows.view(np.int64).ravel())})

    return docs.select("doc_key", "text_key", "text").mapInArrow(run, ANCHORS)


def _sharing_a_window(around: DataFrame) -> DataFrame:
    """Those stretches that have a window in common with another one of their anchor.

    Where an anchor stands at several places of a stretch, nothing is known of
    the others' windows, so all stretches of such an anchor stay.
    """
    windows = around.select("anchor", "around", F.posexplode("at.windows").alias("i", "window")).where("window != 0")
    shared = windows.groupBy("anchor", "i", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    sharing = windows.join(shared, ["anchor", "i", "window"]).select("anchor", "around")
    several = around.where("at.places > 1").select("anchor").distinct().join(around, "anchor").select("anchor", "around")
    return around.join(sharing.unionAll(several), ["anchor", "around"], "left_semi")


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated starts within shards, as runs; for anchors in several shards also
    one row for every different string, with its hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor", "part"], SORTED_TOGETHER):
            texts = table["bytes"].to_pylist()
            stretch, repeated, leading = repeated_starts(texts, length)
            place = np.arange(len(stretch)) - np.searchsorted(stretch, stretch)
            first, last = _runs(repeated, stretch)
            spread = table["parts"].to_numpy() > 1
            single = np.flatnonzero(leading & spread[stretch])
            strings = np.zeros(len(single), np.uint64)
            for i in np.flatnonzero(spread):
                own = slice(*np.searchsorted(stretch[single], [i, i + 1]))
                strings[own] = _Hashes(np.frombuffer(texts[i], np.uint8)).of(place[single[own]], length)
            at = pa.array(np.r_[stretch[first], stretch[single]])
            yield pa.record_batch({
                "anchor": table["anchor"].combine_chunks().take(at), "around": table["around"].combine_chunks().take(at),
                "first": np.r_[place[first], place[single]], "last": np.r_[place[last], place[single]],
                "string": pa.array(np.r_[np.zeros(len(first), np.int64), strings.view(np.int64)],
                                   mask=np.r_[np.ones(len(first), bool), np.zeros(len(single), bool)])})

    return stretches.mapInArrow(run, FOUND)


def _shared_between_shards(strings: DataFrame) -> DataFrame:
    """Those strings that more than one shard has passed on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"]):
            pairs = np.rec.fromarrays([table["anchor"].to_numpy(), table["string"].to_numpy()])
            held = np.sort(pairs)
            often = np.searchsorted(held, pairs, "right") - np.searchsorted(held, pairs, "left") > 1
            yield from table.filter(pa.array(often)).to_batches()

    width = shuffle_partitions(strings.sparkSession)
    return (strings.repartition(width, "anchor", "string").sortWithinPartitions("anchor").mapInArrow(run, FOUND))


def remove_repeats(docs: DataFrame, length: int = 400, shard_stretches: int = SHARD_STRETCHES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row.

    ``spans`` are the removed runs as ``start, end`` in bytes, the end
    exclusive, and ``kept`` is what remains, as bytes.  A NULL text is empty.
    Rows that repeat a document count as further documents, so their texts
    repeat each other.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(-1)).alias("doc_key"), F.xxhash64("text").alias("text_key"), "text")
    anchors = materialize(find_anchors(keyed, length), "anchors")
    again = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    anchors = materialize(anchors.join(again, "anchor"), "anchors-again")

    around = anchors.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_key", "text_key", "first", "last", "places", "windows")).alias("at"))
    whole = around.where("n > 1").select("anchor", "around", F.lit(0).cast("bigint").alias("first"),
                                         (F.col("at.last") - F.col("at.first")).alias("last"))
    around = _sharing_a_window(around)
    different = around.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_around"), F.min("n").alias("fewest"))
    # Where every stretch occurs twice or more as a whole, nothing is left to compare.
    parts = F.ceil(F.col("n_around") / shard_stretches)
    open_ones = around.join(different.where("fewest = 1"), "anchor").select(
        "anchor", "around", parts.alias("parts"), F.pmod("around", parts).alias("part"), "at.doc_key", "at.text_key",
        "at.first", "at.last")
    of_text = open_ones.groupBy("doc_key", "text_key").agg(F.collect_list(F.struct(
        "anchor", "around", "parts", "part", "first", "last")).alias("open"))
    texts = keyed.select("doc_key", "text_key", "text").join(of_text, ["doc_key", "text_key"])
    stretches = (texts.select("text", F.explode("open").alias("o")).select(
        "o.anchor", "o.around", "o.parts", "o.part",
        F.substring("text", (F.col("o.first") + 1).cast("int"),
                    (F.col("o.last") - F.col("o.first") + length).cast("int")).alias("bytes"))
        .dropDuplicates(["anchor", "part", "around"])
        .repartition(shuffle_partitions(spark), "anchor", "part").sortWithinPartitions("anchor", "part"))
    compared = materialize(_compare(stretches, length), "repeats")
    found = compared.where("string is null").unionByName(
        _shared_between_shards(compared.where("string is not null"))).drop("string").unionByName(whole)

    spans = (anchors.select("doc_key", "text_key", "anchor", "around", F.col("first").alias("from"))
                    .join(found, ["anchor", "around"]).groupBy("doc_key", "text_key")
                    .agg(F.collect_set(F.struct((F.col("from") + F.col("first")).alias("start"),
                                                (F.col("from") + F.col("last") + length).alias("end"))).alias("found")))
    return _cut(keyed.join(spans, ["doc_key", "text_key"], "left"))


def _cut(rows: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
                merged: list[list[int]] = []
                for start, end in sorted((f["start"], f["end"]) for f in found or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                edges = [0, *(edge for span in merged for edge in span), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    return rows.select("doc_id", "text", "found").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
