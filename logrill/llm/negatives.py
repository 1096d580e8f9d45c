"""Hard negatives: for an anchor and a positive, the best-scoring vectors of other labels.

A score is the exact inner product of two vectors of whole numbers.  It is
computed in a residue number system: the vectors are reduced modulo several
small primes, each pair of residue matrices is multiplied in 32-bit floats,
which hold these sums exactly, and the Chinese remainder theorem gives the
signed score back.  As many primes are used as the largest component needs.

Anchors meet all rows in blocks, twice: first to find their positives, then
the negatives whose scores lie in the window that each positive sets.  A block
returns only the best few of each anchor, and a window over these ranks them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from logrill.llm.common import stored
from logrill.llm.vectors import matrix
from logrill.session import ship_to_executors

BLOCK_ROWS = 1 << 12        # rows, and anchors, that one task multiplies at a time
ANCHORS_AT_ONCE = 1 << 7    # anchors whose scores with a block are held in memory
SUMMANDS = 64               # products of two residues that a 32-bit float can add up exactly

NONE = np.iinfo(np.int64).min


def primes_for(largest_score: int) -> list[int]:
    """Primes below 1,024 whose product exceeds twice the score's size."""
    primes: list[int] = []
    number = 1023
    while prod(primes) <= 2 * largest_score:
        if all(number % divisor for divisor in range(3, isqrt(number) + 1, 2)):
            primes.append(number)
        number -= 2
    return primes


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """The smallest signed residues of whole numbers held as 64-bit floats."""
    return values - prime * np.rint(values / prime)


def exact_scores(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers, as 64-bit integers."""
    score = np.zeros((len(left), len(right)), np.int64)
    digits: list[np.ndarray] = []   # the score in mixed radix: digit i counts the product of the first i primes
    for i, prime in enumerate(primes):
        a, b = (_balanced(m.astype(np.float64), prime).astype(np.float32) for m in (left, right))
        rest = sum(_balanced((a[:, s:s + SUMMANDS] @ b[:, s:s + SUMMANDS].T).astype(np.float64), prime)
                   for s in range(0, a.shape[1], SUMMANDS))
        for j, digit in enumerate(digits):
            rest -= digit * (prod(primes[:j]) % prime)
        weight = prod(primes[:i])
        digits.append(_balanced(_balanced(rest, prime) * pow(weight, -1, prime), prime))
        # Sums wrap around, but the score itself fits, so the last one is right.
        score += digits[-1].astype(np.int64) * np.uint64(weight % (1 << 64)).astype(np.int64)
    return score


def _best(scores: np.ndarray, many: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, column and score of the largest in each row, then of the second largest, and so on.

    Equal scores come by column.  Places that hold ``NONE`` are left out.
    Changes ``scores``.
    """
    every = np.arange(len(scores))
    for _ in range(many if scores.shape[1] else 0):
        best = scores.argmax(axis=1)
        value = scores[every, best]
        found = value != NONE
        yield every[found], best[found], value[found]
        scores[every, best] = NONE


def _block_pairs(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int,
                 search: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]], schema: str) -> DataFrame:
    """What ``search`` finds for each block of anchors in each block of rows, sorted by ``vec_id``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(some: pa.Table, asking: pa.Table) -> pa.Table:
        found = list(search(some.sort_by("vec_id"), asking)) if some.num_rows and asking.num_rows else []
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    def deal(many: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int")

    def each(many: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(many - 1)))

    left = rows.withColumn("block", deal(blocks)).withColumn("part", each(parts))
    # The aliases tell the anchors' columns from those of the rows that they come from.
    right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], deal(parts).alias("part"),
                           each(blocks).alias("block"))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], score: str, tie: str, many: int) -> DataFrame:
    """The ``many`` rows of largest ``score`` for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label`` and whole numbers in ``x``, all of one
    length.  An anchor's positives are the best-scoring other rows of its label.
    For each, the negatives are the best-scoring rows of other labels whose
    score is ``low`` to ``high`` percent of the positive's.  Equal scores go by
    ``vec_id``.  Fewer are returned where there are no more.

    Rows without an id or label take no part.  Of rows with the same id the
    smallest by label, then vector counts.  Vectors so large that a score might
    not fit 64 bits take no part.
    """
    ship_to_executors(vectors.sparkSession)
    fits = F.array_max(F.transform("x", lambda c: F.abs(c))) < F.floor(F.sqrt(F.lit(2.0 ** 63) / F.size("x")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
                         .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
                         .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "x")).alias("row"))
                         .select("vec_id", "row.*"))
    known = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1)), F.max(F.size("x")),
                     F.max(F.array_max(F.transform("x", lambda c: F.abs(c))))).first()
    n_rows, n_anchors, dims, largest = (value or 0 for value in known)
    blocks, parts = (max(1, -(-n // BLOCK_ROWS)) for n in (n_rows, n_anchors))
    primes = primes_for(dims * largest * largest)

    def scored(some: pa.Table, asking: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Scores of a few anchors at a time, and where the labels are equal."""
        x, asked = matrix(some["x"]), matrix(asking["x"])
        label, own = some["label"].to_numpy(), asking["label"].to_numpy()
        for start in range(0, len(asked), ANCHORS_AT_ONCE):
            few = slice(start, start + ANCHORS_AT_ONCE)
            yield few, exact_scores(asked[few], x, primes), own[few, None] == label

    def find_positives(some: pa.Table, asking: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, anchor = some["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        for few, score, same in scored(some, asking):
            score[~same | (anchor[few, None] == ids)] = NONE
            for i, j, value in _best(score, positives):
                yield anchor[few][i], ids[j], value

    def find_negatives(some: pa.Table, asking: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, anchor = some["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        found = asking["found"].to_pylist()
        for few, score, same in scored(some, asking):
            score[same] = NONE
            for k in range(positives):
                # An anchor with fewer positives has an empty window here.
                ids_k, from_k, to_k, scores_k = np.array([
                    _window(*f[k].values(), low, high) if k < len(f) else (0, 1, 0, 0) for f in found[few]], np.int64).T
                within = np.where((score >= from_k[:, None]) & (score <= to_k[:, None]), score, NONE)
                for i, j, value in _best(within, negatives):
                    yield anchor[few][i], ids_k[i], ids[j], scores_k[i], value

    anchors = rows.where(is_anchor)
    best = _first(_block_pairs(rows, anchors, blocks, parts, find_positives,
                               "anchor_id bigint, positive_id bigint, score bigint"),
                  ["anchor_id"], "score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "score")).alias("found"))
    pairs = _block_pairs(rows, anchors.join(best, "vec_id"), blocks, parts, find_negatives,
                         "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, "
                         "negative_score bigint")
    return _first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _window(positive_id: int, score: int, low: int, high: int) -> tuple[int, int, int, int]:
    """The positive, the smallest and the largest score of its negatives, and its own."""
    return positive_id, -(-low * score // 100), high * score // 100, score
