"""Delete blocks of lines that an earlier document holds already.

Documents overlap where they share a line that has a few words, or enough
letters, as Chinese, Japanese and Thai put no blanks between words: such lines
are rare enough to mark a place.  Every document is paired with the earliest
holder of each of its marks, so a line in very many documents gives each of them
one partner, not all pairs.

A pair is aligned by patience diff.  Lines that are unique in both documents
are matched, the longest run of matches in the same order is kept, and each is
extended while the lines next to it agree.  A mark left over is repeated or
stands in another order in the two documents.  It is aligned on its own, with
the lines next to it that agree: its first occurrence with the first in the
earlier document, and so on, from the start again where that one has fewer.
What is aligned is deleted from the later document, so no mark stays that an
earlier document holds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logrill.llm.common import stored, words_of
from logrill.session import ship_to_executors

MARK_WORDS = 3
MARK_LETTERS = 12       # letters, their accents and vowel signs, and digits


def aligned(earlier: Sequence[int], later: Sequence[int]) -> set[int]:
    """Positions in ``later`` whose lines are aligned with equal lines of ``earlier``."""
    in_earlier, in_later = Counter(earlier), Counter(later)
    place = {line: i for i, line in enumerate(earlier) if in_earlier[line] == 1}
    matches = [(place[line], j) for j, line in enumerate(later) if in_later[line] == 1 and line in place]
    # Patience sorting: the longest run of matches that rises in both documents.
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for number, (i, _) in enumerate(matches):
        pile = bisect_left(tops, i)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [i], [number]
    chain: list[tuple[int, int]] = []
    number = ends[-1] if ends else -1
    while number >= 0:
        chain.append(matches[number])
        number = back[number]
    chain.reverse()
    found: set[int] = set()
    after_i = after_j = 0       # lines before these are aligned or passed
    for i, j in chain:
        if i < after_i or j < after_j:
            continue            # the block before has reached this match
        low = 0
        while i - low > after_i and j - low > after_j and earlier[i - low - 1] == later[j - low - 1]:
            low += 1
        high = 1
        while i + high < len(earlier) and j + high < len(later) and earlier[i + high] == later[j + high]:
            high += 1
        found.update(range(j - low, j + high))
        after_i, after_j = i + high, j + high
    return found


def held_lines(earlier: Sequence[int], later: Sequence[int], marks: Sequence[bool]) -> set[int]:
    """Positions in ``later`` that are aligned with ``earlier``, with every mark that ``earlier`` holds."""
    found = aligned(earlier, later)
    places: dict[int, list[int]] = {}
    for i, line in enumerate(earlier):
        places.setdefault(line, []).append(i)
    occurrences: Counter[int] = Counter()
    for j, line in enumerate(later):
        if not marks[j] or line not in places:
            continue
        occurrence = occurrences[line] % len(places[line])
        occurrences[line] += 1
        if j in found:
            continue
        # Blocks end at lines found before, so each line is passed once.
        ahead = places[line][occurrence] - j
        start, end = j, j + 1
        while (start > max(0, -ahead) and start - 1 not in found
               and earlier[start - 1 + ahead] == later[start - 1]):
            start -= 1
        while (end < min(len(later), len(earlier) - ahead) and end not in found
               and earlier[end + ahead] == later[end]):
            end += 1
        found.update(range(start, end))
    return found


def remove_known_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` for every row, the text without its known lines.

    Lines end at line feeds.  Documents are ordered by id.  A document without
    an id is left as it is, and so is a NULL text, which has no lines.  Rows
    that repeat a document get the same result and aren't compared with each
    other.
    """
    ship_to_executors(docs.sparkSession)
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"),
                        F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines"))
    hashed = stored(keyed.where("doc_id is not null and text is not null").select(
        F.struct("doc_id", "text_key").alias("doc"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", _is_mark).alias("marks"))
        .dropDuplicates(["doc"]))
    marks = (hashed.select("doc", F.explode(F.arrays_zip("hashes", "marks")).alias("line"))
                   .where("line.marks").select("doc", F.col("line.hashes").alias("line")).distinct())
    holders = marks.groupBy("line").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = marks.join(holders, "line").where("doc.doc_id > first.doc_id").select("doc", "first").distinct()
    sides = (pairs.join(hashed.select("doc", F.col("hashes").alias("later"), "marks"), "doc")
                  .join(hashed.select(F.col("doc").alias("first"), F.col("hashes").alias("earlier")), "first"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch[name].to_pylist() for name in ("earlier", "later", "marks"))
            known = [sorted(held_lines(*side)) for side in zip(*sides)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                   "known": pa.array(known, pa.list_(pa.int32()))})

    known = (sides.select("doc.doc_id", "doc.text_key", "earlier", "later", "marks")
                  .mapInArrow(run, "doc_id bigint, text_key bigint, known array<int>")
                  .groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("known"))).alias("known")))
    joined = keyed.drop("lines").join(known, ["doc_id", "text_key"], "left")
    lines = F.split("text", "\n")
    gone = F.array_sort("known")
    kept = F.when(F.size("known") > 0, F.array_join(_without(lines, gone), "\n")).otherwise(F.col("text"))
    return joined.select("doc_id", F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
                         F.coalesce(F.size("known"), F.lit(0)).cast("bigint").alias("n_removed"), kept.alias("text"))


def _is_mark(line: Column) -> Column:
    letters = F.regexp_replace(line, r"[^\p{L}\p{M}\p{N}]+", "")
    return (F.size(words_of(line)) >= MARK_WORDS) | (F.length(letters) >= MARK_LETTERS)


def _without(lines: Column, gone: Column) -> Column:
    """The lines between the sorted positions ``gone``."""
    ends = F.concat(gone, F.array(F.size(lines)))
    return F.flatten(F.transform(ends, lambda end, i: F.slice(
        lines, F.coalesce(F.get(gone, i - 1), F.lit(-1)) + 2, end - F.coalesce(F.get(gone, i - 1), F.lit(-1)) - 1)))
