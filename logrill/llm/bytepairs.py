"""Byte-level BPE: texts to token ids and back.

A rank file gives every token its bytes and its rank, which is also its id.
A split pattern cuts texts into words, and merges never cross a word's ends, so
equal words have equal ids.  Each worker therefore keeps the words it has
seen; the new words of many texts are encoded together: an index leads from
each mergeable pair to its positions in all of these words, the merges are
replayed in rank order, and each one touches only the neighbours of the
places it merges.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from logrill.session import ship_to_executors

# How texts are cut into words before merging; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOGETHER = 1 << 19      # bytes of text whose new words are encoded together
KEPT_WORDS = 1 << 19    # words that a worker remembers, besides those used lately
KEPT_SIZE = 1 << 24     # and their characters, at most


def parse_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and a number."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks_file.splitlines())}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("the rank file lacks some of the 256 single bytes")
    return ranks


class Merges:
    """The merges of a vocabulary, replayed over many words at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        # The token that two tokens make, by the first one's id times ``size`` plus the second one's.
        self.made: dict[int, int] = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank for token, rank in ranks.items()
            for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.byte_pairs = np.array([[self.made.get(int(a * self.size + b), -1) for b in self.bytes] for a in self.bytes])

    def _positions(self, spelled: np.ndarray, last: np.ndarray) -> dict[int, list[int]]:
        """The index at the start: positions of the first byte of each pair that makes a token."""
        made = np.append(self.byte_pairs[spelled[:-1], spelled[1:]], -1)
        made[last] = -1
        places = np.flatnonzero(made >= 0)
        places = places[np.argsort(made[places], kind="stable")]
        found, starts = np.unique(made[places], return_index=True)
        return {token: part.tolist() for token, part in zip(found.tolist(), np.split(places, starts[1:]))}

    def encode(self, words: list[bytes]) -> list[array]:
        """Token ids of each word.  A word that is a token as a whole stays whole."""
        cut = [word for word in words if word and word not in self.ranks]
        ids = iter(self._replay(cut) if cut else [])
        return [array("i", [self.ranks[word]] if word in self.ranks else next(ids) if word else []) for word in words]

    def _replay(self, words: list[bytes]) -> list[list[int]]:
        spelled = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([0, *map(len, words)])
        places = self._positions(spelled, ends[1:] - 1)
        tokens = self.bytes[spelled].tolist()   # -1 where merged into the token on the left
        # Positions of the next and the last token of the word, or -1.
        right, left = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        right[ends[1:] - 1] = left[ends[:-1]] = -1
        right, left = right.tolist(), left.tolist()
        made, size = self.made.get, self.size

        order = list(places)
        heapify(order)
        while order:
            token = heappop(order)
            todo = places.pop(token)
            todo.sort(reverse=True)
            while todo:
                i = todo.pop()
                j = right[i]
                # An earlier merge may have changed the pair.
                if j < 0 or made(tokens[i] * size + tokens[j]) != token:
                    continue
                after, before = right[j], left[i]
                tokens[i], right[i], tokens[j], right[j] = token, after, -1, -1
                if after >= 0:
                    left[after] = i
                lowest = token
                for first, second in ((i, after), (before, i)):
                    if first < 0 or second < 0:
                        continue
                    new = made(tokens[first] * size + tokens[second])
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heappush(order, new)
                        places[new].append(first)
                        lowest = min(lowest, new)
                if lowest < token and todo:
                    # The new pair comes before this merge's further places.
                    places[token] = todo
                    heappush(order, token)
                    break
        return [[token for token in tokens[start:end] if token >= 0] for start, end in zip(ends.tolist(), ends[1:].tolist())]


class BytePairEncoder:
    """Encodes texts by the ranks of ``ranks_file`` and remembers their words.

    When too many words are held, only those used since the last such moment stay.
    """

    def __init__(self, ranks_file: str) -> None:
        self.merges = Merges(parse_ranks(ranks_file))
        self.words = regex.compile(SPLIT).findall
        self.used: dict[str, bytes] = {}        # ids as 32-bit integers in a row
        self.older: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.words(text) for text in texts]
        if len(self.used) > KEPT_WORDS or self.size > KEPT_SIZE:
            self.used, self.older, self.size = {}, self.used, 0
        missing = set(chain.from_iterable(cut)) - self.used.keys()
        again = missing & self.older.keys()
        self.used.update((word, self.older[word]) for word in again)
        new = list(missing - again)
        self.used.update(zip(new, map(array.tobytes, self.merges.encode([word.encode() for word in new]))))
        self.size += sum(map(len, missing))
        ids_of = self.used.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, words)), np.int32) for words in cut]


_encoders: dict[str, BytePairEncoder] = {}


def encoder(ranks_file: str) -> BytePairEncoder:
    """This worker's encoder for a rank file, kept between tasks."""
    if ranks_file not in _encoders:
        _encoders.clear()
        _encoders[ranks_file] = BytePairEncoder(ranks_file)
    return _encoders[ranks_file]


def _portions(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each; a longer row stands alone."""
    start, held = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if held and held + n > size:
            yield start, i
            start, held = i, 0
        held += n
    yield start, len(column)


def _encoded(batches: Iterable[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    own = encoder(ranks_file)
    for batch in batches:
        for start, end in _portions(batch["text"], TOGETHER):
            part = batch.slice(start, end - start)
            ids = own.encode([(text or b"").decode(errors="replace") for text in part["text"].to_pylist()])
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), np.concatenate([*ids, np.empty(0, np.int32)]))})


def _decoded(batches: Iterable[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    token = {rank: token for token, rank in parse_ranks(ranks_file).items()}.__getitem__
    for batch in batches:
        texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch["ids"]]
        yield batch.append_column("decoded", pa.array(texts, pa.binary()))


def _apply(rows: DataFrame, ranks_path: str, steps: list, schema: str) -> DataFrame:
    """Pass ``rows`` through all ``steps`` within the same tasks."""
    spark = rows.sparkSession
    ship_to_executors(spark)
    with open(ranks_path, encoding="ascii") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches, ranks.value)
        yield from batches

    return rows.mapInArrow(run, schema)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row, without special tokens; NULL and empty texts have no ids.

    Bytes that aren't UTF-8 count as U+FFFD.  Every row is answered for itself,
    so repeated rows come out repeated; other columns are ignored.
    """
    return _apply(_texts(docs, id_col, text_col), ranks_path, [_encoded], "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` with the bytes that the ids stand for in column ``decoded``.

    NULL in place of the ids gives NULL; an id that the vocabulary lacks is an
    error.  Ids cut out of a text can begin or end within a character, so the
    result is binary.
    """
    return _apply(encoded.select("doc_id", "ids"), ranks_path, [_decoded],
                  "doc_id bigint, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`encode`, then :func:`decode`, without moving the ids between the two."""
    return _apply(_texts(docs, id_col, text_col), ranks_path, [_encoded, _decoded],
                  "doc_id bigint, ids array<int>, decoded binary")
