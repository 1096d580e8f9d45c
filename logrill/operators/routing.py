"""Routing, merging and regrouping of record streams.

Routing tags each row with the names of the branches it belongs to; a branch
is the rows carrying its tag.  Merging is a union by column name that keeps
duplicates.  None of these move data between tasks except :func:`key_partition`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

TAGS = "tags"


def tag_rows(df: DataFrame, routes: Mapping[str, Column], default: str | None = None) -> DataFrame:
    """Add ``tags``: the names of every route whose predicate holds; rows no
    route claims (a NULL predicate included) get ``default``."""
    tags = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in routes.items()]),
                    lambda t: t.isNotNull())
    if default is not None:
        tags = F.when(F.size(tags) == 0, F.array(F.lit(default))).otherwise(tags)
    return df.withColumn(TAGS, tags)


def tag_channel(df: DataFrame, column: str = "ch", value: str = "appstore",
                other: str = "other") -> DataFrame:
    """Tag ``value`` when ``column`` equals it exactly (case and blanks matter),
    ``other`` for everything else, NULL included."""
    return tag_rows(df, {value: F.col(column) == value}, default=other)


def select_tag(df: DataFrame, tag: str) -> DataFrame:
    """The branch of rows carrying ``tag``."""
    return df.where(F.array_contains(F.col(TAGS), tag))


def union_streams(*frames: DataFrame) -> DataFrame:
    """Merge frames of one schema, keeping duplicates."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged


def co_map(left: DataFrame, left_map: Callable[[DataFrame], DataFrame],
           right: DataFrame, right_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map each of two inputs to one record type, then merge them (no matching)."""
    return union_streams(left_map(left), right_map(right))


def key_partition(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Bring equal keys together: hash-partition by ``key`` (NULL is a key), rows unchanged."""
    if num_partitions:
        return df.repartition(num_partitions, F.col(key))
    return df.repartition(F.col(key))
