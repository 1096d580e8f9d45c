"""Keyed state for streams: per-row running totals and count windows.

Spark's update-mode aggregation emits one row per changed key per
micro-batch.  Operators that must emit once per *input row* (running totals
as a keyed reduce emits them, count windows that fire every n-th row) keep a
per-key counter with ``applyInPandasWithState``.  Rows reach the function
unordered and in chunks, so each key's rows of one micro-batch are sorted by
the arrival columns first; that group is bounded by the micro-batch size
(``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from logrill.session import ship_to_executors

_COUNT_STATE = StructType([StructField("count", LongType())])


def running_counts_per_row(stream: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                           out: str = "n") -> DataFrame:
    """One output row per input row: ``carry`` columns, ``key`` and the key's
    running count ``out`` including that row.  State: one counter per key."""
    fields = [stream.schema[c] for c in carry if c != key] + [stream.schema[key], StructField(out, LongType())]
    schema = StructType(fields)
    columns = [f.name for f in fields]
    sort_by = list(order)

    def update(key_value: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(
            sort_by, kind="mergesort", ignore_index=True)
        before = state.get[0] if state.exists else 0
        rows[out] = before + pd.RangeIndex(1, len(rows) + 1)
        state.update((int(before + len(rows)),))
        yield rows[columns]

    ship_to_executors(stream.sparkSession)
    return stream.groupBy(key).applyInPandasWithState(
        update, schema, _COUNT_STATE, "append", GroupStateTimeout.NoTimeout)


def count_window_firings(stream: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                         size: int, slide: int) -> DataFrame:
    """Count windows of unit weights: on every ``slide``-th row of a key, emit
    ``i`` (its number within the key) and ``n = min(i, size)``.  The count is
    the only state a unit-weight window needs."""
    fields = ([stream.schema[c] for c in carry if c != key]
              + [stream.schema[key], StructField("i", LongType()), StructField("n", LongType())])
    schema = StructType(fields)
    columns = [f.name for f in fields]
    sort_by = list(order)

    def update(key_value: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(
            sort_by, kind="mergesort", ignore_index=True)
        before = state.get[0] if state.exists else 0
        rows["i"] = before + pd.RangeIndex(1, len(rows) + 1)
        state.update((int(before + len(rows)),))
        fired = rows[rows["i"] % slide == 0].copy()
        fired["n"] = fired["i"].clip(upper=size)
        yield fired[columns]

    ship_to_executors(stream.sparkSession)
    return stream.groupBy(key).applyInPandasWithState(
        update, schema, _COUNT_STATE, "append", GroupStateTimeout.NoTimeout)
