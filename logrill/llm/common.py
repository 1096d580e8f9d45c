"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logrill.session import checkpoint_root

# Words are runs of characters other than blank, tab, line feed, vertical tab,
# form feed and carriage return: what ``bytes.split()`` yields on UTF-8 text.
BLANKS = r"[\x20\x09-\x0D]"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.  Spark
    deletes them with the last reference when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def words_of(text: Column) -> Column:
    """The words of a text as an array of strings; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANKS}+"), "")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group of equal keys is cut.

    Yields tables of about ``rows`` rows; only a single larger group makes a
    larger table.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        last = [table[k][-1].as_py() for k in keys]
        start = _first_of_last(table, keys, last)
        if start:
            yield table.slice(0, start)
            table = table.slice(start)
        held, count = table.to_batches(), table.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _first_of_last(table: pa.Table, keys: list[str], last: list) -> int:
    """Position of the first row whose keys equal those of the last row."""
    low, high = 0, table.num_rows - 1
    while low < high:
        middle = (low + high) // 2
        if [table[k][middle].as_py() for k in keys] == last:
            high = middle
        else:
            low = middle + 1
    return low
