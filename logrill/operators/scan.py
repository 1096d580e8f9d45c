"""Ordered scans that stay parallel when one key holds much of the data.

Running totals, watermarks and gap sessions are prefix computations over an
arrival order.  ``Window.partitionBy(key)`` would put every row of a key (or,
without a key, every row) in one task, so a key holding a third of the data
would hold a third of the job.  These scans instead:

1. range-partition the rows by their whole order into equally full blocks and
   store them with their block number, once, in the shared checkpoint folder:
   every branch of the plan and every retried task sees the same blocks;
2. compute the prefix inside each ``(block, key)`` group with a window;
3. aggregate one row per ``(block, key)`` and scan that small table across
   blocks to get what each block inherits from the blocks before it;
4. join the carry back on ``(block, key)``.

The number of blocks is the session's number of shuffle partitions, so small
and large inputs take the same plan.  Stored rows are deleted by Spark once no
result refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``).

Key columns may be NULL (NULL is a group of its own); they are matched through
non-null surrogate columns so the joins stay plain equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from logrill.session import checkpoint_root, shuffle_partitions

_BLOCK = "_blk"


def with_blocks(df: DataFrame, order: Sequence[str], num_blocks: int | None = None) -> DataFrame:
    """``df`` stored with ``_blk``, the contiguous range of ``order`` each row is in."""
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(num_blocks or shuffle_partitions(df.sparkSession), *order)
    return ranged.withColumn(_BLOCK, F.spark_partition_id()).checkpoint()


def _surrogates(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add ``(_kn_i, _kv_i)`` per key: a NULL flag and the value with NULL replaced."""
    names: list[str] = []
    for i, key in enumerate(keys):
        dtype = df.schema[key].dataType.simpleString()
        filler = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        df = (df.withColumn(f"_kv{i}", F.coalesce(F.col(key), filler))
                .withColumn(f"_kn{i}", F.col(key).isNull()))
        names += [f"_kn{i}", f"_kv{i}"]
    return df, names


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_kv", "_kn", "_blk", "_sc_"))])


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "n",
                  num_blocks: int | None = None) -> DataFrame:
    """Add ``out`` = rows of the same key up to and including this one, in ``order``.

    ``order`` must be a total order (unique per row) for the result to be
    deterministic.
    """
    return _running(df, keys, order, F.lit(1).cast("bigint"), out, num_blocks)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                  num_blocks: int | None = None) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over rows of the same key up to and
    including this one, in ``order`` (a keyed rolling reduce by addition)."""
    return _running(df, keys, order, F.col(value), out, num_blocks)


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
             num_blocks: int | None) -> DataFrame:
    keyed, kk = _surrogates(df, keys)
    blocks = with_blocks(keyed, order, num_blocks)
    group = [_BLOCK, *kk]
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*kk).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.groupBy(*group).agg(F.sum(value).alias("_sc_sum")).select(
        *group, F.coalesce(F.sum("_sc_sum").over(before), F.lit(0)).alias("_sc_before"))
    joined = blocks.withColumn("_sc_local", F.sum(value).over(upto)).join(carry, on=group, how="inner")
    return _drop_helpers(joined.withColumn(out, F.col("_sc_local") + F.col("_sc_before")))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                before_row: bool = False, num_blocks: int | None = None) -> DataFrame:
    """Add ``out`` = the largest ``value`` over rows of the same key up to this
    one, which ``before_row`` leaves out."""
    keyed, kk = _surrogates(df, keys)
    blocks = with_blocks(keyed, order, num_blocks)
    group = [_BLOCK, *kk]
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before_row else 0)
    before = Window.partitionBy(*kk).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.groupBy(*group).agg(F.max(value).alias("_sc_max")).select(
        *group, F.max("_sc_max").over(before).alias("_sc_before"))
    joined = blocks.withColumn("_sc_local", F.max(value).over(upto)).join(carry, on=group, how="inner")
    return _drop_helpers(joined.withColumn(out, F.greatest("_sc_local", "_sc_before")))


def prefix_max_before(df: DataFrame, value: str, order: Sequence[str], out: str,
                      num_blocks: int | None = None) -> DataFrame:
    """Add ``out`` = the largest ``value`` over all rows strictly before this one
    in ``order`` (NULL for the first row).  One global order, no key."""
    blocks = with_blocks(df, order, num_blocks)
    earlier = Window.partitionBy(_BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.groupBy(_BLOCK).agg(F.max(value).alias("_sc_bmax")).select(
        _BLOCK, F.max("_sc_bmax").over(Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_sc_carry"))
    joined = blocks.withColumn("_sc_local", F.max(value).over(earlier)).join(carry, on=_BLOCK, how="left")
    return _drop_helpers(joined.withColumn(out, F.greatest("_sc_local", "_sc_carry")))


def gap_sessions(df: DataFrame, keys: Sequence[str], t: str, gap: int,
                 num_blocks: int | None = None) -> DataFrame:
    """Sessions per key: sorted by ``t``, a new session starts when ``t`` exceeds
    the previous value by more than ``gap`` (equal or exactly one gap apart
    share a session).

    Returns ``keys, session_start, session_last, n`` with one row per session.
    Rows of a key at the same time are counted first, so many of them weigh as
    much as one.
    """
    times = df.groupBy(*keys, t).agg(F.count(F.lit(1)).alias("_sc_n"))
    keyed, kk = _surrogates(times, keys)
    blocks = with_blocks(keyed, [t, *kk], num_blocks)
    group = [_BLOCK, *kk]
    in_group = Window.partitionBy(*group).orderBy(t)
    across = Window.partitionBy(*kk).orderBy(_BLOCK)

    # The last time of the same key in the blocks before: the predecessor of a
    # block's first row.
    last_before = (blocks.groupBy(*group).agg(F.max(t).alias("_sc_last"))
                   .select(*group, F.lag("_sc_last").over(across).alias("_sc_prev_block")))
    rows = blocks.join(last_before, on=group, how="inner")
    prev = F.coalesce(F.lag(t).over(in_group), F.col("_sc_prev_block"))
    # Below the range of the type there is no earlier time to reach back to.
    reach = F.try_subtract(F.col(t), F.lit(gap).cast(df.schema[t].dataType))
    starts = prev.isNull() | F.coalesce(prev < reach, F.lit(False))
    rows = rows.withColumn("_sc_starts", F.when(starts, F.col(t)))
    rows = rows.withColumn("_sc_start_in", F.max("_sc_starts").over(
        in_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # A row with no session start in its block continues the last session that
    # started in an earlier block.
    start_before = (rows.groupBy(*group).agg(F.max("_sc_starts").alias("_sc_blk_start"))
                    .select(*group, F.max("_sc_blk_start").over(
                        across.rowsBetween(Window.unboundedPreceding, -1)).alias("_sc_carry")))
    rows = rows.join(start_before, on=group, how="inner")
    rows = rows.withColumn("session_start", F.coalesce("_sc_start_in", "_sc_carry"))
    return (rows.groupBy(*keys, "session_start")
                .agg(F.max(t).alias("session_last"), F.sum("_sc_n").alias("n")))
