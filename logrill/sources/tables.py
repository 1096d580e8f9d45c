"""Parquet tables in a folder, one file or directory per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; later selects prune the scan."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before CPU-heavy per-row work.

    A large input already arrives in many splits and passes through
    unchanged; an input stored in fewer than half as many splits as the
    application has cores (a file with few row groups) is redistributed by a
    hash of its columns, so parsing uses every core.  Hashing needs no sort
    and gives the same partitions when a task is retried.  Streams pass
    through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, *[F.col(c) for c in df.columns])
