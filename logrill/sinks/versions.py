"""Tables whose partitions are replaced whole and all at once.

A write makes a new folder ``version=N`` with the new contents of the
partitions it touches.  The folder counts from the moment when Spark marks it
complete, as the last step of the write, so a reader sees either all of a write
or nothing of it, and a job that stops midway changes nothing.  Each partition
is read from the newest complete version that has it.  Nothing is deleted:
older versions stay readable for jobs that began before.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

DONE = "_SUCCESS"


class VersionedTable:
    """Partitions by ``partition``, a text column, below ``path``.

    ``side`` tables, such as how far an input has been read, belong to one
    version each and appear together with it.
    """

    def __init__(self, path: str, schema: StructType | str, partition: str, form: str = "parquet", **options: str):
        self.path, self.partition, self.form, self.options = path.rstrip("/"), partition, form, options
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = StructType([f for f in schema if f.name != partition]).add(partition, StringType())

    def _list(self, spark: SparkSession, pattern: str) -> list[str]:
        """Paths below the table's own that match ``pattern``, relative to it."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        depth = pattern.count("/") + 1
        return ["/".join(status.getPath().toString().rsplit("/", depth)[1:]) for status in found]

    def versions(self, spark: SparkSession) -> list[int]:
        """The complete versions, newest first."""
        return sorted((int(path.split("/")[0].split("=")[1]) for path in self._list(spark, f"version=*/{DONE}")),
                      reverse=True)

    def partitions(self, spark: SparkSession) -> dict[str, str]:
        """Folder of each partition, by its value."""
        newest: dict[str, str] = {}
        for version in self.versions(spark):
            for path in self._list(spark, f"version={version}/{self.partition}=*"):
                newest.setdefault(unquote(path.split("=", 2)[2]), path)
        return newest

    def read(self, spark: SparkSession, only: set[str] | None = None) -> DataFrame:
        """All rows, or those of the partitions named in ``only``."""
        folders = [f"{self.path}/{path}" for name, path in self.partitions(spark).items() if only is None or name in only]
        if not folders:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.format(self.form).options(basePath=self.path, **self.options).schema(
            StructType([*self.schema]).add("version", StringType()))
        return reader.load(folders).drop("version")

    def replace(self, rows: DataFrame, side: dict[str, DataFrame] | None = None) -> None:
        """Give every partition that occurs in ``rows`` these rows as its new contents."""
        # Above the numbers of writes that stopped midway, too.
        begun = self._list(rows.sparkSession, "version=*") + self._list(rows.sparkSession, "side/*/version=*")
        version = max((int(path.rsplit("=", 1)[1]) for path in begun), default=0) + 1
        for name, table in (side or {}).items():
            table.write.mode("overwrite").parquet(f"{self.path}/side/{name}/version={version}")
        rows.select(*self.schema.names).write.format(self.form).options(**self.options).mode("overwrite") \
            .partitionBy(self.partition).save(f"{self.path}/version={version}")

    def side(self, spark: SparkSession, name: str, every: bool = False) -> DataFrame | None:
        """A side table of the newest version, or of ``every`` version; None if there is none."""
        versions = {f"side/{name}/version={version}" for version in self.versions(spark)[:None if every else 1]}
        folders = [f"{self.path}/{path}" for path in self._list(spark, f"side/{name}/version=*") if path in versions]
        return spark.read.parquet(*folders) if folders else None


def partition_of(key: str, many: int) -> Column:
    """One of ``many`` partitions, by a hash of the key."""
    return F.pmod(F.xxhash64(key), F.lit(many)).cast("string")


def upsert(table: VersionedTable, rows: DataFrame, keys: Sequence[str], order: str, smallest: bool = False) -> None:
    """Insert rows with new keys and replace those of smaller ``order``, or of larger if the ``smallest`` stays.

    Keys are not NULL.  Only partitions with such rows are written; without any,
    the table keeps its version.  A key that holds much of ``rows`` is reduced
    before it is shuffled.
    """
    spark = rows.sparkSession
    others = F.struct(*[c for c in table.schema.names if c not in keys])
    best = rows.groupBy(*keys).agg((F.min_by if smallest else F.max_by)(others, order).alias("row")).select(*keys, "row.*")
    known = table.read(spark).select(*keys, F.col(order).alias("_known"))
    beats = F.col(order) < F.col("_known") if smallest else F.col(order) > F.col("_known")
    news = best.join(known, list(keys), "left").where(F.col("_known").isNull() | beats).drop("_known").persist()
    touched = {row[0] for row in news.select(table.partition).distinct().collect()}
    if touched:
        rest = table.read(spark, only=touched).join(news.select(*keys), list(keys), "left_anti")
        table.replace(rest.unionByName(news))
    news.unpersist()
