"""Session set-up and the shared work folder.

Jobs that land files (archives, checkpoints, stand-in stores) write below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so a lost executor never takes job state with it.  Only when the
setting is absent (a local session in a test) is a private folder created.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and parse rules for JSON objects with repeated field names (the
# last occurrence wins).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "logrill",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_parse_settings(spark: SparkSession) -> None:
    """Repeated JSON field names resolve to the last occurrence."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def ensure_stream_settings(spark: SparkSession) -> None:
    """On plain disks, streams keep their progress through Hadoop's ``FileSystem``.

    A micro-batch writes several small progress files.  Spark's default way to
    write them starts shell commands for each file on a disk without Hadoop's native
    library, which takes longer than a small micro-batch itself.  Both ways write a
    file aside and then rename it.  Other storage, and a choice already made, stay as
    they are."""
    storage = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:"
    if storage.startswith("file:") and not spark.conf.get(_FILE_MANAGER, None):
        spark.conf.set(_FILE_MANAGER, _PLAIN_FILE_MANAGER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  If the session has none (a local run),
    a private folder is created and registered, so ``DataFrame.checkpoint()``
    works the same way in both settings.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        registered = sc.getCheckpointDir()
        if registered:
            root = registered.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logrill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def shared_files(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder, for tasks that write files there
    themselves; ``folder`` is an absolute path or a URI such as ``hdfs://...``."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read
    it back.  Cuts the lineage: later branches of a plan read the table instead
    of recomputing ``df``, and a lost executor loses nothing.  The table stays
    until the shared folder is cleaned."""
    folder = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(f"{folder}/table")
    return df.sparkSession.read.parquet(f"{folder}/table")


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable in local Python workers (pandas state
    functions and partition writers run there).  The package is zipped once
    per application into the work folder and added with ``addPyFile``.  On a
    cluster the package is installed on the executors, so nothing is shipped."""
    sc = spark.sparkContext
    if getattr(sc, "_logrill_shipped", False) or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles")
    archive = shutil.make_archive(os.path.join(target.replace("file:", "", 1), "logrill"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    sc._logrill_shipped = True


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used as the default number of scan blocks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
