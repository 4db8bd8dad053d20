"""Session settings and the shared working folder.

Jobs that write intermediate or final files put them under the folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and they survive executor loss.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen readings, join buffers, running counts) grows with the data: keep it in
    # RocksDB on local disk, checkpointed, rather than in executor memory.
    STATE_STORE: ROCKSDB,
    # Checkpoint files of intermediates are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "weir", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times are epoch based and reported in UTC; the session time zone must agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session's own setting is."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh local folder is created and registered;
    on a cluster the setting is required, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            # Named in the session only: register it so that checkpoint() can write there.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="weir-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{work_root(spark)}/weir/{label}/{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of pieces a data-sized stage is cut into: the configured shuffle partitions."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        n = int(value) if value else spark.sparkContext.defaultParallelism
    except ValueError:
        n = spark.sparkContext.defaultParallelism
    return max(1, n)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for APIs that want a plain local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store), via Hadoop's API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, on any file system Spark can read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in found]


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame over those files.

    Used where several branches of a plan read the same expensive intermediate: they then read
    the files instead of recomputing its scans and shuffles. Survives executor loss (the files are
    in the shared folder, not on executors).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
