"""Spark session settings and the shared working folder.

Jobs that cut lineage (``checkpoint``), keep streaming state or publish
table versions need a folder every executor can reach.  On a cluster that
is ``spark.checkpoint.dir``; it is read from the session and never
replaced.  Only when nothing is configured (a laptop, a test) does
``work_root`` create a private temporary folder and register it.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # SQL functions that rank rows up to an argument trim every partition first, however large it is.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2 ** 31 - 1),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "reelflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and published tables.

    Uses the context's checkpoint folder or ``spark.checkpoint.dir``.  When
    neither is set, a local-mode session (a laptop, a test) gets a temporary
    folder registered as its checkpoint folder; on a cluster the setting is
    required, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_dir(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or "
                           "an object store); reelflow keeps checkpoints, stream state and outputs there")
    local = tempfile.mkdtemp(prefix="reelflow-")
    sc.setCheckpointDir(local)
    return local


def _parent_of_context_dir(path: str) -> str:
    # setCheckpointDir appends a per-application subfolder (a UUID); the
    # shared root is its parent.
    trimmed = path.rstrip("/")
    parent, _, leaf = trimmed.rpartition("/")
    if len(leaf) == 36 and leaf.count("-") == 4 and parent:
        return parent
    return trimmed


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, the shuffle files of a query go as soon as it ends.

    Work that repeats its steps many times and keeps each result in a
    checkpoint would otherwise fill the disks with files that nothing reads.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def batches_by_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, only the number of rows bounds the batches that Python tasks get.

    Spark otherwise measures a batch after every row, which takes longer than
    the work on short vectors.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2 ** 31 - 1))


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return "/".join([work_root(spark).rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    import time
    import uuid
    return scratch_path(spark, "reelflow-runs", job, f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")


class StepTables:
    """Tables that repeated steps hand on, in a folder of their own that goes with this block.

    A table kept under a name replaces the one before, whose files are removed
    once the new ones are written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._root, self._kept = spark, new_run_dir(spark, job), {}
        self._written = 0

    def __enter__(self) -> StepTables:
        return self

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and read it back; what it was computed from may go afterwards."""
        self._written += 1
        path = f"{self._root}/{self._written}"
        table.write.parquet(path)
        if name in self._kept:
            self._remove(self._kept[name])
        self._kept[name] = path
        return self._spark.read.schema(table.schema).parquet(path)

    def _remove(self, path: str) -> None:
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def __exit__(self, *failure: object) -> None:
        self._remove(self._root)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``reelflow`` importable in the Python workers of this application.

    Pandas and Arrow functions run in executor processes, which may not have
    the package installed; the package is zipped once per application on the
    driver and Spark distributes the archive to every executor
    (``addPyFile``).
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="reelflow-pkg-"), "reelflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
