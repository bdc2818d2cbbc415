"""Session construction and the shared work folder.

Jobs that write (lake refreshes, saved models, streaming checkpoints) place
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which must be visible to every executor.  A caller may point the lake
elsewhere with the ``touchback.lake.root`` session setting.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "touchback.lake.root"

# Settings every job relies on: UTC for timestamp arithmetic, AQE for runtime
# re-planning (coalescing, skew splits, broadcast demotion) and the Spark UI off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Saved pages are 10-60 kB each; keep Arrow batches to the page parser small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(app_name: str = "touchback", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); a local-mode session
    without one, where driver and executors share the machine, gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a path every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lake_root(spark: SparkSession) -> str:
    """Root of the lake tables: ``touchback.lake.root`` or ``<spark.checkpoint.dir>/lake``.

    Spark gives every session a checkpoint folder of its own below the configured one; the lake
    stands beside those, so later sessions find the tables, models and logs of earlier ones.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return root.rstrip("/") if root else f"{shared.rstrip('/')}/lake"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def keyed_path(spark: SparkSession, name: str, key: str) -> str:
    """A stable folder under the lake root for table ``name`` built from ``key`` (a data root).

    Reruns on the same data find the same folder (so a refresh replaces it and
    a write-once table is skipped); different data never share one.
    """
    digest = hashlib.md5(key.rstrip("/").encode()).hexdigest()[:12]
    return f"{lake_root(spark)}/{name}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
