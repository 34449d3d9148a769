"""Spark session settings and the shared work folder.

Every job runs on one ``SparkSession``. Intermediate tables (the clean post
table, the split, the vocabulary, fitted models) are written under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that they
survive lost executors and cut long lineages.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting), and the
# RocksDB state store so streaming state can exceed executor memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "textsignal",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    On a cluster ``spark.checkpoint.dir`` must be set to a shared file
    system. In local mode only, a private folder is made when it is unset.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="textsignal-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from one input folder.

    It lives under the checkpoint folder and is keyed by the input path and by
    the names, sizes and change times of its tables. Jobs over the same inputs
    reuse each other's stored tables; changed inputs start a new folder.
    """
    override = spark.conf.get("spark.textsignal.workDir", None)
    if not override:
        # The context's checkpoint folder carries a per-application id; the
        # configured shared folder does not, so a restarted application
        # finds the tables an earlier one stored.
        fallback = checkpoint_dir(spark)
        override = os.path.join(spark.conf.get("spark.checkpoint.dir", None) or fallback,
                                "textsignal")
    base = override
    key = hashlib.sha1(input_state(spark, data_dir).encode()).hexdigest()[:12]
    return os.path.join(base, key)


def input_state(spark: SparkSession, data_dir: str) -> str:
    """The full input path with each table's name, size, file count and change time."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = []
    for table in store.listStatus(path):
        held = store.getContentSummary(table.getPath())
        tables.append((table.getPath().getName(), held.getLength(), held.getFileCount(), table.getModificationTime()))
    return f"{store.makeQualified(path)} {sorted(tables)}"


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    Arrow-batched UDFs and ``mapInPandas`` jobs run package code on the
    executors. The package is zipped once per application and added with
    ``addPyFile``, which copies it to every executor; set
    ``spark.textsignal.shipPackage=false`` when it is installed there already.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    if spark.conf.get("spark.textsignal.shipPackage", "true").lower() == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="textsignal-code-")
    archive = shutil.make_archive(os.path.join(out, "textsignal"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="textsignal")
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)
