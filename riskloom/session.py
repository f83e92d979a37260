"""Spark session construction and the shared checkpoint location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE is on so shuffle partitions coalesce and skewed joins split at run
    time.  On a cluster pass a larger ``shuffle_partitions`` (roughly input
    bytes / 128 MB) and set ``spark.checkpoint.dir`` to shared storage.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the cluster's shared storage).  Only
    a local-mode session that names none, as in tests, gets a fresh folder
    under the system temporary directory; on a cluster a folder local to the
    Spark driver would be invisible to executors, so the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="riskloom-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Functions used by pandas UDFs and stateful operators are referenced by
    module name, so executors need the package.  It is zipped on the Spark
    driver and distributed with ``addPyFile``.
    """
    import zipfile

    import riskloom

    sc = spark.sparkContext
    if getattr(sc, "_riskloom_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(riskloom.__file__))
    folder = tempfile.mkdtemp(prefix="riskloom-pkg-")
    path = os.path.join(folder, "riskloom.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._riskloom_shipped = True
