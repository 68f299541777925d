"""Session construction and the shared scratch location.

Jobs that write intermediate tables (merged facts, trained models, stream progress) put
them under the folder that the cluster names in ``spark.checkpoint.dir``. That setting is
read from the session; a default is only set for local sessions where it is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry") -> SparkSession:
    """A session with the settings the library relies on: UTC, ANSI, adaptive execution."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only for local sessions without it."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint location for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quarry/{name}/{uuid.uuid4().hex}"


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python functions that run in tasks import it by name, and only the driver is sure to have
    it on its path. Spark hands the archive out from the driver.
    """
    sc = spark.sparkContext
    if any(name.startswith("quarry-package-") for name in sc._python_includes):
        return
    with tempfile.NamedTemporaryFile(prefix="quarry-package-", suffix=".zip", delete=False) as file:
        with zipfile.ZipFile(file, "w") as archive:
            for folder, _, names in os.walk(PACKAGE_DIR):
                for name in sorted(names):
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        archive.write(path, os.path.relpath(path, os.path.dirname(PACKAGE_DIR)))
    sc.addPyFile(file.name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))
