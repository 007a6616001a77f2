"""Session helpers: a configured SparkSession and shared storage locations.

Jobs that cut lineage or store tables write below the folder named by
``spark.checkpoint.dir`` (a shared file system on a cluster).  Only when that
setting is missing and Spark runs in local mode do we create a private folder,
which is what tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lakegate") -> SparkSession:
    """A session with UTC time, AQE on and the UI off."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakegate jobs")
    local = tempfile.mkdtemp(prefix="lakegate-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas functions), once per context.

    Only in local mode: on a cluster the package is deployed with the job (``--py-files`` or
    an installed wheel), so nothing is built in a machine-local folder there.
    """
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="lakegate-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "lakegate"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/lakegate/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (never a local one): survives executor loss and cuts long plans."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side file listing works in local mode."""
    return path[5:] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
