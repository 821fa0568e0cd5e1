"""Session settings and the shared work folder.

Jobs that write intermediate tables (the command ledger, streaming state,
batch outputs) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage.  It is read from the session; jobs never
invent a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE coalesces small shuffles and splits
#: skewed join partitions (a hot email or member id), and the session zone is
#: UTC so that timestamps print as the instants they are.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A repeated JSON key is valid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "memberflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session.

    Falls back to the context's RDD checkpoint folder when one was set with
    ``SparkContext.setCheckpointDir``.  A session on this machine alone gets a temporary folder when
    neither is set; on a cluster that would scatter the tables over local disks, so it is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="memberflow-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs that write state")
    return root.rstrip("/")


def has_checkpoint_root(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    return bool(sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir())


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/memberflow/{job}/{uuid.uuid4().hex}"


_SHIPPED: dict[str, str] = {}
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> str:
    """Make ``memberflow`` importable in Python workers (for the jobs that run Python per batch).

    Zips the package next to this file and adds it with ``addPyFile``, once
    per Spark application; Spark distributes the archive to every executor.
    Deployments that install the package on executors, or pass it with
    ``--py-files``, do not need this.  Returns the archive's path.
    """
    with _SHIP_LOCK:
        return _ship_once(spark)


def _ship_once(spark: SparkSession) -> str:

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return _SHIPPED[app]
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="memberflow-pyfiles-"), "memberflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED[app] = archive
    return archive
