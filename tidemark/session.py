"""Session settings and the shared working folder.

Jobs that land output (streaming sinks, checkpoints, lineage cuts) write under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting names
shared storage; it is read from the session and never overridden.  Only when
it is unset (a local session, a test) does :func:`work_dir` pick a fresh
folder of its own and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs assume: UTC, AQE, Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering a local one if none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
                "checkpoints and landed output"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    file_system, target = _located(spark, path)
    file_system.mkdirs(target)
    return path


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, whichever storage that is, and the path on it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``."""
    file_system, target = _located(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    file_system, target = _located(spark, path)
    return file_system.exists(target) and file_system.getFileStatus(target).isFile()
