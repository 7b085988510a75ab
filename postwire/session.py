"""Session settings and shared working folders.

Jobs that write tables, checkpoints or quarantines put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh folder of its own (as in tests); a cluster
session without it is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on: UTC times, AQE on."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if absent."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so that job outputs survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/postwire/{job}-{uuid.uuid4().hex[:12]}"
