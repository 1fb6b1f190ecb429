"""Session-level helpers: shared scratch location and unique names.

Scratch data (stream checkpoints, lineage cuts) lives below the folder the
cluster names in ``spark.checkpoint.dir``. Only where that setting is absent,
as in a local test session, does the library pick a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = tempfile.mkdtemp(prefix="histload-")
        sc.setCheckpointDir(path)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared scratch folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/histload/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A table name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
