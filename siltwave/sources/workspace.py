"""Scratch locations for lineage cuts, stream checkpoints and job outputs.

They live under the folder the session names in ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Each call gets a new folder, so
nothing is ever cleared or reused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the work root (not created yet)."""
    return f"{work_root(spark)}/siltwave/{purpose}/{uuid.uuid4().hex}"
