"""Loading the Parquet tables a job reads, and the shared working folder.

``load_table`` reads ``<root>/<name>.parquet`` with the scan's own splits; no row is
moved just to be read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, name + ".parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Jobs that must cut lineage, keep state or stage output write below it, never
    to a machine-local folder.  Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set: a shared folder is needed for this job")
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "wordloom", purpose, uuid.uuid4().hex)
