"""Write-once folders for results that a retried job may write again.

A job that can be replayed (a micro-batch after a restart, an upsert after a
stop) writes each attempt to a new folder ``<base>/attempt=<id>`` and never
touches earlier attempts.  An attempt is complete once Spark has written its
``_SUCCESS`` marker; readers use the first complete attempt in name order.
Replays are deterministic, so any complete attempt holds the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def write_attempt(df: DataFrame, base: str) -> str:
    """Writes ``df`` as Parquet to a new attempt folder below ``base``; returns its path."""
    path = f"{base.rstrip('/')}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """The first complete attempt folder below ``base``, or None."""
    fs, jvm = _fs(spark, base)
    root = jvm.org.apache.hadoop.fs.Path(base)
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("attempt=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(status.getPath().toString())
    return sorted(done)[0] if done else None


def list_children(spark: SparkSession, base: str, prefix: str) -> list[tuple[str, str]]:
    """``(name, path)`` of the folders directly below ``base`` whose name starts with ``prefix``."""
    fs, jvm = _fs(spark, base)
    root = jvm.org.apache.hadoop.fs.Path(base)
    if not fs.exists(root):
        return []
    return sorted(
        (s.getPath().getName(), s.getPath().toString())
        for s in fs.listStatus(root)
        if s.getPath().getName().startswith(prefix)
    )


def newest_attempt(spark: SparkSession, base: str, key: str, below: int | None = None) -> DataFrame | None:
    """The complete attempt of the highest ``<base>/<key>=<n>``, or None; no other folder is read.

    With ``below``, only folders with ``n < below`` count.
    """
    numbered = [(int(name.split("=", 1)[1]), path) for name, path in list_children(spark, base, key + "=")]
    for n, path in sorted(numbered, reverse=True):
        if below is None or n < below:
            done = complete_attempt(spark, path)
            if done is not None:
                return spark.read.parquet(done)
    return None


def read_keyed_attempts(spark: SparkSession, base: str, key: str, schema: str) -> DataFrame:
    """One complete attempt of every ``<base>/<key>=<n>`` folder as one table, with ``key`` as a column."""
    found = [complete_attempt(spark, path) for _, path in list_children(spark, base, key + "=")]
    done = [path for path in found if path is not None]
    if not done:
        return spark.createDataFrame([], f"{schema}, {key} bigint")
    # Both folder names, <key>=<n> and attempt=<id>, come back as columns.
    reader = spark.read.schema(f"{schema}, {key} bigint, attempt string").option("basePath", base)
    return reader.parquet(*done).drop("attempt")
