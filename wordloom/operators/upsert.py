"""A keyed counts table in a folder, grown by idempotent upserts.

An upsert writes only what it adds, as a new folder ``v=<n>.<id>`` below
``root``: ``data`` has one row for each batch and key, ``applied`` the ids of
the batches.  Reading adds the counts of all versions up.  ``compact`` sums
them into a folder ``all=<n>.<id>``, which then stands for versions 1 to n.

``applied`` is written last, and a folder counts as complete only when its
``applied/_SUCCESS`` marker exists.  A job stopped half-way leaves an
incomplete folder that readers ignore (nothing is ever deleted or
overwritten), and re-applying a recorded batch changes nothing.  A table has
one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _complete(spark: SparkSession, root: str, kind: str) -> list[tuple[int, str]]:
    """``(n, folder)`` of the complete folders ``<kind>=<n>.<id>``, oldest first."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    done = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(kind + "="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "applied/_SUCCESS")
            if fs.exists(marker):
                done.append((int(name.split("=", 1)[1].split(".", 1)[0]), status.getPath().toString()))
    return sorted(done)


class KeyedCounts:
    """A table ``(key, cnt, n_batches)`` keyed by ``key``; batches are named by string ids.

    ``cnt_type`` is the type of the running sums (``bigint`` or a decimal).
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "key", cnt_type: str = "bigint",
                 batches_column: str = "n_batches"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.cnt_type = cnt_type
        self.batches_column = batches_column

    def _parts(self) -> tuple[int, list[str], int]:
        """The newest version, the folders that make up the table, and how many of them are single versions."""
        whole = _complete(self.spark, self.root, "all")[-1:]
        upto = whole[0][0] if whole else 0
        later = [v for v in _complete(self.spark, self.root, "v") if v[0] > upto]
        return (later[-1][0] if later else upto), [folder for _, folder in whole + later], len(later)

    def _read(self, folders: list[str], name: str, schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])

    def version(self) -> int:
        """The newest complete version, 0 for an empty table."""
        return self._parts()[0]

    def loose_versions(self) -> int:
        """Versions written since the table was last compacted."""
        return self._parts()[2]

    def read(self) -> DataFrame:
        """The current table."""
        rows = self._read(self._parts()[1], "data", f"{self.key} string, cnt {self.cnt_type}, {self.batches_column} bigint")
        return rows.groupBy(self.key).agg(
            F.sum("cnt").cast(self.cnt_type).alias("cnt"), F.sum(self.batches_column).alias(self.batches_column)
        )

    def applied(self) -> DataFrame:
        """``(batch)``: ids of the batches merged into the current table."""
        return self._read(self._parts()[1], "applied", "batch string")

    def upsert(self, batches: DataFrame, batch_col: str = "batch") -> int:
        """Adds new batches to the table and returns its version.

        ``batches`` has ``(batch, key, cnt)`` rows, at most one per batch and
        key, and is computed once.  Batches already applied are skipped; the rest
        add their counts to existing keys, insert new keys and add one to
        ``n_batches`` of each key they hold.  Without a new batch the version stays.
        """
        version = self.version()
        folder = f"{self.root}/v={version + 1}.{uuid.uuid4().hex}"
        rows = batches.select(
            F.col(batch_col).cast("string").alias("batch"),
            self.key,
            F.col("cnt").cast(self.cnt_type).alias("cnt"),
            F.lit(1).cast("long").alias(self.batches_column),
        )
        rows.join(self.applied(), "batch", "left_anti").write.mode("errorifexists").parquet(f"{folder}/data")
        new = self._read([folder], "data", "batch string").distinct()
        if new.isEmpty():
            return version
        new.write.mode("errorifexists").parquet(f"{folder}/applied")
        return version + 1

    def compact(self) -> None:
        """Sums all versions into one folder, so that reading costs no more than the table's size."""
        version, folders, loose = self._parts()
        if loose:
            folder = f"{self.root}/all={version}.{uuid.uuid4().hex}"
            self.read().write.mode("errorifexists").parquet(f"{folder}/data")
            self._read(folders, "applied", "batch string").write.mode("errorifexists").parquet(f"{folder}/applied")
