"""Word counts with their past: a table that grows by one day at a time.

Each day adds a folder ``day=<date>.<id>`` with what it counted and nothing else.  The
counts after any day are sums over the days up to it.  ``compact`` gathers all days in a
folder ``upto=<date>.<id>``, which then stands for them.

A day's folder counts once Spark has written its ``_SUCCESS`` marker, a compacted one once
the list of its days is complete, so a job may stop anywhere and start again.  A table has
one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.sources.attempts import list_children
from wordloom.sources.files import path_exists

SCHEMA = "token string, day date, n bigint"


def _dated(spark: SparkSession, root: str, kind: str, marker: str) -> list[tuple[dt.date, str]]:
    """The dates and paths of the complete folders ``<kind>=<date>.<id>``; of equal dates, the first."""
    found = {}
    for name, path in list_children(spark, root, kind + "="):
        if path_exists(spark, f"{path}/{marker}"):
            found.setdefault(dt.date.fromisoformat(name.split("=", 1)[1].split(".", 1)[0]), path)
    return sorted(found.items())


class CountHistory:
    """The counts of tokens after each of the days applied so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _folders(self) -> tuple[tuple[dt.date, str] | None, list[tuple[dt.date, str]]]:
        """The newest compacted folder, if any, and the days after it."""
        whole = _dated(self.spark, self.root, "upto", "applied/_SUCCESS")[-1:]
        days = _dated(self.spark, self.root, "day", "_SUCCESS")
        return (whole[0], [d for d in days if d[0] > whole[0][0]]) if whole else (None, days)

    def days(self) -> list[dt.date]:
        """The days applied so far, in order."""
        whole, later = self._folders()
        past = [r.day for r in self.spark.read.parquet(f"{whole[1]}/applied").collect()] if whole else []
        return sorted(past) + [day for day, _ in later]

    def apply(self, day: dt.date, tokens: DataFrame) -> bool:
        """Counts the ``token`` column of a day's rows and adds them; whether the day was new.

        A day applied before changes nothing and isn't computed.  Days come in order.
        """
        known = self.days()
        if day in known:
            return False
        if known and day < known[-1]:
            raise ValueError(f"{day} comes after {known[-1]}, which has been applied already")
        path = f"{self.root}/day={day.isoformat()}.{uuid.uuid4().hex}"
        tokens.groupBy("token").agg(F.lit(day).alias("day"), F.count("*").alias("n")).write.parquet(path)
        self._written.add(path)
        return True

    def _counts(self) -> DataFrame:
        whole, later = self._folders()
        paths = ([f"{whole[1]}/data"] if whole else []) + [path for _, path in later]
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def read(self) -> DataFrame:
        """``(token, valid_from, valid_to, cnt)``: each count with the days from which and before which it held."""
        days = Window.partitionBy("token").orderBy("day")
        return self._counts().select(
            "token", F.col("day").alias("valid_from"), F.lead("day").over(days).alias("valid_to"), F.sum("n").over(days).alias("cnt")
        )

    def after(self, day: dt.date) -> DataFrame:
        """``(token, cnt)`` as they stood at the end of ``day``."""
        return self._counts().where(F.col("day") <= F.lit(day)).groupBy("token").agg(F.sum("n").alias("cnt"))

    def compact(self) -> list[str]:
        """Gathers all days in one folder, sorted by token, and removes what it replaces.

        Only folders that this object wrote are removed.  Others, left by earlier runs, are
        no longer read; their paths are returned for whoever keeps the storage.
        """
        whole, later = self._folders()
        if not later:
            return []
        days, last = self.days(), later[-1][0]
        path = f"{self.root}/upto={last.isoformat()}.{uuid.uuid4().hex}"
        self._counts().repartitionByRange("token").sortWithinPartitions("token", "day").write.parquet(f"{path}/data")
        self.spark.createDataFrame([(day,) for day in days], "day date").coalesce(1).write.parquet(f"{path}/applied")
        replaced = [folder for _, folder in ([whole] if whole else []) + later]
        self._written.add(path)
        return [folder for folder in replaced if not self._remove(folder)]

    def _remove(self, folder: str) -> bool:
        mine = next((path for path in self._written if path.rsplit("/", 1)[1] == folder.rsplit("/", 1)[1]), None)
        if mine is None:
            return False
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(mine)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(mine)
        return True
