"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.sources.tables import fresh_dir


def connected(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of a link (``a``, ``b``); the smallest id names a component.

    Each round hooks every node's larger neighbours, then its smaller ones, to the
    smallest node it knows of, until only stars are left.  No round gathers a node's
    neighbours in one row; each writes its links to the shared folder.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().write.parquet(
        f"{path}/0"
    )
    step = 0
    while True:
        now = spark.read.parquet(f"{path}/{step}")
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        small.union(low.select("a", "m")).distinct().write.parquet(f"{path}/{step + 1}")
        step += 1
        new = spark.read.parquet(f"{path}/{step}")
        if new.exceptAll(now).isEmpty() and now.exceptAll(new).isEmpty():
            break
    stars = new.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
