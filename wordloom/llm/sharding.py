"""Placement of rows in shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone.  The key seeds a
sequence of pseudo-random jumps over the shard numbers, the same for every number of
shards; the last jump inside the range names the shard.  Appending a shard therefore
moves only the rows whose next jump lands on it.  No table of ring positions exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key.  A null key has a shard like any other."""

    def jump(state: Column, step: Column) -> Column:
        # The next jump is the shard after the present one, divided by a uniform number in (0, 1].
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        later = F.least(F.floor((state["next"] + 1) / uniform), F.lit(shards).cast("long"))
        moved = F.struct(state["next"].alias("shard"), later.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(0), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda s: s["shard"]).cast("int")


def place(docs: DataFrame, key: str, shards: int, order: list[str] | None = None) -> DataFrame:
    """Adds ``shard``, ``slot`` (0, 1, ... without gaps in each shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard once one more shard is appended.  Slots follow a
    hash of the row's ``order`` columns (default: the key); each shard is numbered in
    ``PARTS`` separate parts whose offsets come from their sizes, so no task numbers a
    whole shard.  Equal rows get different slots.  Columns of these names are replaced.
    """
    order = order or [key]
    placed = docs.withColumns(
        {
            "shard": jump_shard(F.col(key), shards),
            "grown_shard": jump_shard(F.col(key), shards + 1),
            "_part": F.pmod(F.xxhash64(*order, F.lit(1)), F.lit(PARTS)).cast("int"),
        }
    )
    part = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_part").count()
    offsets = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(part), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_part").orderBy(*order)
    return (
        placed.withColumn("_row", F.row_number().over(within))
        .join(offsets, ["shard", "_part"])
        .withColumn("slot", F.col("_offset") + F.col("_row") - 1)
        .drop("_part", "_offset", "_row")
    )
