"""Frequency tables, thresholds and rankings.

Counting is ``groupBy(...).count()``: Spark plans a partial aggregate before
the shuffle (the combiner) and a final one after it, so a hot key is reduced
map-side and never lands whole in one task.  Rankings use ``orderBy().limit()``,
planned as ``TakeOrderedAndProject`` (local top-n per task, then a global
merge), and per-group rankings use ``row_number() <= n``, for which Spark adds
a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text whose tokens or pairs one task counts where nearly all of them differ.
PART_BYTES = 4 << 20


def parts_of(lines: DataFrame) -> int:
    """How many parts of about ``PART_BYTES`` of text the lines make.

    Keys that hardly repeat fill a task's memory with one entry for each row.  Dealt into this
    many parts, a larger corpus makes more tasks, not larger ones.
    """
    return 1 + (lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0) // PART_BYTES


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """One row per distinct key with its number of rows, as ``bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, *keys: str, value: str = "cnt", name: str = "cnt") -> DataFrame:
    """One row per distinct key with the sum of ``value``."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def having_min_count(counts: DataFrame, n: int, cnt: str = "cnt") -> DataFrame:
    """Rows whose final count is at least ``n``."""
    return counts.where(F.col(cnt) >= F.lit(n))


def having_exact_count(counts: DataFrame, n: int, cnt: str = "cnt") -> DataFrame:
    """Rows whose final count is exactly ``n``."""
    return counts.where(F.col(cnt) == F.lit(n))


def top_k(counts: DataFrame, n: int, key: str, cnt: str = "cnt") -> DataFrame:
    """The ``n`` rows with the highest counts, ties broken by key ascending."""
    return counts.orderBy(F.col(cnt).desc(), F.col(key).asc()).limit(n)


def top_distinct_counts(counts: DataFrame, n: int, key: str, cnt: str = "cnt") -> DataFrame:
    """The ``n`` highest distinct counts, each with the greatest key having it.

    Columns ``(cnt, key)``.  Ties between keys are resolved by the code-point
    order of the key, independent of partitioning.
    """
    per_count = counts.groupBy(cnt).agg(F.max(key).alias(key))
    return per_count.orderBy(F.col(cnt).desc()).limit(n).select(cnt, key)


def top_k_per_group(counts: DataFrame, group: list[str], n: int, key: str, cnt: str = "cnt") -> DataFrame:
    """Per group, the ``n`` rows with the highest counts, ties by key ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(cnt).desc(), F.col(key).asc())
    ranked = counts.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def top_distinct_counts_per_group(
    counts: DataFrame, group: list[str], n: int, key: str, cnt: str = "cnt"
) -> DataFrame:
    """Per group, the ``n`` highest distinct counts with the greatest key of each."""
    per_count = counts.groupBy(*group, cnt).agg(F.max(key).alias(key))
    w = Window.partitionBy(*group).orderBy(F.col(cnt).desc())
    ranked = per_count.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).drop("_rank")
