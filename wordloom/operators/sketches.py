"""Count-min sketches and distinct-count sketches as DataFrame operations.

The count-min sketch has ``depth`` rows of ``width`` counters.  A key adds
one to counter ``xxhash64(key, r) mod width`` of every row ``r``, and its
estimate is the least of its ``depth`` counters: never below the true count,
and above it by at most ``e / width * N`` with probability at least
``1 - exp(-depth)`` per key (N = number of counted items).

Building the sketch is an aggregation on ``(row, bucket)``: each task's
partial aggregate holds at most ``depth * width`` groups whatever the
vocabulary, so memory and shuffle are bounded by the sketch size.  The final
sketch is folded into ``depth`` dense arrays and used as a scalar subquery,
a constant of known size (``depth * width`` longs), so estimating is a pair
of array lookups per key inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 15
DEFAULT_DEPTH = 8


def bucket(key: Column, row: Column, width: int) -> Column:
    """0-based counter of ``key`` in sketch row ``row``."""
    return F.pmod(F.xxhash64(key, row), F.lit(width)).cast("int")


def _cells(keys: DataFrame, key: str, width: int, depth: int) -> DataFrame:
    """``(_r, _b, _c)``: the non-zero counters of the sketch."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_r")
    cells = keys.select(F.col(key).alias("_k"), rows).select("_r", bucket(F.col("_k"), F.col("_r"), width).alias("_b"))
    return cells.groupBy("_r", "_b").agg(F.count(F.lit(1)).alias("_c"))


def count_min_sketch(keys: DataFrame, key: str, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> Column:
    """Scalar column: ``array<array<bigint>>``, the sketch of ``key`` over the rows of ``keys``."""
    counts = _cells(keys, key, width, depth)
    # Every counter, zero included, so that each row folds into a dense array.
    grid = keys.sparkSession.range(depth * width).select(
        (F.col("id") / width).cast("int").alias("_r"), (F.col("id") % width).cast("int").alias("_b"),
        F.lit(0).cast("long").alias("_c"),
    )
    full = counts.unionByName(grid).groupBy("_r", "_b").agg(F.sum("_c").alias("_c"))
    per_row = full.groupBy("_r").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_b", "_c"))), lambda e: e["_c"]).alias("_a")
    )
    folded = per_row.agg(F.transform(F.sort_array(F.collect_list(F.struct("_r", "_a"))), lambda e: e["_a"]).alias("s"))
    return folded.scalar()


def estimate(sketch: Column, key: Column, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> Column:
    """The sketch's estimate for ``key``: the least of its counters (0 for an empty sketch)."""
    cells = [F.get(F.get(sketch, r), bucket(key, F.lit(r), width)) for r in range(depth)]
    return F.coalesce(F.least(*cells), F.lit(0).cast("long"))


def item_count(keys: DataFrame, key: str, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> Column:
    """N, the number of items a sketch of ``keys`` counts (the sum of its first row), as a scalar column.

    Built from the same counter aggregate as ``count_min_sketch``, so a plan
    using both reads the input once for them.
    """
    return _cells(keys, key, width, depth).where(F.col("_r") == 0).select(F.sum("_c")).scalar()
