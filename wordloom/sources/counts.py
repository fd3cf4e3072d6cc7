"""Count files: ``KEY<TAB>COUNT``, ranked ``COUNT<TAB>KEY``, ``(KEY,COUNT)`` tuples
and ``KEY<TAB>{n=c, ...}`` stripes.

Key-ordered outputs are sorted with ``orderBy`` (a range-partitioned sort), so
every part file is in key order and part files follow each other in order.
Ranked outputs are small (top-n) and written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import ranked_line, stripe_text, tab_line, tuple_line
from wordloom.operators.saved_counts import parse_count_lines
from wordloom.sources.files import ERROR_IF_EXISTS, OVERWRITE, read_lines, write_lines


def write_counts(counts: DataFrame, path: str, key: str, cnt: str = "cnt", mode: str = ERROR_IF_EXISTS) -> None:
    """``KEY<TAB>COUNT`` lines ordered by key; refuses an existing folder by default."""
    write_lines(counts.orderBy(key), tab_line(F.col(key), F.col(cnt)), path, mode)


def write_ranked(ranked: DataFrame, path: str, key: str, cnt: str = "cnt", mode: str = OVERWRITE) -> None:
    """``COUNT<TAB>KEY`` lines, highest count first; replaces old output by default."""
    ordered = ranked.orderBy(F.col(cnt).desc(), F.col(key).desc()).coalesce(1)
    write_lines(ordered, ranked_line(F.col(cnt), F.col(key)), path, mode)


def write_tuples(
    df: DataFrame, path: str, key: str, cnt: str = "cnt", by_count: bool = False, mode: str = ERROR_IF_EXISTS
) -> None:
    """``(KEY,COUNT)`` lines, by key or (``by_count``) highest count first."""
    ordered = df.orderBy(F.col(cnt).desc(), F.col(key)) if by_count else df.orderBy(key)
    write_lines(ordered, tuple_line(F.col(key), F.col(cnt)), path, mode)


def write_stripes(stripes: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """``TOKEN<TAB>{n1=c1, n2=c2}`` lines ordered by token, neighbours in code-point order."""
    line = F.concat(F.col("token"), F.lit("\t"), stripe_text(F.col("stripe")))
    write_lines(stripes.orderBy("token"), line, path, mode)


def read_counts(spark: SparkSession, path) -> DataFrame:
    """``(key, cnt, reason)`` of saved ``KEY<TAB>COUNT`` lines; ``reason`` is null for valid lines."""
    return parse_count_lines(read_lines(spark, path).withColumnRenamed("value", "line"))


def read_ranked(spark: SparkSession, path) -> DataFrame:
    """``(cnt, key)`` of saved ``COUNT<TAB>KEY`` lines."""
    raw = read_lines(spark, path)
    return raw.select(
        F.substring_index("value", "\t", 1).cast("long").alias("cnt"),
        F.regexp_extract("value", r"\A[0-9]+\t(.*)\z", 1).alias("key"),
    )


def read_tuples(spark: SparkSession, path) -> DataFrame:
    """``(key, cnt)`` of saved ``(KEY,COUNT)`` lines (the key may hold commas)."""
    raw = read_lines(spark, path)
    pattern = r"\A\((.*),([0-9]+)\)\z"
    return raw.select(
        F.regexp_extract("value", pattern, 1).alias("key"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("cnt"),
    )
