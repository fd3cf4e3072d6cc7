"""Validation of saved ``KEY<TAB>COUNT`` lines.

A valid line is a key (any characters but TAB, possibly empty), exactly one
TAB, then one or more ASCII digits whose value fits a signed 64-bit integer.
Checks run in a fixed order so that every invalid line gets one reason:
``no_tab``, ``extra_tab``, ``empty_count``, ``bad_count``, ``too_large``.
All of it is column arithmetic on the line; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MAX_DIGITS = "9223372036854775807"  # largest signed 64-bit integer, in decimal


def _tabs(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit("\t"), F.lit("")))


def reject_reason(line: Column) -> Column:
    """Why a saved count line is malformed, or null when it is valid."""
    tabs = _tabs(line)
    after = F.substring_index(line, "\t", -1)
    digits = F.regexp_replace(after, "^0+", "")
    too_large = (F.length(digits) > len(LONG_MAX_DIGITS)) | (
        (F.length(digits) == len(LONG_MAX_DIGITS)) & (digits > F.lit(LONG_MAX_DIGITS))
    )
    return (
        F.when(tabs == 0, "no_tab")
        .when(tabs > 1, "extra_tab")
        .when(after == "", "empty_count")
        .when(~after.rlike(r"\A[0-9]+\z"), "bad_count")
        .when(too_large, "too_large")
    )


def parse_count_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``key``, ``cnt`` (bigint, null when invalid) and ``reason`` (null when valid)."""
    col = F.col(line)
    reason = reject_reason(col)
    return df.select(
        "*",
        F.when(reason.isNull(), F.substring_index(col, "\t", 1)).alias("key"),
        F.when(reason.isNull(), F.substring_index(col, "\t", -1).try_cast("long")).alias("cnt"),
        reason.alias("reason"),
    )


def valid_entries(df: DataFrame, line: str = "line") -> DataFrame:
    """Only the valid lines, with ``key`` and ``cnt``."""
    return parse_count_lines(df, line).where(F.col("reason").isNull()).drop("reason")


def rejected_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Only the invalid lines, with their ``reason``."""
    return parse_count_lines(df, line).where(F.col("reason").isNotNull()).drop("key", "cnt")
