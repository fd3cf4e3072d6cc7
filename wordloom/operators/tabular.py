"""Table statistics: global and cohort means, above-mean filters, imputation.

A global mean is a one-row aggregate used as a scalar subquery
(``DataFrame.scalar()``): Spark computes it with a partial and a final
aggregate and then filters with it as a constant, so no step moves the table
into one partition (a window over ``PARTITION BY <constant>`` would).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(value: Column) -> Column:
    """The mean of non-null values, summed as decimals so that neither order nor count rounds it."""
    return F.avg(value.cast("decimal(38,18)")).cast("double")


def column_mean(df: DataFrame, value: str) -> Column:
    """The mean of ``value`` over non-null rows, as a scalar-subquery column."""
    return df.select(exact_mean(F.col(value)).alias("mean")).scalar()


def filter_above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the table's mean; nulls never qualify."""
    return df.where(F.col(value) > column_mean(df, value))


def with_global_mean(df: DataFrame, value: str, name: str = "mean") -> DataFrame:
    """Every row with the table's mean of ``value`` attached."""
    return df.withColumn(name, column_mean(df, value))


def imputed_value(value: Column, fill, truncate: bool = True) -> Column:
    """``value`` cut toward zero to a whole number (unless not ``truncate``), or ``fill`` when null."""
    v = value.cast("long") if truncate else value
    return F.coalesce(v.cast("double"), F.lit(fill).cast("double"))


def cohort_filter(flag: Column, positive: bool) -> Column:
    """``flag > 0`` for the positive cohort, ``flag < 1`` for the other; null is in neither."""
    return flag > 0 if positive else flag < 1


def verdict(mean_a: Column, mean_b: Column) -> Column:
    """'true' if a > b, 'false' if a < b, 'inconclusive' if equal, null if either is null."""
    return (
        F.when(mean_a.isNull() | mean_b.isNull(), F.lit(None).cast("string"))
        .when(mean_a > mean_b, "true")
        .when(mean_a < mean_b, "false")
        .otherwise("inconclusive")
    )


def compare_cohorts(df: DataFrame, value: Column, flag: Column) -> DataFrame:
    """One row ``(mean_a, mean_b, verdict)`` from a single aggregate over the table."""
    agg = df.agg(
        exact_mean(F.when(cohort_filter(flag, True), value)).alias("mean_a"),
        exact_mean(F.when(cohort_filter(flag, False), value)).alias("mean_b"),
    )
    return agg.select("mean_a", "mean_b", verdict(F.col("mean_a"), F.col("mean_b")).alias("verdict"))
