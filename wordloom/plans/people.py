"""Questions that count people: survival rates, repeated passengers, predicted survival.

The DuckDB statement of a query over ``passengers`` sits next to it as ``<NAME>_SQL``.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

GROUPS = ["pclass", "sex", "embarked"]


def survival_rates_by_group(passengers: DataFrame) -> DataFrame:
    """Survival by ticket class, sex and port, with every subtotal and the grand total.

    ``grouped_by`` names the columns that form a row's group, which tells a null port
    from a subtotal over ports.  An empty table has its grand total, of 0 rows.
    """
    counts = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("survived").alias("n_labelled"),
        F.count_if(F.col("survived") > 0).alias("n_survived"),
    ]
    grouped = passengers.cube(*GROUPS).agg(*[F.grouping(c).alias(f"_{c}") for c in GROUPS], *counts)
    names = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, c) for c in GROUPS])
    grouped = grouped.withColumn("grouped_by", names).where("grouped_by != ''")
    total = passengers.agg(*counts).withColumn("grouped_by", F.lit(""))
    return grouped.unionByName(total, allowMissingColumns=True).select(
        "grouped_by", *GROUPS, "n_rows", "n_labelled", "n_survived",
        F.try_divide("n_survived", "n_labelled").alias("survival_rate"),
    )


SURVIVAL_RATES_BY_GROUP_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(pclass) = 0 THEN 'pclass' END, CASE WHEN grouping(sex) = 0 THEN 'sex' END,
                 CASE WHEN grouping(embarked) = 0 THEN 'embarked' END) AS grouped_by,
       pclass, sex, embarked, count(*) AS n_rows, count(survived) AS n_labelled,
       count(*) FILTER (survived > 0) AS n_survived,
       count(*) FILTER (survived > 0) / nullif(count(survived), 0) AS survival_rate
FROM passengers GROUP BY CUBE (pclass, sex, embarked)
"""


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in canonical Unicode composition, for which Spark has no function."""
    return text.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def same_name(name: Column) -> Column:
    """A name without what varies between its spellings: accent encoding, case, extra spaces."""
    return F.trim(F.regexp_replace(F.lower(composed(name)), " +", " "))


def passenger_identity(passengers: DataFrame) -> DataFrame:
    """``(passenger_id, person_id, n_rows)``: the person behind each row.

    Rows are one person if their names match and their ages are known and equal; the
    smallest id names the person.  A row without an age is a person of its own.
    """
    rows = passengers.select("passenger_id", same_name(F.col("name")).alias("_name"), "age")
    people = rows.where(F.col("age").isNotNull()).groupBy("_name", "age").agg(
        F.min("passenger_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    return rows.join(people, ["_name", "age"], "left").select(
        "passenger_id",
        F.coalesce("_first", "passenger_id").alias("person_id"),
        F.coalesce("_n", F.lit(1).cast("long")).alias("n_rows"),
    )


PASSENGER_IDENTITY_SQL = """
SELECT passenger_id, CASE WHEN age IS NULL THEN passenger_id ELSE min(passenger_id) OVER person END AS person_id,
       CASE WHEN age IS NULL THEN 1 ELSE count(*) OVER person END AS n_rows
FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS same FROM passengers)
WINDOW person AS (PARTITION BY same, age)
"""

# What the survival model knows of a passenger.
FEATURES = {
    "intercept": "double(1)",
    "female": "double(sex = 'female')",
    "pclass": "double(pclass)",
    "age": "coalesce(age, 23D)",
    "sibsp": "double(sibsp)",
    "parch": "double(parch)",
}


def _features() -> list[Column]:
    return [F.expr(value).alias(name) for name, value in FEATURES.items()]


def _linear(weights: np.ndarray) -> Column:
    return sum((F.col(c) * F.lit(float(w)) for c, w in zip(FEATURES, weights)), F.lit(0.0))


def fit_survival(passengers: DataFrame, path: str, most: int = 100) -> None:
    """Fits survival on sex, class, age and family, and saves the weights as a table at ``path``.

    The weights minimise the logistic loss plus half the sum of their squares, by
    Newton's method with halved steps.  Rows with equal features are counted once, and
    each step is one aggregate over those counts; only its sums reach the driver.
    """
    spark = passengers.sparkSession
    labelled = passengers.where(F.col("survived").isNotNull()).select(
        (F.col("survived") > 0).cast("double").alias("y"), *_features()
    )
    path = path.rstrip("/")
    labelled.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    size = len(FEATURES)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    names = list(FEATURES)

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss at ``weights``, its negative slope and its curvature."""
        z = F.col("z")
        p = 1 / (1 + F.exp(-z))
        rows = counts.withColumn("z", _linear(weights)).withColumn("p", p)
        loss = F.sum(F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - F.col("y") * z)
        slopes = [F.sum(F.col(c) * (F.col("y") - F.col("n") * F.col("p"))) for c in names]
        bends = [F.sum(F.expr("n * p * (1 - p)") * F.col(names[i]) * F.col(names[j])) for i, j in upper]
        sums = np.array([x or 0.0 for x in rows.agg(loss, *slopes, *bends).first()])
        bend = np.eye(size)
        for (i, j), x in zip(upper, sums[1 + size :]):
            bend[i, j] += x
            bend[j, i] = bend[i, j]
        return sums[0] + weights @ weights / 2, sums[1 : 1 + size] - weights, bend

    weights = np.zeros(size)
    loss, slope, bend = measured(weights)
    step = np.linalg.solve(bend, slope)
    for _ in range(most):
        if np.abs(step).max() < 1e-10:
            break
        new = measured(weights + step)
        if new[0] > loss + 1e-12 * abs(loss):
            step = step / 2
            continue
        weights, (loss, slope, bend) = weights + step, new
        step = np.linalg.solve(bend, slope)
    model = [(name, float(w)) for name, w in zip(names, weights)]
    spark.createDataFrame(model, "feature string, weight double").write.parquet(f"{path}/weights")


def predict_survival(passengers: DataFrame, path: str) -> DataFrame:
    """``(passenger_id, p_survived)`` for passengers without a label, by the model saved at ``path``."""
    saved = passengers.sparkSession.read.parquet(path.rstrip("/") + "/weights")
    weights = {r.feature: r.weight for r in saved.collect()}
    rows = passengers.where(F.col("survived").isNull()).select("passenger_id", *_features())
    z = _linear(np.array([weights[c] for c in FEATURES]))
    return rows.select("passenger_id", (1 / (1 + F.exp(-z))).alias("p_survived"))


def survival_prediction_job(passengers: DataFrame, path: str) -> DataFrame:
    """Fits the survival model, saves it at ``path`` and predicts from what was saved."""
    fit_survival(passengers, path)
    return predict_survival(passengers, path)
