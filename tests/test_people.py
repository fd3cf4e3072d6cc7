"""Survival rates, repeated passengers and the saved survival model on small tables."""

import numpy as np
import pytest

from wordloom.plans import people

SCHEMA = "passenger_id bigint, name string, sex string, age double, survived int, pclass int, sibsp int, parch int, embarked string"


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_rates_have_subtotals_and_a_total(spark):
    # Made-up passengers; one has no port, one no label.
    rows = [(1, "A", "male", 1.0, 1, 1, 0, 0, None), (2, "B", "male", 1.0, None, 1, 0, 0, "S"),
            (3, "C", "female", 1.0, 0, 1, 0, 0, "S")]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in people.survival_rates_by_group(_table(spark, rows)).collect()}
    assert got["", None, None, None] == (3, 2, 1, 0.5)
    assert got["embarked", None, None, None] == (1, 1, 1, 1.0)
    assert got["sex,embarked", None, "male", "S"] == (1, 0, 0, None)
    assert [tuple(r) for r in people.survival_rates_by_group(_table(spark, [])).collect()] == [
        ("", None, None, None, 0, 0, 0, None)
    ]


def test_spellings_of_one_person(spark):
    # Made-up names: composed and decomposed accents, case, spaces; a namesake of unknown age.
    names = ["Dupé, Mr. Jo", " DUPÉ,  Mr. Jo ", "Dupe, Mr. Jo", "Dupé, Mr. Jo"]
    ages = [4.5, 4.5, 4.5, None]
    rows = [(i, n, "male", a, None, 1, 0, 0, "S") for i, (n, a) in enumerate(zip(names, ages), start=1)]
    got = sorted(tuple(r) for r in people.passenger_identity(_table(spark, rows)).collect())
    assert got == [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)]


def test_prediction_is_at_the_minimum(spark, scratch):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        female, pclass, age = int(rng.integers(2)), int(rng.integers(1, 4)), float(rng.integers(1, 70))
        survived = int(rng.random() < 1 / (1 + np.exp(-(1 + 2 * female - pclass))))
        rows.append((i, "X", "female" if female else "male", age if i % 5 else None, survived if i % 3 else None,
                     pclass, int(rng.integers(3)), int(rng.integers(3)), "S"))
    got = {r.passenger_id: r.p_survived for r in people.survival_prediction_job(_table(spark, rows), scratch + "/m").collect()}
    x = np.array([[1, r[2] == "female", r[5], 23 if r[3] is None else r[3], r[6], r[7]] for r in rows], dtype=float)
    known = np.array([r[4] is not None for r in rows])
    y = np.array([float(r[4] or 0) for r in rows])
    w = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[known] @ w))
        w += np.linalg.solve((x[known].T * (p * (1 - p))) @ x[known] + np.eye(6), x[known].T @ (y[known] - p) - w)
    expected = 1 / (1 + np.exp(-x @ w))
    assert set(got) == {r[0] for r in rows if r[4] is None}
    assert all(got[i] == pytest.approx(expected[i], rel=1e-6) for i in got)


def test_prediction_without_labels(spark, scratch):
    rows = [(1, "A", "male", None, None, 3, 0, 0, "S")]
    assert people.survival_prediction_job(_table(spark, rows), scratch + "/none").first().p_survived == 0.5
