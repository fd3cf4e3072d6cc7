"""Approximate word statistics stay inside their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from wordloom.plans import approx
from wordloom.plans import folder_queries as fqy
from wordloom.plans import runs
from wordloom.plans import text_queries as tq


@pytest.fixture(scope="module")
def lines(spark, sf01):
    return runs.corpus_lines(spark, sf01)


@pytest.fixture(scope="module")
def exact(lines):
    return dict(tq.word_counts(lines).select("token", "cnt").collect())


def test_word_counts_never_under_and_bounded_over(lines, exact):
    n = sum(exact.values())
    got = dict(approx.approx_word_counts(lines).collect())
    assert set(got) == set(exact)
    assert all(exact[k] <= v <= exact[k] + 0.0005 * n for k, v in got.items())


def test_frequent_words(lines, exact):
    n = sum(exact.values())
    got = dict(approx.approx_frequent_words(lines, 500).collect())
    assert all(k in got for k, v in exact.items() if v >= 500)
    assert all(exact[k] >= 500 - 0.001 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_top_words(lines, exact):
    n = sum(exact.values())
    got = dict(approx.approx_top_words(lines, 100).collect())
    cn = sorted(exact.values(), reverse=True)[99]
    assert len(got) == min(100, len(exact))
    assert all(abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
    assert all(k in got for k, v in exact.items() if v > cn + 0.002 * n)
    assert all(exact[k] >= cn - 0.002 * n for k in got)


def test_distinct_words_by_folder(lines):
    exp = dict(fqy.word_counts_by_folder(lines).groupBy("folder").agg(F.count(F.lit(1))).collect())
    got = dict(approx.approx_distinct_words_by_folder(lines).collect())
    assert set(got) == set(exp) | set(got)
    assert all(abs(v - exp.get(k, 0)) <= 0.05 * exp.get(k, 0) for k, v in got.items())
