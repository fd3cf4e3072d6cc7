"""Approximate word statistics with stated error bounds.

Words are the lower-cased letter-only tokens of a white-space split.
``N`` is the number of such tokens.  The count-min sketch used here (width
32,768, depth 8) overestimates a word by more than ``0.0005 * N`` with
probability below ``1e-9`` per word; distinct counts use HyperLogLog++.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import tokenize as tk
from wordloom.operators import frequency as fq
from wordloom.operators import sketches as sk
from wordloom.operators.tokens import class_tokens
from wordloom.plans.folder_queries import with_folder


def _words(lines: DataFrame, keep=()) -> DataFrame:
    return class_tokens(lines, "whitespace", tk.WORD, keep=keep)


def approx_word_counts(lines: DataFrame) -> DataFrame:
    """``(token, cnt_est)`` for every distinct word: true count <= cnt_est <= true count + 0.0005 N."""
    words = _words(lines)
    sketch = sk.count_min_sketch(words, "token")
    vocabulary = words.select("token").distinct()
    return vocabulary.select("token", sk.estimate(sketch, F.col("token")).alias("cnt_est"))


def approx_frequent_words(lines: DataFrame, min_count: int = 1000) -> DataFrame:
    """``(token, cnt_est)``: every word with true count >= ``min_count`` (estimates never undercount).

    The threshold is tested on every token before the shuffle, so only
    candidate words are shuffled (pre-aggregated per task).
    """
    words = _words(lines)
    sketch = sk.count_min_sketch(words, "token")
    est = sk.estimate(sketch, F.col("token"))
    heavy = words.where(est >= F.lit(min_count)).select("token").distinct()
    return heavy.select("token", sk.estimate(sketch, F.col("token")).alias("cnt_est"))


def approx_top_words(lines: DataFrame, n: int = 100, tracked: int = 10_000) -> DataFrame:
    """``(token, cnt_est)``: approximate top ``n`` words, ranked by estimate.

    A frequent-items sketch follows ``tracked`` words at a time, which keeps the error of
    a count below ``0.0005 * N``; with ``n`` words in the input, ``n`` are returned.
    """
    top = _words(lines).agg(F.expr(f"approx_top_k(token, {int(n)}, {int(max(tracked, n))})").alias("top"))
    found = top.select(F.inline("top")).toDF("token", "cnt_est")
    return fq.top_k(found, n, "token", cnt="cnt_est")


def approx_distinct_words_by_folder(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(folder, n_words_est)``: HyperLogLog++ estimate of distinct words per folder."""
    lf = with_folder(lines)
    folders = lf.select("folder").distinct()
    est = _words(lf, keep=("folder",)).groupBy("folder").agg(
        F.approx_count_distinct("token", rsd).alias("n_words_est")
    )
    return folders.join(est, "folder", "left").select(
        "folder", F.coalesce(F.col("n_words_est"), F.lit(0)).cast("bigint").alias("n_words_est")
    )
