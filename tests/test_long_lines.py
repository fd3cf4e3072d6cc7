"""Lines of tens of thousands of characters, and means that must not round."""

import time

import pytest
from pyspark.sql import functions as F

from tests import model
from wordloom.functions import tokenize as tk

LONG = [" " * 50_000, "ж" * 50_000, "\U0001f600 " * 25_000, "ж " * 20_000 + "z", "a" + " " * 50_000 + "b"]


@pytest.mark.parametrize("name", sorted(tk.TOKENIZERS))
def test_tokenizers_on_long_lines(spark, name):
    df = spark.createDataFrame(list(enumerate(LONG)), "i int, line string").select("i", tk.tokens_of(F.col("line"), name).alias("t"))
    began = time.monotonic()
    got = {r.i: r.t for r in df.collect()}
    assert time.monotonic() - began < 20
    assert all(got[i] == model.tokens(x, name) for i, x in enumerate(LONG))
