"""Token tables: one row per token of a line table.

A line table has at least ``line_id`` and ``line``; other columns can be
carried along.  Generators receive the tokenizer expression directly (or are
``outer`` generators): exploding a named array column makes the optimizer
infer a ``size(...) > 0`` filter that would tokenize every line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.tokenize import kept_tokens, tokens_of


def token_table(lines: DataFrame, tokenizer: str, keep=("line_id",)) -> DataFrame:
    """``(*keep, pos, token)``: every token with its 0-based position in its line."""
    return lines.select(*keep, F.posexplode(tokens_of(F.col("line"), tokenizer)).alias("pos", "token"))


def class_tokens(lines: DataFrame, tokenizer: str, pattern: str, keep=()) -> DataFrame:
    """``(*keep, token)``: the tokens that wholly match ``pattern``.

    One regular-expression pass per line extracts exactly the class tokens
    (see ``kept_tokens``); empty tokens never match a class, so the full
    tokenizer's trailing-delimiter handling is not needed here.
    """
    return lines.select(*keep, F.explode(kept_tokens(F.col("line"), tokenizer, pattern)).alias("token"))
