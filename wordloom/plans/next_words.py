"""A model of the next word, and how well it predicts text that it hasn't seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import tokenize as tk
from wordloom.functions.text import folder_of
from wordloom.operators import pairs as pr

#: Taken from every count and given to the words that weren't seen in that place.
DISCOUNT = 0.75


def word_pairs(lines: DataFrame) -> DataFrame:
    """``(path, u, w)`` for every two adjacent letter-only words of a line."""
    found = pr.adjacent_pairs(lines, tk.plain_split(F.col("line"), "whitespace"), singletons=False, keep=("path",))
    words = tk.full_match(F.col("left"), tk.WORD) & tk.full_match(F.col("right"), tk.WORD)
    return found.where(words).select("path", F.col("left").alias("u"), F.col("right").alias("w"))


def train(pairs: DataFrame, folder: str) -> None:
    """Saves the model that pairs ``(u, w)`` give, with absolute discounting and continuation counts.

    ``pairs`` has the count of each pair, ``firsts`` for each first word its count and how
    many words follow it, ``seconds`` for each second word the share of different first
    words that it follows, and ``unseen`` that share for a word never seen.
    """
    spark, root = pairs.sparkSession, folder.rstrip("/")
    pairs.groupBy("u", "w").agg(F.count("*").alias("c_uw")).write.parquet(f"{root}/pairs")
    counts = spark.read.parquet(f"{root}/pairs")
    counts.groupBy("u").agg(F.sum("c_uw").alias("c_u"), F.count("*").alias("r_u")).write.parquet(f"{root}/firsts")
    before = counts.groupBy("w").agg(F.count("*").alias("l_w"))
    before.write.parquet(f"{root}/before")
    before = spark.read.parquet(f"{root}/before")
    distinct, known = before.agg(F.coalesce(F.sum("l_w"), F.lit(0)), F.count("*")).first()
    unseen = DISCOUNT * known / (known + 1) / distinct if distinct else 1.0
    before.select("w", ((F.col("l_w") - DISCOUNT) / F.lit(float(distinct or 1)) + unseen).alias("q")).write.parquet(f"{root}/seconds")
    spark.createDataFrame([(unseen,)], "q double").coalesce(1).write.parquet(f"{root}/unseen")


def with_probability(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    """Adds ``p``, the probability that ``w`` follows ``u`` by the model saved in ``folder``."""
    counts, firsts, seconds = (spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in ("pairs", "firsts", "seconds"))
    unseen = spark.read.parquet(f"{folder.rstrip('/')}/unseen").first().q
    q = F.coalesce("q", F.lit(unseen))
    seen = F.greatest(F.coalesce("c_uw", F.lit(0)) - DISCOUNT, F.lit(0.0))
    p = F.coalesce((seen + DISCOUNT * F.col("r_u") * q) / F.col("c_u"), q)
    found = pairs.join(counts, ["u", "w"], "left").join(firsts, "u", "left").join(seconds, "w", "left")
    return found.select(*pairs.columns, p.alias("p"))


def next_word_model_job(lines: DataFrame, work_dir: str, held_out: str = "AK") -> DataFrame:
    """``(path, n_pairs, perplexity)`` of every file of the folder ``held_out`` under a model of the others.

    The model is saved in ``work_dir`` and read from there.  Pairs of a file are counted
    before they are looked up, so that a common pair isn't joined once for each time it occurs.
    """
    held = F.coalesce(folder_of(F.col("path")) == held_out, F.lit(False))
    train(word_pairs(lines.where(~held)), work_dir)
    asked = word_pairs(lines.where(held)).groupBy("path", "u", "w").agg(F.count("*").alias("n"))
    scored = with_probability(lines.sparkSession, work_dir, asked)
    mean = F.sum(F.col("n") * F.log("p")) / F.sum("n")
    return scored.groupBy("path").agg(F.sum("n").alias("n_pairs"), F.exp(-mean).alias("perplexity"))


NEXT_WORD_MODEL_SQL = f"""
WITH tokens AS (SELECT path, string_split_regex(lower(line), '[ \\t\\n\\x0B\\f\\r]+') AS t FROM prose_lines),
found AS (SELECT path, t[i] AS u, t[i + 1] AS w FROM (SELECT path, t, unnest(range(1, len(t))) AS i FROM tokens)
         WHERE regexp_full_match(t[i], '[a-z]+') AND regexp_full_match(t[i + 1], '[a-z]+')),
c AS (SELECT u, w, count(*) AS c FROM found WHERE split_part(path, '/', 1) <> 'AK' GROUP BY ALL),
cu AS (SELECT u, sum(c) AS cu, count(*) AS r FROM c GROUP BY u),
lw AS (SELECT w, count(*) AS l FROM c GROUP BY w),
k AS (SELECT count(*)::DOUBLE AS v, sum(l)::DOUBLE AS b FROM lw),
q AS (SELECT path, u, w, coalesce(c, 0) AS c, cu, r, (greatest(coalesce(l, 0) - {DISCOUNT}, 0) + {DISCOUNT} * v / (v + 1)) / b AS q
      FROM found LEFT JOIN c USING (u, w) LEFT JOIN cu USING (u) LEFT JOIN lw USING (w), k WHERE split_part(path, '/', 1) = 'AK')
SELECT path, count(*) AS n_pairs,
       exp(-avg(ln(CASE WHEN cu IS NULL THEN q ELSE (greatest(c - {DISCOUNT}, 0) + {DISCOUNT} * r * q) / cu END))) AS perplexity
FROM q GROUP BY path
"""
