"""Words that stand together: more often than by chance, and as the corpus grows.

The DuckDB statement of a query over ``corpus_lines`` sits next to it as ``<NAME>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import tokenize as tk
from wordloom.functions.text import DEFAULT_FOLDERS
from wordloom.operators import pairs as pr
from wordloom.plans import folder_queries as fqy
from wordloom.plans import oracle_sql as q
from wordloom.plans import text_queries as tq


def log_likelihood(both: Column, left: Column, right: Column, total: Column) -> Column:
    """How far a pair's count is from chance: twice the log-likelihood ratio of its 2 x 2 table.

    ``both`` counts the pair, ``left`` and ``right`` its words in their places.
    """

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    return 2 * (
        cell(both, left, right)
        + cell(left - both, left, total - right)
        + cell(right - both, total - left, right)
        + cell(total - left - right + both, total - left, total - right)
    )


def collocation_job(lines: DataFrame, work_dir: str, min_score: float = 10.83) -> DataFrame:
    """``(pair, cnt, left_cnt, right_cnt, score)`` of word pairs that chance doesn't explain.

    Pairs are adjacent words of a line.  Their counts are saved in ``work_dir`` first,
    since the totals of first words, second words and all pairs are taken from them.
    A score of 10.83 is reached by chance once in 1,000 pairs.
    """
    path = work_dir.rstrip("/") + "/pair_counts"
    tq.true_word_bigrams(lines).write.parquet(path)
    pairs = lines.sparkSession.read.parquet(path).select(
        "pair", "cnt", F.substring_index("pair", " ", 1).alias("_l"), F.substring_index("pair", " ", -1).alias("_r")
    )
    left = pairs.groupBy("_l").agg(F.sum("cnt").alias("left_cnt"))
    right = pairs.groupBy("_r").agg(F.sum("cnt").alias("right_cnt"))
    total = pairs.select(F.sum("cnt").cast("double")).scalar()
    both = pairs.join(left, "_l").join(right, "_r").withColumn("_total", total)
    seen = [F.col(c).cast("double") for c in ("cnt", "left_cnt", "right_cnt")]
    scored = both.withColumn("score", log_likelihood(*seen, F.col("_total")))
    often = seen[0] > seen[1] * seen[2] / F.col("_total")
    return scored.where(often & (F.col("score") >= min_score)).select("pair", "cnt", "left_cnt", "right_cnt", "score")


def _cell_sql(seen: str, row: str, column: str) -> str:
    return f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) * t / (({row}) * ({column}))) ELSE 0 END"


COLLOCATION_SQL = f"""
SELECT pair, cnt, left_cnt, right_cnt, score FROM (
  SELECT *, 2 * ({_cell_sql("c", "l", "r")} + {_cell_sql("l - c", "l", "t - r")}
                 + {_cell_sql("r - c", "t - l", "r")} + {_cell_sql("t - l - r + c", "t - l", "t - r")}) AS score
  FROM (SELECT *, cnt::DOUBLE AS c, left_cnt::DOUBLE AS l, right_cnt::DOUBLE AS r FROM (
    SELECT pair, cnt, sum(cnt) OVER (PARTITION BY split_part(pair, ' ', 1)) AS left_cnt,
           sum(cnt) OVER (PARTITION BY split_part(pair, ' ', 2)) AS right_cnt, (sum(cnt) OVER ())::DOUBLE AS t
    FROM ({tq.TRUE_WORD_BIGRAMS_SQL}))))
WHERE c > l * r / t AND score >= 10.83
"""


def neighbor_counts_by_folder_prefix(lines: DataFrame, folders=DEFAULT_FOLDERS) -> DataFrame:
    """``(n_folders, token, neighbor, cnt)``: bounded neighbours over the first ``k`` folders, every ``k``.

    Pairs are counted once without regard to order, for all ``k`` together, and
    mirrored after that.
    """
    found = pr.adjacent_pairs(
        fqy.with_folder(lines), tk.plain_split(F.col("line"), "alnum"), singletons=False, keep=("folder",)
    )
    kept = found.where(tk.full_match(F.col("left"), tk.BOUNDED) & tk.full_match(F.col("right"), tk.BOUNDED))
    pair = F.struct(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
    counted = fqy.prefix_rows(fqy.prefix_totals(kept.select("folder", pair.alias("pair")), "pair", folders), "pair")

    def row(token: str, neighbor: str, times: int = 1) -> Column:
        return F.struct(F.col(token).alias("token"), F.col(neighbor).alias("neighbor"), (F.col("cnt") * times).alias("cnt"))

    rows = F.when(F.col("pair.a") == F.col("pair.b"), F.array(row("pair.a", "pair.b", 2))).otherwise(
        F.array(row("pair.a", "pair.b"), row("pair.b", "pair.a"))
    )
    return counted.select("n_folders", F.inline(rows))


_NEIGHBORS_SQL = (
    f"SELECT folder, a, b FROM (SELECT folder, t[i] AS a, t[i + 1] AS b FROM "
    f"(SELECT folder, t, unnest(range(1, len(t))) AS i FROM "
    f"(SELECT split_part(path, '/', 1) AS folder, {q.ALNUM} AS t FROM corpus_lines) WHERE len(t) > 1)) "
    f"WHERE regexp_full_match(a, {q.BOUNDED}) AND regexp_full_match(b, {q.BOUNDED})"
)
NEIGHBOR_COUNTS_BY_FOLDER_PREFIX_SQL = (
    "SELECT CAST(k AS INTEGER) AS n_folders, token, neighbor, count(*) AS cnt FROM "
    f"(SELECT folder, a AS token, b AS neighbor FROM ({_NEIGHBORS_SQL}) UNION ALL SELECT folder, b, a FROM ({_NEIGHBORS_SQL})) "
    f"JOIN (VALUES {', '.join(f'({name!r}, {i})' for i, name in enumerate(DEFAULT_FOLDERS, start=1))}) f(fname, fidx) "
    f"ON folder = fname JOIN range(1, {len(DEFAULT_FOLDERS) + 1}) r(k) ON fidx <= k GROUP BY k, token, neighbor"
)
