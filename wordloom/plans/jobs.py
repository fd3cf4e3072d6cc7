"""Whole applications: read chosen folders of the corpus, compute, save text outputs.

Each job writes its outputs below ``output_dir`` and returns the saved results
read back from those files, so what a caller sees is exactly what was written
(and later actions do not recompute the job).

* ``corpus_report_job``: the four word questions as ``(key,count)`` tuples in
  ``QuestionB1`` .. ``QuestionB4``.
* ``raw_count_suite_job`` / ``bounded_count_suite_job``: counts, chained pairs
  and stripes as ``key<TAB>count`` / ``token<TAB>{...}`` lines in
  ``word-count``, ``word-pairs`` and ``word-stripes``.
* ``threshold_suite_job``: thresholds and the two distinct-count rankings; the
  rankings run as a second stage over saved full counts, as a chain of jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators import frequency as fq
from wordloom.plans import text_queries as tq
from wordloom.plans.folder_queries import restrict_to_folders
from wordloom.sources import counts as cf
from wordloom.sources.files import OVERWRITE, path_exists, read_lines


def _refuse_existing(lines: DataFrame, path: str) -> None:
    if path_exists(lines.sparkSession, path):
        raise FileExistsError(f"output already exists: {path}")


def corpus_report_job(lines: DataFrame, output_dir: str, folders=None) -> DataFrame:
    """Saves the four word questions and returns ``(question, key, cnt)``.

    B1: words of 5-25 letters seen exactly 1000 times; B2: two-token word
    windows seen exactly 1000 times; B3: top 100 words; B4: top 100
    number-word pairs.  Fails if ``output_dir`` exists.
    """
    _refuse_existing(lines, output_dir)
    src = restrict_to_folders(lines, folders)
    outputs = [
        ("B1", tq.exact_count_words(src, 1000), "token", False),
        ("B2", tq.exact_count_bigrams(src, 1000), "pair", False),
        ("B3", tq.top_words(src, 100), "token", True),
        ("B4", tq.top_number_word_bigrams(src, 100), "pair", True),
    ]
    result = None
    for question, df, key, by_count in outputs:
        path = os.path.join(output_dir, "Question" + question)
        cf.write_tuples(df, path, key, by_count=by_count)
        saved = cf.read_tuples(lines.sparkSession, path).select(F.lit(question).alias("question"), "key", "cnt")
        result = saved if result is None else result.unionByName(saved)
    return result


def stripes_in_order(neighbors: DataFrame) -> DataFrame:
    """Stripes of counted neighbours, dealt out by ranges of tokens.

    Each stripe is folded in the task that sorts and writes it, so stripes are never moved.
    """
    return tq.fold_stripes(neighbors.repartitionByRange("token"))


def _suite(lines: DataFrame, output_dir: str, counts: DataFrame, pairs: DataFrame, neighbors: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    targets = {name: os.path.join(output_dir, name) for name in ("word-count", "word-pairs", "word-stripes")}
    for path in targets.values():
        _refuse_existing(lines, path)
    cf.write_counts(counts, targets["word-count"], "token")
    cf.write_counts(pairs, targets["word-pairs"], "pair")
    cf.write_stripes(stripes_in_order(neighbors), targets["word-stripes"])
    result = None
    for name, path in targets.items():
        saved = read_lines(spark, path).select(F.lit(name).alias("output"), F.col("value").alias("line"))
        result = saved if result is None else result.unionByName(saved)
    return result


def raw_count_suite_job(lines: DataFrame, output_dir: str, folders=None) -> DataFrame:
    """Raw token counts, raw chained pairs and raw stripes saved as text; returns ``(output, line)``."""
    src = restrict_to_folders(lines, folders)
    return _suite(lines, output_dir, tq.raw_word_count(src), tq.raw_word_pairs(src), tq.raw_neighbor_counts(src))


def bounded_count_suite_job(lines: DataFrame, output_dir: str, folders=None) -> DataFrame:
    """Bounded token counts, chained pairs and stripes saved as text; returns ``(output, line)``."""
    src = restrict_to_folders(lines, folders)
    return _suite(
        lines, output_dir, tq.bounded_token_count(src), tq.bounded_token_pairs(src), tq.bounded_neighbor_counts(src)
    )


def threshold_suite_job(
    lines: DataFrame, output_dir: str, folders=None, min_count: int = 1000, count: int = 1000, n: int = 100
) -> DataFrame:
    """The four threshold outputs; returns ``(output, key, cnt)`` read back from the files.

    ``word-count`` and ``word-pairs`` (``key<TAB>count``) refuse an existing
    folder.  Full counts are saved to ``word-count-full`` and ``word-pairs-full``,
    then ranked from there into ``word-count100`` and ``word-pairs100``
    (``count<TAB>key``); these four folders are replaced.  Words are counted
    once: ``word-count`` is taken from the saved counts too.
    """
    spark = lines.sparkSession
    src = restrict_to_folders(lines, folders)
    p = {name: os.path.join(output_dir, name) for name in
         ("word-count", "word-pairs", "word-count-full", "word-pairs-full", "word-count100", "word-pairs100")}
    for name in ("word-count", "word-pairs"):
        _refuse_existing(lines, p[name])
    cf.write_counts(tq.space_word_counts(src), p["word-count-full"], "token", mode=OVERWRITE)
    words = cf.read_counts(spark, p["word-count-full"]).where(F.col("reason").isNull())
    cf.write_counts(fq.having_min_count(words, min_count), p["word-count"], "key")
    cf.write_counts(tq.exact_count_chained_pairs(src, count), p["word-pairs"], "pair")
    cf.write_counts(tq.number_context_pair_counts(src), p["word-pairs-full"], "pair", mode=OVERWRITE)
    for full, ranked in (("word-count-full", "word-count100"), ("word-pairs-full", "word-pairs100")):
        saved = cf.read_counts(spark, p[full]).where(F.col("reason").isNull())
        cf.write_ranked(fq.top_distinct_counts(saved, n, "key"), p[ranked], "key")

    def saved_rows(name: str, ranked: bool) -> DataFrame:
        df = cf.read_ranked(spark, p[name]) if ranked else cf.read_counts(spark, p[name]).drop("reason", "value")
        return df.select(F.lit(name).alias("output"), F.col("key"), F.col("cnt"))

    return (
        saved_rows("word-count", False)
        .unionByName(saved_rows("word-pairs", False))
        .unionByName(saved_rows("word-count100", True))
        .unionByName(saved_rows("word-pairs100", True))
    )


CORPUS_REPORT_JOB_SQL = (
    f"SELECT 'B1' AS question, token AS key, cnt FROM ({tq.EXACT_COUNT_WORDS_SQL}) "
    f"UNION ALL SELECT 'B2', pair, cnt FROM ({tq.EXACT_COUNT_BIGRAMS_SQL}) "
    f"UNION ALL SELECT 'B3', token, cnt FROM ({tq.TOP_WORDS_SQL}) "
    f"UNION ALL SELECT 'B4', pair, cnt FROM ({tq.TOP_NUMBER_WORD_BIGRAMS_SQL})"
)

THRESHOLD_SUITE_JOB_SQL = (
    f"SELECT 'word-count' AS output, token AS key, cnt FROM ({tq.FREQUENT_WORDS_SQL}) "
    f"UNION ALL SELECT 'word-pairs', pair, cnt FROM ({tq.EXACT_COUNT_CHAINED_PAIRS_SQL}) "
    f"UNION ALL SELECT 'word-count100', token, cnt FROM ({tq.TOP_WORD_FREQUENCIES_SQL}) "
    f"UNION ALL SELECT 'word-pairs100', pair, cnt FROM ({tq.TOP_NUMBER_CONTEXT_PAIRS_SQL})"
)


def _stripe_lines_sql(flat: str) -> str:
    return (
        f"SELECT token || chr(9) || '{{' || coalesce(string_agg(CASE WHEN neighbor IS NOT NULL THEN "
        f"neighbor || '=' || CAST(cnt AS VARCHAR) END, ', ' ORDER BY neighbor), '') || '}}' AS line "
        f"FROM ({flat}) GROUP BY token"
    )


def _suite_sql(counts: str, pairs: str, flat: str) -> str:
    return (
        f"SELECT 'word-count' AS output, token || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({counts}) "
        f"UNION ALL SELECT 'word-pairs', pair || chr(9) || CAST(cnt AS VARCHAR) FROM ({pairs}) "
        f"UNION ALL SELECT 'word-stripes', line FROM ({_stripe_lines_sql(flat)})"
    )


RAW_COUNT_SUITE_JOB_SQL = _suite_sql(tq.RAW_WORD_COUNT_SQL, tq.RAW_WORD_PAIRS_SQL, tq.RAW_NEIGHBOR_COUNTS_SQL)
BOUNDED_COUNT_SUITE_JOB_SQL = _suite_sql(
    tq.BOUNDED_TOKEN_COUNT_SQL, tq.BOUNDED_TOKEN_PAIRS_SQL, tq.BOUNDED_NEIGHBOR_COUNTS_SQL
)


RANKED_OUTPUTS = ("word-count100", "word-pairs100")


def threshold_suite_by_folder_prefix_job(lines: DataFrame, output_dir: str, folders=None) -> DataFrame:
    """The threshold suite for every folder set ``AA``, ``AA..AB``, ... in one run.

    Writes ``n_folders=<k>/output=<name>/`` text folders below ``output_dir``
    (``key<TAB>count`` for the thresholds, ``count<TAB>key`` highest first for
    the rankings) with one partitioned write, and returns
    ``(n_folders, output, key, cnt)`` read back.  Fails if ``output_dir`` exists.
    """
    from wordloom.functions.text import DEFAULT_FOLDERS, ranked_line, tab_line
    from wordloom.plans.folder_queries import threshold_suite_by_folder_prefix

    _refuse_existing(lines, output_dir)
    # The few rows of the result are kept while they are written, as dealing them out by ranges reads them twice.
    rows = threshold_suite_by_folder_prefix(lines, DEFAULT_FOLDERS if folders is None else folders).persist()
    ranked = F.col("output").isin(*RANKED_OUTPUTS)
    line = F.when(ranked, ranked_line(F.col("cnt"), F.col("key"))).otherwise(tab_line(F.col("key"), F.col("cnt")))
    order = F.when(ranked, -F.col("cnt")).otherwise(F.lit(0))
    keys = ["n_folders", "output", order, "key"]
    staged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    staged.select("n_folders", "output", line.alias("value")).write.partitionBy("n_folders", "output").option(
        "lineSep", "\n").text(output_dir)
    rows.unpersist()
    schema = "value string, n_folders int, output string"
    back = lines.sparkSession.read.schema(schema).option("lineSep", "\n").text(output_dir)
    key_first = F.regexp_extract("value", r"\A(.*)\t([0-9]+)\z", 1)
    cnt_first = F.regexp_extract("value", r"\A([0-9]+)\t(.*)\z", 2)
    is_ranked = F.col("output").isin(*RANKED_OUTPUTS)
    return back.select(
        F.col("n_folders").cast("int"),
        "output",
        F.when(is_ranked, cnt_first).otherwise(key_first).alias("key"),
        F.when(is_ranked, F.substring_index("value", "\t", 1)).otherwise(F.substring_index("value", "\t", -1))
        .cast("long").alias("cnt"),
    )
