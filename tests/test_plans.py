"""Shape of the physical plans: no Python evaluation, pushed-down scans, local top-n."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_lines
from wordloom.operators import frequency
from wordloom.plans import folder_queries as fqy
from wordloom.plans import jobs, runs
from wordloom.plans import text_queries as tq


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lines(spark, sf01):
    return runs.corpus_lines(spark, sf01)


@pytest.mark.parametrize("query", [tq.top_words, tq.raw_word_pairs, tq.bounded_token_stripes,
                                   tq.number_context_pair_counts, tq.exact_count_bigrams, fqy.top_words_by_folder_prefix])
def test_no_python_in_text_plans(lines, query):
    plan = _plan(query(lines))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_top_k_is_take_ordered(lines):
    assert "TakeOrderedAndProject" in _plan(tq.top_words(lines))


def test_per_group_top_k_limits_before_shuffle(lines):
    plan = _plan(fqy.top_words_per_folder(lines))
    assert "WindowGroupLimit" in plan


def test_chained_pairs_window_is_partitioned_by_file_and_block(lines):
    plan = _plan(tq.raw_word_pairs(lines))
    windows = [line for line in plan.split("\n") if line.strip().startswith("+- Window") or line.strip().startswith("Window")]
    assert windows and all("_doc" in w for w in windows)


def test_folder_filter_reaches_the_scan(spark, sf01):
    raw = spark.read.parquet(sf01 + "/corpus_lines.parquet")
    plan = _plan(tq.top_words(fqy.restrict_to_folders(raw, ["AA", "AC"])))
    assert "StringStartsWith(path,AA/)" in plan


def test_projection_is_pruned(spark, sf01):
    raw = spark.read.parquet(sf01 + "/corpus_lines.parquet")
    plan = _plan(tq.top_words(raw))
    assert "ReadSchema: struct<line:string>" in plan


def test_tokenizer_runs_once_per_branch(spark):
    df, _ = make_lines(spark, [("AA/x", "a b")])
    plan = df.transform(tq.raw_word_count)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and "size(" not in plan


def test_prefix_series_shuffle_once_by_key(spark, sf01):
    raw = spark.read.parquet(sf01 + "/corpus_lines.parquet")
    plan = _plan(fqy.top_words_by_folder_prefix(raw))
    hashed = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2
    assert any("token" in line for line in hashed) and any("n_folders" in line for line in hashed)
    assert "WindowGroupLimit" in plan


def test_chained_pairs_read_the_lines_twice(spark, sf01):
    pairs = tq.bounded_token_pairs(spark.read.parquet(sf01 + "/corpus_lines.parquet"))
    pairs.collect()
    final = _plan(pairs).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 2
    assert "ReusedExchange" in final and "Join" not in final


def test_stripes_are_not_moved_to_be_written_in_order(lines):
    plan = _plan(jobs.stripes_in_order(tq.bounded_neighbor_counts(lines)).orderBy("token"))
    # One for the counts of neighbours, one that deals them out by ranges of tokens.
    assert plan.count("Exchange ") == 2 and plan.count("Exchange rangepartitioning") == 1


def test_pairs_of_a_longer_text_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(frequency, "PART_BYTES", 500)
    texts = [(i, f"AA/f{i % 7}", " ".join(f"{10 * i + k}" for k in range(10, 20)) + " again again") for i in range(300)]
    found = tq.chained_pair_document_frequency(spark.createDataFrame(texts, "line_id long, path string, line string"))
    rows = found.select("*", F.spark_partition_id().alias("part")).collect()
    assert {tuple(r)[1:3] for r in rows if r.pair == "again:again"} == {(7, 300)}
    assert len({r.part for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_pairs_of_growing_folder_sets_are_dealt_by_the_size_of_the_text(spark, monkeypatch):
    df, _ = make_lines(spark, [("AA/a", "in 1999 one two\nthree four"), ("AB/b", "in 1999 one two")])
    monkeypatch.setattr(frequency, "PART_BYTES", 5)
    parts = frequency.parts_of(df)
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(fqy.threshold_suite_by_folder_prefix(df, ["AA", "AB"]))
    assert plan.count(f", {parts}), REPARTITION_BY_NUM") >= 2
