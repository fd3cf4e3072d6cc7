"""Text sinks and sources, the corpus round trip and the saving jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import make_lines, random_docs
from wordloom.plans import folder_queries as fqy
from wordloom.plans import jobs
from wordloom.plans import text_queries as tq
from wordloom.sources import corpus
from wordloom.sources import counts as cf
from wordloom.sources.files import read_lines


@pytest.fixture(scope="module")
def small(spark):
    return make_lines(spark, random_docs(3) + [("AK/blank", "\n\n  \n")])


def test_count_files_round_trip(spark, small, scratch):
    df, _ = small
    counts = tq.raw_word_count(df)
    cf.write_counts(counts, scratch + "/wc", "token")
    back = cf.read_counts(spark, scratch + "/wc")
    assert back.where("reason IS NULL").count() + back.where("reason = 'extra_tab'").count() == counts.count()
    lines = [r.value for r in read_lines(spark, scratch + "/wc").collect()]
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys)
    with pytest.raises(Exception):
        cf.write_counts(counts, scratch + "/wc", "token")
    ranked = tq.top_word_frequencies(df, 5)
    cf.write_ranked(ranked, scratch + "/r", "token")
    cf.write_ranked(ranked, scratch + "/r", "token")
    assert sorted(tuple(r) for r in cf.read_ranked(spark, scratch + "/r").collect()) == sorted(
        tuple(r) for r in ranked.collect())
    tuples = tq.top_words(df, 5)
    cf.write_tuples(tuples, scratch + "/t", "token", by_count=True)
    assert [tuple(r) for r in cf.read_tuples(spark, scratch + "/t").collect()] == [tuple(r) for r in tuples.collect()]


def test_corpus_round_trip_with_many_splits(spark, small, scratch):
    df, _ = small
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        back = corpus.corpus_text_load(df, scratch + "/corpus")
        exp = df.select("path", F.row_number().over(Window.partitionBy("path").orderBy("line_id")).alias("line_no"),
                        "line")
        assert back.exceptAll(exp).count() == 0 and exp.exceptAll(back).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(os.listdir(scratch + "/corpus")) == sorted({p.split("/")[0] for p, in df.select("path").distinct().collect()})


def test_file_texts(spark, small):
    df, rows = small
    got = {r.path: (r.text, r.n_lines) for r in corpus.file_texts(df, block_span=4).collect()}
    exp = {}
    for line_id, path, line in sorted(rows):
        text, n = exp.get(path, (None, 0))
        exp[path] = (line if text is None else text + "\n" + line, n + 1)
    assert got == exp


def test_jobs_write_and_read_back(spark, small, scratch):
    df, _ = small
    out = scratch + "/report"
    rows = jobs.corpus_report_job(df, out, folders=["AA", "AB"])
    assert sorted(os.listdir(out)) == ["QuestionB1", "QuestionB2", "QuestionB3", "QuestionB4"]
    sub = fqy.restrict_to_folders(df, ["AA", "AB"])
    b3 = rows.where("question = 'B3'").select("key", "cnt")
    assert sorted(tuple(r) for r in b3.collect()) == sorted(tuple(r) for r in tq.top_words(sub).collect())
    with pytest.raises(FileExistsError):
        jobs.corpus_report_job(df, out)

    suite = jobs.raw_count_suite_job(df, scratch + "/raw")
    stripes = suite.where("output = 'word-stripes'")
    assert stripes.count() == tq.raw_word_stripes(df).count()
    assert suite.where("output = 'word-count'").count() == tq.raw_word_count(df).count()

    bounded = jobs.bounded_count_suite_job(df, scratch + "/bounded")
    assert bounded.where("output = 'word-pairs'").count() == tq.bounded_token_pairs(df).count()

    thr = jobs.threshold_suite_job(df, scratch + "/thr", min_count=2, count=1, n=3)
    direct = fqy.threshold_suite_rows(df, min_count=2, count=1, n=3)
    assert thr.exceptAll(direct).count() == 0 and direct.exceptAll(thr).count() == 0
    again = jobs.threshold_suite_job
    with pytest.raises(FileExistsError):
        again(df, scratch + "/thr")
    assert os.path.isdir(scratch + "/thr/word-count-full")


def test_folder_prefix_queries_against_direct_runs(spark, small):
    df, _ = small
    folders = ("AA", "AB", "AC", "AD", "AE")
    by_prefix = fqy.top_words_by_folder_prefix(df, n=3, folders=folders)
    suite = fqy.threshold_suite_rows(df, min_count=2, count=1, n=3, by_prefix=True, folders=folders)
    vocab = {r.n_folders: (r.n_distinct, r.n_tokens) for r in fqy.vocabulary_by_folder_prefix(df, folders).collect()}
    for k in range(1, len(folders) + 1):
        sub = fqy.restrict_to_folders(df, folders[:k])
        exp = tq.top_words(sub, 3)
        got = by_prefix.where(F.col("n_folders") == k).select("token", "cnt")
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in exp.collect())
        run = fqy.threshold_suite_rows(sub, min_count=2, count=1, n=3)
        got = suite.where(F.col("n_folders") == k).drop("n_folders")
        assert got.exceptAll(run).count() == 0 and run.exceptAll(got).count() == 0
        wc = tq.word_counts(sub)
        assert vocab[k] == (wc.count(), wc.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0])


def test_selected_folders_counts_repeats(spark, small):
    df, _ = small
    once = fqy.selected_folders_top_words(df, ["AA", "AB"], n=1000)
    twice = fqy.selected_folders_top_words(df, ["AA", "AB", "AA", "ZZ"], n=1000)
    aa = dict(tq.word_counts(fqy.restrict_to_folders(df, ["AA"])).select("token", "cnt").collect())
    base = dict(once.collect())
    assert dict(twice.collect()) == {k: base.get(k, 0) + aa.get(k, 0) for k in set(base) | set(aa)}


def test_prefix_suite_job_writes_each_folder_set(spark, small, scratch):
    df, _ = small
    folders = ("AA", "AB", "AC")
    out = scratch + "/prefix"
    rows = jobs.threshold_suite_by_folder_prefix_job(df, out, folders)
    direct = fqy.threshold_suite_by_folder_prefix(df, folders)
    assert rows.exceptAll(direct).count() == 0 and direct.exceptAll(rows).count() == 0
    assert {d for d in os.listdir(out) if d.startswith("n_folders=")} <= {f"n_folders={k}" for k in (1, 2, 3)}


def test_reading_several_paths(spark, scratch):
    from wordloom.sources.files import read_lines_with_source, write_lines

    df = spark.createDataFrame([("one\r",), ("two",)], "line string")
    write_lines(df.coalesce(1), F.col("line"), scratch + "/a")
    write_lines(df.coalesce(1), F.col("line"), scratch + "/b")
    both = read_lines(spark, [scratch + "/a", scratch + "/b", scratch + "/a"])
    assert sorted(r.value for r in both.collect()) == sorted(["one\r", "two"] * 3)
    sources = read_lines_with_source(spark, scratch + "/b").collect()
    assert all("/b/" in r.file_path for r in sources) and len(sources) == 2
    write_lines(df.coalesce(1), F.col("line"), scratch + "/parent/AA")
    assert read_lines(spark, scratch + "/parent", recursive=True).count() == 2


def test_numbered_lines_under_an_awkward_root(spark, scratch):
    df, _ = make_lines(spark, [("AA/f+1", "one\n\ntwo"), ("AB/g h", "x")])
    root = scratch + "/odd root+1"
    back = corpus.corpus_text_load(df, root)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("AA/f+1", 1, "one"), ("AA/f+1", 2, ""), ("AA/f+1", 3, "two"), ("AB/g h", 1, "x")]


def test_corpus_files_under_a_file_uri(spark, scratch, monkeypatch):
    df, _ = make_lines(spark, [("AA/x", "a b\n"), ("AB/y", "c")])
    back = corpus.corpus_text_load(df, "file:" + scratch + "/corpus")
    assert sorted(tuple(r) for r in back.collect()) == [("AA/x", 1, "a b"), ("AA/x", 2, ""), ("AB/y", 1, "c")]
    monkeypatch.setattr(corpus, "WRITER_SCHEMES", {})
    with pytest.raises(ValueError, match="no writer"):
        corpus.write_corpus_files(df, scratch + "/nowhere")
