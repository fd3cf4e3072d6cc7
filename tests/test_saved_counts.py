"""Validation, ranking and merging of saved count lines."""

import os

from pyspark.sql import functions as F

from wordloom.operators.saved_counts import parse_count_lines
from wordloom.plans import saved_counts as scq

SCHEMA = "line_id bigint, run_id bigint, job string, part_file string, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_reject_reasons(spark):
    # Made-up saved count lines, most of them deliberately malformed.
    cases = {
        "ok\t12": None, "\t5": None, "a:b\t0007": None, "x\t9223372036854775807": None,
        "x\t00000000000000000000009": None, "no tab": "no_tab", "": "no_tab", "a\tb\t1": "extra_tab",
        "a\t": "empty_count", "a\t-3": "bad_count", "a\t 3": "bad_count", "a\t3\r": "bad_count",
        "a\t1.5": "bad_count", "a\t9223372036854775808": "too_large", "a\t123456789012345678901": "too_large",
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.reason for r in parse_count_lines(df).collect()}
    assert got == cases
    parsed = {r.line: (r.key, r.cnt) for r in parse_count_lines(df).collect()}
    assert parsed["a:b\t0007"] == ("a:b", 7) and parsed["\t5"] == ("", 5)


def test_rank_uses_greatest_key_and_resent_lines(spark):
    # Made-up lines of two runs: ties, a re-sent line and a malformed count.
    rows = [(1, 7, "word-count", "part-r-00000", "b\t5"), (2, 7, "word-count", "part-r-00000", "a\t5"),
            (3, 7, "word-count", "part-r-00000", "c\t9"), (4, 7, "word-count", "part-r-00000", "c\t9"),
            (5, 7, "word-count", "part-r-00001", "zz\tbad"), (6, 8, "word-count", "part-r-00000", "q\t99")]
    ranked = scq.rank_saved_counts(_lines(spark, rows), run_id=7, n=5)
    assert [tuple(r) for r in ranked.collect()] == [(9, "c"), (5, "b")]
    rejects = scq.saved_count_rejects(_lines(spark, rows))
    assert [(r.line_id, r.reason) for r in rejects.collect()] == [(5, "bad_count")]


def test_merge_is_idempotent_and_counts_resent_once(spark, scratch):
    # Made-up lines: a re-sent line, two jobs and a count beyond 64 bits.
    rows = [(1, 1, "word-count", "p0", "a\t2"), (2, 1, "word-count", "p0", "a\t2"), (3, 1, "word-count", "p0", "b\t1"),
            (4, 2, "word-count", "p0", "a\t3"), (5, 2, "word-pairs", "p0", "a:b\t4"),
            (6, 3, "word-count", "p1", "a\t18446744073709551615")]
    df = _lines(spark, rows)
    root = scratch + "/table"
    first = scq.merge_saved_counts(df, root, runs=[1])
    assert {r.key: (int(r.cnt), r.n_runs) for r in first.collect()} == {"a": (2, 1), "b": (1, 1)}
    scq.merge_saved_counts(df, root, runs=[1, 2])
    again = scq.merge_saved_counts(df, root, runs=[1, 2])
    assert {r.key: (int(r.cnt), r.n_runs) for r in again.collect()} == {"a": (5, 2), "b": (1, 1)}
    direct = scq.merged_counts(df, runs=[1, 2])
    assert again.exceptAll(direct).count() == 0
    assert scq.merged_counts(df, job="word-pairs").first().key == "a:b"
    assert df.where(F.col("line_id") == 6).transform(scq.saved_count_rejects).first().reason == "too_large"


def test_upsert_ignores_an_abandoned_version(spark, scratch):
    from wordloom.operators.upsert import KeyedCounts

    root = scratch + "/keyed"
    table = KeyedCounts(spark, root, key="key")
    batch = spark.createDataFrame([("b1", "x", 2), ("b1", "y", 1)], "batch string, key string, cnt long")
    assert table.upsert(batch) == 1
    # A version whose data was written but whose batch list never was (a stop mid-upsert).
    spark.createDataFrame([("x", 99, 9)], "key string, cnt long, n_batches long").write.parquet(root + "/v=2.stale/data")
    more = spark.createDataFrame([("b2", "x", 1), ("b1", "x", 2)], "batch string, key string, cnt long")
    assert table.upsert(more) == 2
    assert table.upsert(more) == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [("x", 3, 2), ("y", 1, 1)]
    assert os.path.isdir(root + "/v=2.stale")


def test_compacted_table_goes_on(spark, scratch):
    from wordloom.operators.upsert import KeyedCounts

    table = KeyedCounts(spark, scratch + "/compacted", key="key")
    batch = lambda name, n: spark.createDataFrame([(name, "x", n)], "batch string, key string, cnt long")
    for i in range(3):
        table.upsert(batch(f"b{i}", i))
    table.compact()
    assert (table.version(), table.loose_versions()) == (3, 0)
    assert table.upsert(batch("b1", 1)) == 3
    assert table.upsert(batch("b9", 9)) == 4
    assert [tuple(r) for r in table.read().collect()] == [("x", 12, 4)]


def test_rank_job_quarantines_and_replaces(spark, scratch):
    # Made-up lines of one run, one of them malformed.
    rows = [(1, 7, "word-count", "p0", "b\t5"), (2, 7, "word-count", "p0", "bad line"), (3, 7, "word-count", "p0", "c\t9")]
    df = _lines(spark, rows)
    first = scq.rank_saved_counts_job(df, scratch + "/a", run_id=7)
    assert [tuple(r) for r in first.collect()] == [(9, "c"), (5, "b")]
    rejects = spark.read.parquet(scratch + "/a/rejects").collect()
    assert [(r.line_id, r.reason) for r in rejects] == [(2, "no_tab")]
    again = scq.rank_saved_counts_job(df, scratch + "/a", run_id=7, n=1)
    assert [tuple(r) for r in again.collect()] == [(9, "c")]
    assert spark.read.parquet(scratch + "/a/rejects").select("attempt").distinct().count() == 2


def test_cli_arguments():
    from wordloom.cli import parse

    args = parse(["corpus-report", "/t", "AA", "AB", "/out"])
    assert (args.folders, args.output) == (["AA", "AB"], "/out")
