"""Streaming queries fed by files landing in a folder, with a stop and restart in the middle."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import LINE_SCHEMA, make_lines, random_docs
from wordloom.plans import text_queries as tq
from wordloom.sources.attempts import newest_attempt, write_attempt
from wordloom.streaming import chained, words


@pytest.fixture(scope="module")
def source(spark):
    df, _ = make_lines(spark, random_docs(5, n_docs=4, max_lines=20))
    return df


def _land(df, landing, chunks):
    ordered = sorted(df.collect(), key=lambda r: (r.landed_at, r.line_id))
    size = (len(ordered) + chunks - 1) // chunks
    parts = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    return parts


def _run(spark, df, scratch, start):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    parts = _land(df, landing, 5)
    for stop_after in (2, len(parts)):
        for i in range(0, stop_after):
            target = os.path.join(landing, f"c{i:03d}")
            if not os.path.exists(target):
                spark.createDataFrame(parts[i], LINE_SCHEMA).coalesce(1).write.parquet(target)
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
        start(stream, ckpt, out).awaitTermination()
    return out


def test_word_count(spark, source, scratch):
    out = _run(spark, source, scratch, words.start_word_count)
    got = words.word_count_result(spark, out)
    exp = tq.word_counts(source)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_top_words(spark, source, scratch):
    out = _run(spark, source, scratch, lambda s, c, o: words.start_top_words(s, c, o, n=5))
    got = [tuple(r) for r in words.top_words_result(spark, out).orderBy(F.desc("cnt"), "token").collect()]
    assert got == [tuple(r) for r in tq.top_words(source, 5).collect()]


def test_chained_pairs_carry_across_batches(spark, source, scratch):
    out = _run(spark, source, scratch, chained.start_chained_pairs)
    got = chained.chained_pairs_result(spark, out)
    exp = tq.bounded_token_pairs(source)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def _by_hour(lines, column):
    timed = lines.where(F.col(column).isNotNull()).withColumn("window_start", F.date_trunc("hour", column))
    return tq.word_counts(timed, by=("window_start",)).select("window_start", "token", "cnt")


def test_each_hour_is_published_once(spark, source, scratch):
    # An empty line, made up for the test, lands an hour later and closes the newest hour.
    last = source.orderBy(F.desc("landed_at")).limit(1)
    closing = last.withColumns({"line": F.lit(""), "landed_at": F.expr("landed_at + INTERVAL 1 HOUR")})
    out = _run(spark, source.unionByName(closing), scratch, words.start_hourly_landed_counts)
    got = words.closed_windows(spark, out)
    exp = _by_hour(source, "landed_at")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_hours_of_writing(spark, source, scratch):
    start = lambda s, c, o: words.start_watermarked_written_counts(s, c, o, delay="3650 days")
    got = words.windowed_result(spark, _run(spark, source, scratch, start))
    exp = _by_hour(source, "written_at")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_newest_attempt_reads_one_folder(spark, scratch):
    for n in range(12):
        write_attempt(spark.createDataFrame([(n,)], "n int").coalesce(1), f"{scratch}/state/batch_id={n}")
    found = newest_attempt(spark, f"{scratch}/state", "batch_id", below=11)
    assert [r.n for r in found.collect()] == [10]
    assert all("batch_id=10/" in f for f in found.inputFiles())
