"""Articles across block borders, counts with their past, changes between runs, the next word."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import LINE_SCHEMA, make_lines
from wordloom.operators.history import CountHistory
from wordloom.plans import next_words, run_changes, word_history


def dump(seed, n=300):
    """Made-up dump lines: text, complete and damaged markup in any order."""
    rnd = random.Random(seed)
    some = ["", "alpha beta", " </doc>", "<document", "beta the", "the"]
    marks = ['<doc id="7" url="u" title="A "b" > c">', "<doc ", '<doc title="x" id="">', "</doc>", "</doc>"]
    return "\n".join(rnd.choice(marks if rnd.random() < 0.25 else some) for _ in range(n))


def landed(spark, days):
    rows = [(i, f"AA/{i}", text, None, dt.datetime(2026, 3, day, 23, 59, tzinfo=dt.timezone.utc)) for i, (day, text) in enumerate(days)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_history_after_stops_repeats_and_compaction(spark, scratch):
    lines = landed(spark, [(2, "a a b"), (3, "..."), (5, "a c"), (6, "c"), (9, "b a")])
    day = lambda d: dt.date(2026, 3, d)
    expected = {("a", day(2), day(5), 2), ("a", day(5), day(9), 3), ("a", day(9), None, 4), ("b", day(2), day(9), 1),
                ("b", day(9), None, 2), ("c", day(5), day(6), 1), ("c", day(6), None, 2)}
    rows = lambda table: {tuple(r) for r in table.collect()}
    for i, compact_after in enumerate((1, 2, 100)):
        root = os.path.join(scratch, str(i))
        word_history.word_count_history_job(lines.where("line_id < 3"), root, compact_after)  # stopped half-way
        assert rows(word_history.word_count_history_job(lines, root, compact_after)) == expected
        assert rows(word_history.word_count_history_job(lines, root, compact_after)) == expected
        table = CountHistory(spark, root)
        assert table.days() == [day(d) for d in (2, 3, 5, 6, 9)]
        table.compact()
        assert rows(table.read()) == expected and table.compact() == []
        assert rows(table.after(day(5))) == {("a", 3), ("b", 1), ("c", 1)}
        with pytest.raises(ValueError):
            table.apply(day(4), lines.select(F.lit("x").alias("token")))


def test_a_day_writes_only_its_own_changes_and_compaction_clears_up(spark, scratch):
    table = CountHistory(spark, scratch)
    for d in range(1, 5):
        assert table.apply(dt.date(2026, 3, d), spark.createDataFrame([(f"w{d}",)], "token string"))
        newest = [f for f in os.listdir(scratch) if f.startswith(f"day=2026-03-0{d}.")]
        assert spark.read.parquet(os.path.join(scratch, newest[0])).count() == 1
    other = CountHistory(spark, scratch)
    assert len(other.compact()) == 4  # another run's folders stay for whoever keeps the storage
    table.apply(dt.date(2026, 3, 5), spark.createDataFrame([("w5",)], "token string"))
    before = len(os.listdir(scratch))
    assert len(table.compact()) == 1 and len(os.listdir(scratch)) == before  # one folder came, one of its own went
    assert table.read().count() == 5


def test_changes_replay_to_every_run(spark, scratch):
    # Made-up saved counts, some of them deliberately malformed or sent twice.
    saved = [("a", 1, "x\t1"), ("a", 1, "y\t2"), ("a", 1, "y\t2"), ("a", 3, "x\t1"), ("a", 3, "z\t9"), ("a", 3, "bad 1"),
             ("a", 4, "bad"), ("a", 7, "x\t5"), ("b", 3, "x\t1"), ("b", 9, "\t3"), ("b", 9, "x\t1")]
    table = spark.createDataFrame([(i, run, job, "part-r-00000", line) for i, (job, run, line) in enumerate(saved)],
                                  "line_id bigint, run_id bigint, job string, part_file string, line string")
    changes = run_changes.saved_run_changes_job(table, scratch).collect()
    for job in "ab":
        state = {}
        for run in sorted({r for j, r, _ in saved if j == job}):
            for c in (c for c in changes if (c.job, c.run_id) == (job, run)):
                assert state.get(c.key) == c.old_cnt
                assert c.change == ("added" if c.old_cnt is None else "removed" if c.new_cnt is None else "changed")
                state.pop(c.key, None)
                if c.new_cnt is not None:
                    state[c.key] = c.new_cnt
            lines = {line for j, r, line in saved if (j, r) == (job, run) and "\t" in line}
            assert state == {line.split("\t")[0]: int(line.split("\t")[1]) for line in lines}
    assert {r.line_id for r in spark.read.parquet(os.path.join(scratch, "rejects")).collect()} == {5, 6}


def test_probabilities_of_the_next_word_add_up(spark, scratch):
    lines, _ = make_lines(spark, [("AA/a", "a b a b c\nb a a c d\nd d a, b"), ("AK/b", "a b x\nq a")])
    next_words.next_word_model_job(lines, scratch).collect()
    known = [r.w for r in spark.read.parquet(os.path.join(scratch, "seconds")).collect()]
    asked = spark.createDataFrame([(u, w) for u in ("a", "b", "d", "never") for w in [*known, "unseen"]], "u string, w string")
    sums = next_words.with_probability(spark, scratch, asked).groupBy("u").agg(F.sum("p").alias("p")).collect()
    assert len(sums) == 4 and all(r.p == pytest.approx(1) for r in sums)


def test_next_word_without_training_text(spark, scratch):
    lines, _ = make_lines(spark, [("AK/b", "a b\nc d")])
    assert [tuple(r) for r in next_words.next_word_model_job(lines, scratch).collect()] == [("AK/b", 2, 1.0)]
