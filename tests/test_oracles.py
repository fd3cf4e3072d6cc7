"""Each query against its DuckDB statement over the same Parquet tables."""

import os

import duckdb
import pytest

from tests.helpers import norm
from wordloom.plans import  runs
from wordloom.plans import text_queries as tq


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("corpus_lines", "count_outputs", "passengers", "dump_lines", "run_series", "prose_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf01):
    return _duck(sf01)


def test_exact_count_queries_with_small_counts(spark, sf01, duck):
    lines = runs.corpus_lines(spark, sf01)
    for query, sql, key in (
        (tq.exact_count_words, tq.EXACT_COUNT_WORDS_SQL, "token"),
        (tq.exact_count_bigrams, tq.EXACT_COUNT_BIGRAMS_SQL, "pair"),
        (tq.exact_count_chained_pairs, tq.EXACT_COUNT_CHAINED_PAIRS_SQL, "pair"),
    ):
        got = norm(tuple(r) for r in query(lines, 10).collect())
        exp = norm(duck.execute(sql.replace("= 1000", "= 10")).fetchall())
        assert got == exp and len(got) > 0
