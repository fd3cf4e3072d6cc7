"""Text queries against a brute-force Python statement of their rules.

Inputs are made-up documents with odd characters (tabs, CR, vertical tab,
no-break spaces, accents, CJK, emoji, doubled spaces, empty lines).
"""

import pytest
from pyspark.sql import functions as F

from tests import model as m
from tests.helpers import as_dict, make_lines, random_docs
from wordloom.plans import text_queries as tq


@pytest.fixture(scope="module", params=[1, 2])
def corpus(request, spark):
    docs = random_docs(request.param) + [("AK/empty", ""), ("AK/spaces", "   \n \n"), ("AA/one", "word")]
    return make_lines(spark, docs)


@pytest.mark.parametrize("kind", ["raw", "space", "alnum", "nonword", "whitespace"])
def test_token_tables(corpus, kind):
    df, rows = corpus
    got = sorted((r.line_id, r.pos, r.token) for r in getattr(tq, "tokens_" + kind)(df).collect())
    exp = sorted((lid, i, t) for lid, _, line in rows for i, t in enumerate(m.tokens(line, kind)))
    assert got == exp


def test_counts(corpus):
    df, rows = corpus
    assert as_dict(tq.raw_word_count(df), "token") == m.raw_counts(rows)
    assert as_dict(tq.bounded_token_count(df), "token") == m.count_class(rows, "alnum", m.BOUNDED)
    assert as_dict(tq.space_word_counts(df), "token") == m.count_class(rows, "space", m.WORD)
    assert as_dict(tq.whitespace_token_count(df), "token") == m.count_class(rows, "whitespace", m.BOUNDED)
    assert as_dict(tq.number_token_count(df), "token") == m.count_class(rows, "whitespace", m.NUMBER)
    assert as_dict(tq.word_counts(df), "token") == m.count_class(rows, "whitespace", m.WORD)


def test_thresholds_and_rankings(corpus):
    df, rows = corpus
    words = m.count_class(rows, "whitespace", m.WORD)
    assert [(r.token, r.cnt) for r in tq.top_words(df, 5).collect()] == m.top_k(words, 5)
    space = m.count_class(rows, "space", m.WORD)
    assert [(r.cnt, r.token) for r in tq.top_word_frequencies(df, 4).collect()] == m.top_distinct(space, 4)
    assert as_dict(tq.frequent_words(df, 3), "token") == {k: v for k, v in space.items() if v >= 3}
    longs = m.count_class(rows, "whitespace", m.LONGWORD)
    assert as_dict(tq.exact_count_words(df, 2), "token") == {k: v for k, v in longs.items() if v == 2}


@pytest.mark.parametrize("span", [4, 1 << 20])
def test_chained_pairs(corpus, span):
    df, rows = corpus
    assert as_dict(tq.raw_word_pairs(df, block_span=span), "pair") == m.chained(rows, "raw", None, None, True)
    assert as_dict(tq.bounded_token_pairs(df, block_span=span), "pair") == m.chained(rows, "alnum", m.BOUNDED)
    assert as_dict(tq.chained_word_pair_counts(df, block_span=span), "pair") == m.chained(rows, "nonword", m.WORD)


def test_in_line_pairs(corpus):
    df, rows = corpus
    wins = m.windows(rows, True)
    key = [(a + " " + b) if b is not None else a for a, b in wins
           if m.is_(m.WORD, a) and m.is_(m.WORD, b if b is not None else a)]
    exp = {k: key.count(k) for k in set(key)}
    assert as_dict(tq.exact_count_bigrams(df, 1), "pair") == {k: v for k, v in exp.items() if v == 1}
    pairs = m.windows(rows, False)
    words = [a + " " + b for a, b in pairs if m.is_(m.WORD, a) and m.is_(m.WORD, b)]
    assert as_dict(tq.true_word_bigrams(df), "pair") == {k: words.count(k) for k in set(words)}
    nums = [a + " " + b for a, b in pairs if m.is_(m.NUMBER, a) and m.is_(m.WORD, b)]
    assert as_dict(tq.number_word_bigram_counts(df), "pair") == {k: nums.count(k) for k in set(nums)}
    assert as_dict(tq.number_context_pair_counts(df), "pair") == m.number_context(rows)


def test_stripes(corpus):
    df, rows = corpus
    raw = {r.token: dict(r.stripe) for r in tq.raw_word_stripes(df).collect()}
    assert raw == m.stripes(rows, "raw", lone=True)
    bounded = {r.token: dict(r.stripe) for r in tq.bounded_token_stripes(df).collect()}
    assert bounded == m.stripes(rows, "alnum", m.BOUNDED)


def test_laws(corpus):
    df, rows = corpus
    raw = tq.raw_word_stripes(df)
    flat = raw.select("token", F.explode("stripe").alias("neighbor", "cnt"))
    mirrored = flat.select(F.col("neighbor").alias("token"), F.col("token").alias("neighbor"), "cnt")
    assert flat.exceptAll(mirrored).count() == 0
    assert {r.token for r in raw.collect()} == set(as_dict(tq.raw_word_count(df), "token"))
    pairs = as_dict(tq.bounded_token_pairs(df), "pair")
    ends = {}
    for p, c in pairs.items():
        t = p.rsplit(":", 1)[1]
        ends[t] = ends.get(t, 0) + c
    assert ends == as_dict(tq.bounded_token_count(df), "token")
    rel = tq.neighbor_relative_frequency(df).groupBy("token").agg(F.sum("rel").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in rel)


def test_partitioning_does_not_change_results(corpus):
    df, _ = corpus
    for n in (1, 7):
        again = df.repartition(n)
        for q in (tq.raw_word_pairs, tq.bounded_token_pairs, tq.raw_word_count):
            assert q(again).exceptAll(q(df)).count() == 0


def test_documented_edge_cases(spark):
    df, _ = make_lines(spark, [("AA/x", "Alpha bravo, alpha-bravo\ncharlie")])
    assert as_dict(tq.bounded_token_count(df), "token") == {"alpha": 2, "bravo": 2, "charlie": 1}
    assert as_dict(tq.word_counts(df), "token") == {"alpha": 1, "charlie": 1}
    assert as_dict(tq.bounded_token_pairs(df), "pair") == {
        ":alpha": 1, "alpha:bravo": 2, "bravo:alpha": 1, "bravo:charlie": 1}
    assert {r.token: dict(r.stripe) for r in tq.bounded_token_stripes(df).collect()} == {
        "alpha": {"bravo": 2}, "bravo": {"alpha": 2}}
    assert as_dict(tq.exact_count_bigrams(df, 1), "pair") == {"charlie": 1}

    df, _ = make_lines(spark, [("AA/x", " lead  gap \n\n   \nend")])
    assert as_dict(tq.raw_word_count(df), "token") == {"": 3, "lead": 1, "gap": 1, "end": 1}
    assert as_dict(tq.raw_word_pairs(df), "pair") == {"lead:": 1, "gap:": 1}
    stripes = {r.token: dict(r.stripe) for r in tq.raw_word_stripes(df).collect()}
    assert stripes["end"] == {}

    df, _ = make_lines(spark, [("AA/x", "5 cats nap\n5 cats")])
    assert as_dict(tq.number_context_pair_counts(df), "pair") == {"5:cats": 2, "5:nap": 1}
    df, _ = make_lines(spark, [("AA/x", "a:b c a b:c")])
    assert as_dict(tq.raw_word_pairs(df), "pair") == {"a:b:c": 2, "c:a": 1}
    df, _ = make_lines(spark, [("AA/x", "Crèmes snake_case")])
    assert as_dict(tq.chained_word_pair_counts(df), "pair") == {":cr": 1, "cr:mes": 1}
    assert as_dict(tq.bounded_token_count(df), "token") == {"snake": 1}
    df, _ = make_lines(spark, [("AA/x", "delta delta delta")])
    assert {r.token: dict(r.stripe) for r in tq.bounded_token_stripes(df).collect()} == {"delta": {"delta": 4}}
    df, _ = make_lines(spark, [("AA/x", "b a c a b")])
    assert [(r.token, r.cnt) for r in tq.top_words(df, 2).collect()] == [("a", 2), ("b", 2)]
    assert [(r.cnt, r.token) for r in tq.top_word_frequencies(df, 2).collect()] == [(2, "b"), (1, "c")]


def test_threshold_applies_to_totals(spark):
    docs = [("AA/x", " ".join(["often"] * 600)), ("AB/y", " ".join(["often"] * 600))]
    df, _ = make_lines(spark, docs)
    assert as_dict(tq.frequent_words(df.repartition(2, "path"), 1000), "token") == {"often": 1200}


@pytest.mark.parametrize("kind,pattern", [("raw", None), ("alnum", m.BOUNDED), ("nonword", m.WORD),
                                          ("whitespace", m.WORD), ("space", m.WORD)])
def test_line_ends_match_the_tokenizers(corpus, kind, pattern):
    from wordloom.functions import tokenize as tk

    df, rows = corpus
    if pattern is None:
        first, last = tk.raw_ends(F.col("line"))
    else:
        first, last = tk.kept_ends(F.col("line"), kind, pattern.pattern)
    got = {r.line_id: (r.a, r.b) for r in df.select("line_id", first.alias("a"), last.alias("b")).collect()}
    for line_id, _, line in rows:
        toks = [t for t in m.tokens(line, kind) if pattern is None or m.is_(pattern, t)]
        assert got[line_id] == ((toks[0], toks[-1]) if toks else (None, None))
