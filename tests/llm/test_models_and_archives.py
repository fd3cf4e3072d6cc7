"""Tokenizer, line classifier, mixing and archives, on rows made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wordloom.llm import archives, line_classifier, mixing, queries, tokenizer


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)


def test_ids_equal_the_reference_encoder(spark, ranks):
    tokens = tokenizer.read_ranks(ranks)
    encoder = tiktoken.Encoding(
        "test", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\t", " ", "a", "the", "ing", "'s", "'ll", "12", "漢字", "é", "😀", "!!", "\x00", "<unk>", "⁇"]
    texts = [None, "", " " * 3000, "a" * 5000] + ["".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    for r in tokenizer.encode_texts(docs, ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == encoder.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
    assert tokenizer.encode_texts(docs.limit(0), ranks).count() == 0


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    good, ties = rng.normal(size=4), rng.normal(size=(2, 2))
    weight = {}
    for n in range(16):
        s = [n >> k & 1 for k in range(4)]
        weight[tuple(s)] = np.exp(sum(g * x for g, x in zip(good, s)) + sum(ties[a, b] for a, b in zip(s, s[1:])))
    total = sum(weight.values())
    p, pairs = line_classifier.forward_backward(np.append(good, 0.3), ties, np.array([0, 4]), np.array([4, 1]))
    assert np.allclose(p[:4], [sum(w for s, w in weight.items() if s[k]) / total for k in range(4)])
    assert np.isclose(p[4], 1 / (1 + np.exp(-0.3)))
    assert np.isclose(pairs[1, 0], sum(w * sum(a > b for a, b in zip(s, s[1:])) for s, w in weight.items()) / total)


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = queries.scored_documents(spark, sf01).join(labels, "doc_id").filter("held_out").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    assert len(rows) > 50 and right > 0.95 and all(0 <= r.score <= 1 for r in rows)


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "A line.\n" * 3000)], "doc_id long, text string").withColumn("score", F.lit("x"))
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    scored = line_classifier.score_documents(docs, line_classifier.train(docs, nothing))
    assert [r.score for r in scored.collect()] == pytest.approx([0.5] * 3)


def filled(supply, weights, total, epochs):
    """What each leaf gives, by raising all siblings' shares until the budget is used up."""
    def share(node, budget):
        if node in supply:
            return {node: budget}
        children = {leaf[: len(node) + 1] for leaf in supply if leaf[: len(node)] == node}
        room = {c: epochs * sum(n for leaf, n in supply.items() if leaf[: len(c)] == c) for c in children}
        low, high = 0.0, 1e9
        for _ in range(200):
            level = (low + high) / 2
            if sum(min(room[c], weights.get(c, 1) * level) for c in children) < budget:
                low = level
            else:
                high = level
        return {leaf: x for c in children for leaf, x in share(c, min(room[c], weights.get(c, 1) * high)).items()}
    return share((), min(total, epochs * sum(supply.values())))


def given(spark, folder, supply, *rest):
    rows = spark.createDataFrame([(*leaf, n) for leaf, n in supply.items()], "a string, b string, n long")
    return {(r.a, r.b): r.given for r in mixing.budgets(rows, ["a", "b"], *rest, folder).collect()}


def test_budgets_go_to_siblings_first(spark, scratch):
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert given(spark, f"{scratch}/1", supply, {}, 100, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert given(spark, f"{scratch}/2", supply, {("b",): 0.0}, 500, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 0}
    assert given(spark, f"{scratch}/3", supply, {}, 1000, 2) == {("a", "x"): 20, ("a", "y"): 200, ("b", "z"): 200}
    rnd = random.Random(3)
    supply = {(rnd.choice("abcd"), str(i)): 2 ** rnd.randrange(20) for i in range(60)}
    weights = {("a",): 0.5, ("b",): 3.0} | {leaf: rnd.random() for leaf in list(supply)[:30]}
    assert given(spark, f"{scratch}/4", supply, weights, 2_000_000, 2) == pytest.approx(filled(supply, weights, 2_000_000, 2), abs=1e-2)


def test_mixture_of_very_many_sources(spark):
    docs = spark.range(200_000).selectExpr("id as doc_id", "concat('site', id) as source", "'some text' as text")
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {("site7",): 3.0}, epochs=3)
    assert mixed.filter("source = 'site7'").count() in (2, 3) and abs(mixed.count() - 200_000) < 20
    half = mixing.mix_sources(docs, {"source": F.col("source")}, {}, total=500_000)
    assert abs(half.count() - 125_000) < 2000
    assert mixing.mix_sources(docs, {"source": F.col("source")}, {}, total=10**9, epochs=2).count() == 400_000


def test_chosen_documents_come_first_in_their_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("aab"), rnd.randrange(9)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").withColumn("text", F.lit("x"))
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {}, total=7000, tokens=F.col("n"), seed=4)
    taken = {(r.doc_id, r.epoch) for r in mixed.collect()}
    for source in "ab":
        total = sum(n for _, s, n in rows if s == source)
        full, rest = divmod(3500, total)
        drawn = docs.select(mixing.drawn([F.lit(source)], 4)).first()[0]
        key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(4), F.lit(full).cast("long")), 2)
        expected = {(i, e) for i, s, _ in rows if s == source for e in range(full)}
        for r in docs.filter(F.col("source") == source).orderBy(key).collect():
            if r.n * drawn > rest:
                break
            rest -= r.n
            expected.add((r.doc_id, full))
        assert {t for t in taken if rows[t[0]][1] == source} == expected


def test_shares_hold_in_token_ids_for_every_script(spark, ranks):
    # Made-up sentences, one language without spaces between words.
    texts = {"en": "The committee will publish its report about the new library in spring. ", "zh": "委员会将在春天发表关于新图书馆的报告。"}
    rows = [(i, lang, texts[lang] * (i % 5 + 1)) for i, lang in enumerate(["en", "zh"] * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    docs = tokenizer.encode_texts(docs, ranks).select("doc_id", "lang", "text", "n_tokens")
    for tokens, far in ((F.col("n_tokens"), 0.01), (None, 0.2)):
        mixed = mixing.mix_sources(docs.withColumn("ids", F.col("n_tokens")), {"lang": F.col("lang")}, {}, total=10_000, tokens=tokens)
        taken = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("ids").alias("n")).collect()}
        assert abs(taken["zh"] / sum(taken.values()) - 0.5) < far


def test_mixture_has_its_weights(spark):
    rows = [(i, "s1" if i % 10 else "s2", "w " * (i % 7 + 1)) for i in range(2000)] + [(3000, None, None), (3001, "s1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("rest", F.lit(0))
    words = F.size(F.split(F.rtrim("text"), " "))
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {}, total=3000, tokens=F.when(F.col("text") != "", words))
    got = {r.source: (r.n, r.e) for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("e")).collect()}
    assert 1493 <= got["s1"][0] <= 1507 and 1493 <= got["s2"][0] <= 1507 and got["s2"][1] >= 1
    assert mixed.count() == mixed.select("doc_id", "epoch").distinct().count()
    assert mixing.mix_sources(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def arc(version, records):
    """A made-up ARC file."""
    extra = b" 200 - - 0 x.arc" if version == 2 else b""
    about = b"%d 0 test\nfields\n" % version
    data = b"filedesc://x.arc 0.0.0.0 20200102030405 text/plain" + extra + b" %d\n" % len(about) + about + b"\n"
    for url, block in records:
        data += url + b" 192.0.2.1 20200102030405 text/html" + extra + b" %d\n" % len(block) + block + b"\n"
    return data


def test_archives_keep_every_payload(spark, scratch):
    page = lambda key, body: b"HTTP/1.1 200 OK\r\nX-Record-Key: %d\r\n\r\n" % key + body
    long_ = b"WARC/1.1\r\n\r\n\r\n\r\n" + b"\xff\x00 x" * 50
    os.makedirs(f"{scratch}/arc")
    files = [arc(1, [(b"http://a/b c", page(7, long_)), (b"http://a/", page(2, b""))]),
             arc(2, [(b"http://b/", page(5, long_)), (b"http://c/", page(1, b"short")), (b"http://d/", page(9, b"short")), (b"ftp://e", b"raw")])]
    for i, data in enumerate(files):
        with open(f"{scratch}/arc/{i}.arc", "wb") as out:
            out.write(data)
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    rows = archives.read_warc(spark, f"{scratch}/warc", payload=True).collect()
    ids = {r.record_id: r.key for r in rows}
    got = {r.key: (r.record_type, bytes(r.payload), r.payload_bytes, ids.get(r.refers_to)) for r in rows}
    assert got == {7: ("revisit", b"", len(long_), 5), 2: ("response", b"", 0, None), 5: ("response", long_, len(long_), None),
                   1: ("response", b"short", 5, None), 9: ("response", b"short", 5, None), None: ("resource", b"raw", 3, None)}
    with pytest.raises(ValueError):
        list(archives.arc_records(files[0][:-20]))
