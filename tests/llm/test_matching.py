"""Similar documents, repeated passages and nearest vectors against brute force."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from wordloom.llm import jaccard_join, repeats, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(seed=3):
    """Made-up texts: random ones, edited copies of a few, shared passages and odd rows."""
    rnd = random.Random(seed)
    new = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    bases, passage = [new(n) for n in (40, 90, 200)], new(30)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "a b c d e", "x y " * 9]
    for i in range(150):
        words = list(rnd.choice(bases)) if i % 3 else new(rnd.randrange(1, 120))
        for _ in range(rnd.randrange(0, 6) if i % 3 else 0):
            words[rnd.randrange(len(words))] = f"edit{i}"
        if i % 5 == 0:
            at = rnd.randrange(len(words))
            words[at:at] = passage
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return list(enumerate(texts + texts[20:30]))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).repartition(4)


def test_components_equal_brute_force(spark):
    rows = documents()
    sets = {}
    for i, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(frame(spark, rows)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_a_short_text_is_linked_to_its_beginning(spark):
    """Five shingles and four of them are alike to exactly 80 %."""
    words = "one two three four five six seven eight nine".split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:8])), (3, "something else entirely")]
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(frame(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_partners_have_the_matches_asked_for():
    n, m = np.meshgrid(np.arange(1, 400), np.arange(1, 400))
    shared = -(-4 * (n + m) // 9)  # the fewest at a similarity of 80 %
    possible = shared <= np.minimum(n, m)
    kept = np.maximum(jaccard_join.least_shared(n) - jaccard_join.matches_asked(n), jaccard_join.least_shared(m) - jaccard_join.matches_asked(m))
    assert (shared - kept >= jaccard_join.matches_asked(n))[possible].all()


def test_final_join_finds_links_without_neighbourhoods(spark, monkeypatch):
    """With crowds of one no two sets meet, so every link has to come from the prefixes."""
    rows = documents(5)
    whole = {tuple(r) for r in jaccard_join.similar_documents(frame(spark, rows)).collect()}
    monkeypatch.setattr(jaccard_join, "CROWD", 1)
    monkeypatch.setattr(jaccard_join, "_meet", lambda sets, parts: sets.selectExpr("doc as a", "doc as b").limit(0))
    assert {tuple(r) for r in jaccard_join.similar_documents(frame(spark, rows)).collect()} == whole


def test_removed_words_equal_brute_force(spark):
    rows = documents(4)
    first, expected = {}, {}
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(frame(spark, rows), keep_text=True).collect()}
    assert got == expected


def test_empty_tables(spark):
    none = frame(spark, documents()[:1]).limit(0)
    assert jaccard_join.similar_documents(none).count() == repeats.remove_repeats(none).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 24))
    x[300:340] = x[0]  # a crowd of equal vectors
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x / np.linalg.norm(x, axis=1, keepdims=True))]
    odd = [(900, None), (920, [0.0] * 24), (940, [None] + [1.0] * 23), (960, [float("nan")] * 24), (980, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    base = np.array([v for _, v in rows])
    found = 0
    for q in range(0, 600, 20):
        score = (base * base[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:20]
        mine = sorted(got.pop(q))
        assert [r for r, _, _ in mine] == list(range(1, 21)) and all(score[v] == s for _, v, s in mine)
        found += len({v for _, v, _ in mine} & set(best.tolist()))
        if q == 0:
            assert [v for _, v, _ in mine] == list(range(300, 320))
    assert not got and found / 600 >= 0.9
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_another_length_disturb_nobody(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(v) for v in rng.normal(size=8)]) for i in range(100)]
    stray = [(1000, [1.0] * 9), (1001, [1.0] * 3), (1020, [2.0] * 3)]
    found = lambda rows: {tuple(r) for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()}
    clean = found(rows)
    assert len(clean) == 5 * 20 and found(rows + stray) == clean | {(1020, 1, 1001, 6.0)}


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in rng.normal(size=64)]) for i in range(15)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(q, i) for q in (0, 5, 10) for i in range(15) if i != q}
