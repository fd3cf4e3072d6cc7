"""Token files, whitening and ranked search against brute force."""

import math
import os
import random
import re
import tracemalloc
import zlib
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm import ranked_search, token_files, whitening
from wordloom.sources.tables import fresh_dir


def texts(seed, n=160):
    """Made-up texts with odd characters, copies, very short and one very long one."""
    rnd = random.Random(seed)
    some = ["the", "The", "of", "rest", "naïve", "été", "ΣΑΣ", "鯖の味", "don't", "12", "a_b", "x\ty", " ", "\x00", "é", "<|endoftext|>"]
    new = lambda size: rnd.choice([" ", "\n", "  "]).join(rnd.choice(some + [f"w{rnd.randrange(200)}"] * 20) for _ in range(size))
    rows = [None, "", " \n ", "...", "the", "w1 w2", new(30_000)] + [new(rnd.randrange(1, 150)) for _ in range(n)]
    return list(enumerate(rows + rows[10:40] + [rows[9]] * 30))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).withColumn("start", F.lit("clash")).withColumn("m", F.lit(0)).repartition(5)


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, definition, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 20_000)  # several files
    rows = texts(1)
    random.Random(2).shuffle(rows)
    folder = fresh_dir(spark, "test_tokens")
    token_files.write_tokens(frame(spark, rows), definition, folder, end_id=1)
    plain = Tokenizer.from_file(definition)
    plain.encode_special_tokens = True
    expected, start = {}, 0
    for i, text in sorted(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids)
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_tokens(spark, folder).collect()} == expected
    files = spark.read.parquet(f"{folder}/files")
    assert files.count() > 1 and files.agg(F.sum("n_docs")).first()[0] == len(rows)
    some = token_files.read_tokens(spark, folder, only=[6, 11, 9999])
    assert {r.doc_id: tuple(r)[1:] for r in some.collect()} == {i: expected[i] for i in (6, 11)}
    assert token_files.read_tokens(spark, folder, only=[]).count() == 0


def test_token_files_of_odd_tables(spark, definition):
    for rows, counts in (([], []), ([(None, "a"), (None, None), (3, "b"), (3, "b")], [1, 2, 2, 2])):
        folder = fresh_dir(spark, "test_tokens")
        token_files.write_tokens(frame(spark, rows), definition, folder, end_id=1)
        assert sorted(r.n_tokens for r in token_files.read_tokens(spark, folder).collect()) == counts


def test_remembered_words_take_little_memory(definition):
    with open(definition, encoding="utf-8") as file:
        encoder = token_files.WordTokenizer(file.read())
    encoder.encode(["warm up"])
    tracemalloc.start()
    for i in range(20):
        encoder.encode([" ".join("".join(w) + "qrstuvwxyzabcdefghij"[i] for w in product("abcdefghijklmno", repeat=3))])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 6_000_000  # for 67,500 words


def test_words_are_encoded_right_after_others_are_forgotten(definition, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 150)
    with open(definition, encoding="utf-8") as file:
        encoder = token_files.WordTokenizer(file.read())
    for _, text in texts(4, n=60):
        assert encoder.encode([text])[0].tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


def test_damaged_token_files_are_refused():
    with pytest.raises(ValueError):
        token_files.read_index(b"x" * 40)


@pytest.mark.parametrize("size", [1, 100, 2**31, 2**51, 2**60])
def test_square_sums_are_exact(size):
    z = np.random.default_rng(3).integers(-size, size, (700, 3))
    assert whitening.square_sums(z).tolist() == [sum(int(v) ** 2 for v in column) for column in z.T]


def test_whitening_equals_exact_covariances(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]) @ rng.normal(size=(6, 6)) / 20
    x[100:200] = x[0]
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x.astype(np.float32))]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("x", F.lit("clash"))
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table.repartition(4)).collect()}
    assert set(got) == {(i, c) for i in range(300) for c in (1, 2, 3, 4)}

    points = {i: tuple(math.floor(256 * v) for v in row) for i, row in rows}
    fit = sorted(set(points.values()))
    n, total = len(fit), [sum(column) for column in zip(*fit)]
    centred = [[n * v - s for v, s in zip(p, total)] for p in fit]
    exact = np.array([[float(Fraction(sum(p[i] * p[j] for p in centred), n**3)) for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(exact)
    values, vectors = values[::-1], vectors[:, ::-1]
    for c in range(4):
        expected = np.array([(np.array(points[i]) - np.array(total) / n) @ vectors[:, c] for i in range(300)]) / values[c] ** 0.5
        mine = np.array([got[i, c + 1].whitened for i in range(300)])
        assert min(abs(mine - expected).max(), abs(mine + expected).max()) < 1e-8
        assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum())
    for i in (0, 7, 299):
        row = got[i, 1]
        assert row.n == n and row.identity_error < 1e-8
        assert row.deviation == sum((n * v - s) ** 2 for v, s in zip(points[i], total))


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 3.0]), (4, [2.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.component, abs(r.whitened)) for r in whitening.whiten(table).orderBy("vec_id").collect()] == [(3, 1, 1.0), (4, 1, 1.0)]
    assert whitening.whiten(table.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    held = {i: t for i, text in docs if (t := terms(text))}
    n, total = len(held), sum(map(len, held.values()))
    df = {}
    for t in held.values():
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    expected = set()
    for item, text in items:
        scores = []
        for i, t in held.items():
            m = 25 + 75 * len(t) * n // total
            weight = lambda x: math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1)))
            score = sum(weight(x) * (10**9 * t.count(x) // (1000 * t.count(x) + 8 * m)) for x in terms(text) if x in t)
            if score > 0:
                scores.append((-score, i))
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], start=1)}
    return expected


@pytest.mark.parametrize("small", [False, True])
def test_ranked_search_equals_brute_force(spark, monkeypatch, small):
    if small:  # many blocks, visits and passes
        for name, value in (("BLOCK", 300), ("HELD", 500), ("PAIRS", 200), ("QUERY_ROWS", 20)):
            monkeypatch.setattr(ranked_search, name, value)
    docs = texts(5)
    items = [(1, "w1 w2 w3 w3 The rest"), (2, "the"), (3, None), (4, "unheard-of"), (5, "ÉTÉ été w7 鯖の味 a_b")]
    items += [(10 + i, docs[20 + i][1]) for i in range(12)]
    folder = fresh_dir(spark, "test_search")
    ranked_search.write_index(frame(spark, docs + [(None, "w1")]), folder)
    queries = frame(spark, items + [(None, "w1"), (2, "the")], "item_id long, text string")
    got = [tuple(r) for r in ranked_search.search(spark, folder, queries).collect()]
    assert len(got) == len(set(got)) and set(got) == best_documents(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs, items = frame(spark, texts(6)[:9]), frame(spark, [(1, "the")], "item_id long, text string")
    for indexed, asked in ((docs.limit(0), items), (docs, items.limit(0))):
        folder = fresh_dir(spark, "test_search")
        ranked_search.write_index(indexed, folder)
        assert ranked_search.search(spark, folder, asked).count() == 0
