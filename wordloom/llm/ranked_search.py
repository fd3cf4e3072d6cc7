"""Ranked search of texts in an index stratified by their length.

The weight of a term that occurs ``tf`` times in a document depends on nothing else but the
document's length normaliser ``m``.  The index therefore puts documents of equal ``m``, a
stratum, side by side, and sorts the postings of a stratum by term and ``tf``, so that a
search works out each weight once for a whole run of documents.  The most that a query can
score in a stratum follows from the largest ``tf`` of its terms there: strata are visited
from the most promising on, and those that can't reach a query's best hits are left out.

A term is a maximal run of letters A-Z, digits and characters beyond ASCII, A-Z in lower
case.  Terms are kept as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm import hashing

#: How strongly length counts, in percent, and how soon further occurrences stop counting, in thousandths.
LENGTH_PERCENT = 75
SATURATION = 8
#: Characters whose terms are counted at a time, which bounds a worker's memory.
CHARACTERS = 500_000
#: Postings, counting each document as 64 more, in a block of a stratum.
BLOCK = 1 << 17
#: Postings that a task holds to visit their strata in order, and pairs of query and posting scored at a time.
HELD = 1 << 19
PAIRS = 1 << 18
#: Rows (query, term) that are shipped to the tasks at a time; more queries take more passes.
QUERY_ROWS = 200_000

BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _count_terms(rows: DataFrame, ident: str, text: str) -> DataFrame:
    """``id``, ``n_terms`` and, side by side, its distinct ``terms`` and how often each occurs (``tfs``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in hashing.slices(texts, CHARACTERS):
                plain = [(t or "").encode("utf-8", "replace").translate(BREAKS).decode() for t in texts[a:b]]
                terms, begins = hashing.word_hashes(plain, lower=True)
                sizes = np.diff(begins)
                owner = np.repeat(np.arange(b - a), sizes)
                order = np.lexsort((terms, owner))
                terms = terms[order]
                new = np.ones(len(terms), dtype=bool)
                new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(new)
                ends = pa.array(np.searchsorted(owner[first], np.arange(b - a + 1)), pa.int32())
                tfs = np.diff(np.append(first, len(terms))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.array(sizes.astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(terms[first].view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(tfs)),
                    ],
                    ["id", "n_terms", "terms", "tfs"],
                )

    known = rows.select(F.col(ident).cast("long").alias("id"), text).filter("id IS NOT NULL")
    return known.mapInArrow(count, "id long, n_terms long, terms array<long>, tfs array<int>")


def _strata(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to about ``size`` postings of documents of equal ``m``, with their postings in runs of equal term and tf."""
    for batch in batches:
        m, ids = batch.column("m").to_numpy(), batch.column("id").to_numpy()
        terms, tfs = (batch.column(c).flatten().to_numpy() for c in ("terms", "tfs"))
        sizes = batch.column("terms").value_lengths().to_numpy().astype(np.int64)
        share = np.cumsum(sizes + 64) // size
        new = np.ones(len(m), dtype=bool)
        new[1:] = (m[1:] != m[:-1]) | (share[1:] != share[:-1])
        first = np.append(np.flatnonzero(new), len(m))
        ends = np.append(0, np.cumsum(sizes))
        for a, b in zip(first[:-1], first[1:]):
            part = slice(ends[a], ends[b])
            doc = np.repeat(np.arange(b - a, dtype=np.int32), sizes[a:b])
            order = np.lexsort((tfs[part], terms[part]))
            term, tf = terms[part][order], tfs[part][order]
            change = np.ones(len(term), dtype=bool)
            change[1:] = (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])
            runs = np.flatnonzero(change)
            lists = [ids[a:b], term[runs], tf[runs], np.diff(np.append(runs, len(term))).astype(np.int32), doc[order]]
            columns = [pa.array(m[a : a + 1])] + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists]
            yield pa.RecordBatch.from_arrays(columns, ["m", "ids", "terms", "tfs", "sizes", "docs"])


def write_index(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Indexes every whole text; ``folder`` must not exist.

    Documents without a term, or without an id, aren't part of the index.  ``folder``
    holds the terms of each document (``documents``) and the strata (``strata``).
    """
    spark = docs.sparkSession
    _count_terms(docs, doc_id, text).filter("n_terms > 0").write.parquet(f"{folder}/documents")
    counted = spark.read.parquet(f"{folder}/documents")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    m = F.lit(100 - LENGTH_PERCENT) + F.expr(f"({LENGTH_PERCENT} * n_terms * {n}L) div {total}L")
    # A stratum of very many documents is spread over several tasks by their ids.
    ordered = counted.withColumn("m", m).repartitionByRange("m", F.xxhash64("id")).sortWithinPartitions("m")
    size = BLOCK
    blocks = ordered.select("m", "id", "terms", "tfs").mapInArrow(
        lambda batches: _strata(batches, size), "m long, ids array<long>, terms array<long>, tfs array<int>, sizes array<int>, docs array<int>"
    )
    # Spark reads a group of rows at once, and a row holds up to a few megabytes.
    blocks.write.option("parquet.block.row.count.limit", 16).parquet(f"{folder}/strata")


class _Queries:
    """Queries as rows (query, term, weight), and the best hits found for each so far."""

    def __init__(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int, pairs: int):
        self.terms, self.term = np.unique(term, return_inverse=True)
        order = np.lexsort((self.term, query))
        self.names, self.query = np.unique(query[order], return_inverse=True)
        self.term, self.weight, self.k = self.term[order], weight[order].astype(np.float64), k
        self.pairs = pairs
        self.hits = np.zeros(0, dtype=[("query", np.int64), ("score", np.int64), ("doc", np.int64)])
        self.least = np.ones(len(self.names))  # the score from which on a hit counts

    def open(self, block: dict) -> tuple[np.ndarray, tuple] | None:
        """The block's postings of terms asked for, and the most that each query can score in it."""
        at = np.searchsorted(self.terms, block["terms"])
        asked = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == block["terms"])
        if not len(asked):
            return None
        tfs = block["tfs"][asked].astype(np.int64)
        kinds, which = np.unique(tfs, return_inverse=True)
        impact = (1_000_000_000 * kinds // (1000 * kinds + SATURATION * block["m"])).astype(np.float64)[which]
        ends = np.append(0, np.cumsum(block["sizes"], dtype=np.int64))
        most = np.zeros(len(self.terms))
        most[at[asked]] = impact  # runs of a term are in order of tf, so the last one is the largest
        bound = np.bincount(self.query, self.weight * most[self.term], len(self.names))
        sizes = ends[asked + 1] - ends[asked]
        take = np.repeat(ends[asked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        first = np.searchsorted(at[asked], np.arange(len(self.terms) + 1))
        places = np.append(0, np.cumsum(sizes))[first]
        return bound, (block["ids"].copy(), block["docs"][take], np.repeat(impact, sizes), places)

    def visit(self, bound: np.ndarray, postings: tuple) -> None:
        """Scores the documents of a block for the queries that could find a hit there."""
        ids, docs, impact, places = postings
        lengths = (places[self.term + 1] - places[self.term]) * (bound >= self.least)[self.query]
        load = np.cumsum(np.bincount(self.query, lengths, len(self.names)) + len(ids) * (bound >= self.least))
        for step in range(int(load[-1]) // self.pairs + 1):
            queries = np.flatnonzero((load // self.pairs == step) & (bound >= self.least))
            if not len(queries):
                continue
            slot = np.full(len(self.names), -1)
            slot[queries] = np.arange(len(queries))
            rows = np.flatnonzero((slot[self.query] >= 0) & (lengths > 0))
            sizes = lengths[rows]
            take = np.repeat(places[self.term[rows]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            cell = np.repeat(slot[self.query[rows]] * len(ids), sizes) + docs[take]
            score = np.bincount(cell, np.repeat(self.weight[rows], sizes) * impact[take], len(queries) * len(ids))
            score = score.reshape(len(queries), len(ids))
            least = self.least[queries]
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(score, -self.k, axis=1)[:, -self.k])
            query, doc = np.nonzero(score >= least[:, None])
            new = np.empty(len(query), dtype=self.hits.dtype)
            new["query"], new["score"], new["doc"] = queries[query], score[query, doc], ids[doc]
            self._keep(new)

    def _keep(self, new: np.ndarray) -> None:
        hits = np.concatenate([self.hits, new])
        hits = hits[np.lexsort((hits["doc"], -hits["score"], hits["query"]))]
        place = np.arange(len(hits)) - np.searchsorted(hits["query"], hits["query"])
        self.hits = hits[place < self.k]
        full = hits[place == self.k - 1]
        self.least[full["query"]] = full["score"]


def search(spark: SparkSession, folder: str, items: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``): the ``k`` indexed documents that answer each item best.

    A term held by ``df`` of ``N`` documents weighs w = floor(1000 ln((2 N + 2) / (2 df + 1)));
    a document scores w (10^9 tf div (1000 tf + 8 m)) for every term of the item, repeated ones
    each time.  Only scores above 0 count, and ties go to the smaller id.  An item without
    terms finds nothing; items with equal ids are one item that has the terms of each of
    their different texts.  Every item is compared with the whole index.
    """
    counted = _count_terms(items.select(item_id, text).distinct(), item_id, text)
    asked = counted.select("id", F.explode(F.arrays_zip("terms", "tfs")).alias("t"))
    asked = asked.groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.tfs").alias("times"))
    passes = 1 + asked.count() // QUERY_ROWS
    n = spark.read.parquet(f"{folder}/documents").count()
    strata = spark.read.parquet(f"{folder}/strata")
    parts = [_search_part(strata, asked.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == i), n, k) for i in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_part(strata: DataFrame, asked: DataFrame, n: int, k: int) -> DataFrame:
    """Each task's best hits for a bounded number of queries."""
    rows = np.array([tuple(r) for r in asked.collect()], dtype=np.int64).reshape(-1, 3)
    terms = np.unique(rows[:, 1])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, dtype=np.int64)
        for batch in batches:
            found, sizes = (batch.column(c).flatten().to_numpy() for c in ("terms", "sizes"))
            for a in range(0, len(found), BLOCK):
                some = found[a : a + BLOCK]
                at = np.searchsorted(terms, some)
                at[np.append(terms, 0)[at] != some] = len(terms)
                total += np.bincount(at, sizes[a : a + BLOCK], len(terms) + 1).astype(np.int64)
        some = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(terms[some]), pa.array(total[some])], ["term", "df"])

    held = strata.select("terms", "sizes").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = {r.term: r.df for r in held.collect()} if len(terms) else {}
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held_by + 1))) for t, held_by in df.items()}
    rows = rows[np.isin(rows[:, 1], np.array(list(weight), dtype=np.int64))]
    weights = rows[:, 2] * np.array([weight[t] for t in rows[:, 1].tolist()], dtype=np.int64)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Queries(rows[:, 0], rows[:, 1], weights, k, PAIRS)
        held, size = [], 0

        def visit_all() -> None:
            for bound, postings in sorted(held, key=lambda x: -x[0].sum()):
                if (bound >= queries.least).any():
                    queries.visit(bound, postings)
            held.clear()

        for batch in batches if len(rows) else ():
            lists = {c: batch.column(c) for c in ("ids", "terms", "tfs", "sizes", "docs")}
            for i, m in enumerate(batch.column("m").to_pylist()):
                block = queries.open({"m": m, **{c: x[i].values.to_numpy() for c, x in lists.items()}})
                if block:
                    held.append(block)
                    size += len(block[1][1])
                if size > HELD:
                    visit_all()
                    size = 0
        visit_all()
        best = queries.hits
        columns = [queries.names[best["query"]], best["doc"], best["score"]]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["item_id", "doc_id", "score"])

    return strata.mapInArrow(hits, "item_id long, doc_id long, score long")
