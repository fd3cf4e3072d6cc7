"""Removal of passages that an earlier document has word for word.

A passage of ``WINDOW`` words always holds one of the blocks of ``BLOCK`` words into which
the other document is cut.  So every document's non-overlapping blocks are the index, and
every run of ``BLOCK`` words is a probe.  Where a probe hits, the windows around it are
compared, which extends the hit to the whole repeat.

Hashes travel packed, one row for many documents, and a hash that several documents of a
batch have is sent once; no pair of documents is ever listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.hashing import runs, slices, word_hashes

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
LOW = np.uint64(0xFFFFFFFE)


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind)


def _codes(h: np.ndarray, parts: int) -> np.ndarray:
    """The part of a block hash and its low bits, the last one free, in one number."""
    return ((h >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | h & LOW


def _packed(keys: np.ndarray, parts: int, **columns: np.ndarray) -> Iterator[tuple]:
    """For each value of ``keys``: it, and the bytes of the rows that have it."""
    order = np.argsort(keys, kind="stable")
    at = np.searchsorted(keys[order], np.arange(parts + 1))
    for p in range(parts):
        rows = order[at[p] : at[p + 1]]
        yield (p, *(c[rows].tobytes() for c in columns.values()))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_sha256``.

    Each word goes that lies in a run of 13 words which also starts in a document with a
    smaller id; runs are judged on the input.  The digest covers the kept words joined by
    one space; ``keep_text`` adds them as ``kept``.  Ids are unique integers.  A null text
    has no words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))

    def probes(texts: list[str | None], ids: np.ndarray) -> pd.DataFrame:
        words, bounds = word_hashes(texts)
        h, at = runs(words, bounds, BLOCK)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[at]
        block = (at - bounds[owner]) % BLOCK == 0
        code = _codes(h, parts)
        order = np.lexsort((owner, code))
        code, owner, block = code[order], owner[order], block[order]
        if len(code):
            first = np.append(True, (code[1:] != code[:-1]) | (owner[1:] != owner[:-1]))
            block = np.logical_or.reduceat(block, np.flatnonzero(first))
            code, owner = code[first], owner[first]
        values, where, times = np.unique(code, return_inverse=True, return_counts=True)
        indexed = np.bincount(where, weights=block, minlength=len(values)) > 0
        known = (indexed & (times > 1))[where]
        sent = np.concatenate([code[~known] | block[~known], values[indexed & (times > 1)] | np.uint64(1)])
        doc = np.concatenate([ids[owner[~known]], np.full((indexed & (times > 1)).sum(), -1)])
        # Documents follow one another, so their ids pack well.
        order = np.argsort(doc, kind="stable")
        sent, doc = sent[order], doc[order]
        part = (sent >> np.uint64(32)).astype(np.int64)
        home = ids[owner[known]] % parts
        found = list(_packed(home, parts, doc=ids[owner[known]], code=code[known]))
        rows = []
        order = np.argsort(part, kind="stable")
        at = np.searchsorted(part[order], np.arange(parts + 1))
        for p in range(parts):
            mine = order[at[p] : at[p + 1]]
            names, sizes = np.unique(doc[mine], return_counts=True)
            rows.append((p, sent[mine].astype(np.uint32).tobytes(), names.tobytes(), sizes.tobytes(), *found[p][1:]))
        return pd.DataFrame(rows, columns=["part", "h", "doc", "size", "known", "code"])

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = list(batch["text"]), batch["doc"].to_numpy(dtype=np.int64)
            for a, b in slices(texts, 4_000_000):
                yield probes(texts[a:b], ids[a:b])

    def hit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        h = _joined(rows["h"], np.uint32)
        doc = np.repeat(_joined(rows["doc"], np.int64), _joined(rows["size"], np.int64))
        order = np.argsort(h, kind="stable")
        value = h[order] >> 1
        starts = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(h) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(h)))
        indexed = np.logical_or.reduceat(h[order] & 1 == 1, starts) if len(h) else np.zeros(0, bool)
        both = order[np.repeat(indexed & (sizes > 1), sizes)]
        both = both[doc[both] >= 0]
        code = np.uint64(key[0]) << np.uint64(32) | h[both].astype(np.uint64) & LOW
        doc = np.concatenate([doc[both], _joined(rows["known"], np.int64)])
        code = np.concatenate([code, _joined(rows["code"], np.uint64)])
        return pd.DataFrame(_packed(doc % parts, parts, doc=doc, code=code), columns=["home", "doc", "code"])

    def extended(key: tuple, rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        """Windows around the hits, each once with its smallest and largest document here."""
        hit_doc, hit_code = _joined(hits["doc"], np.int64), _joined(hits["code"], np.uint64)
        order = np.argsort(hit_doc, kind="stable")
        hit_doc, hit_code = hit_doc[order], hit_code[order]
        all_h, all_doc = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        texts, ids = list(rows["text"]), rows["doc"].to_numpy(dtype=np.int64)
        for a, b in slices(texts):
            words, bounds = word_hashes(texts[a:b])
            h, at = runs(words, bounds, BLOCK)
            code = _codes(h, parts)
            owner = np.repeat(np.arange(b - a), np.diff(bounds))
            marked = np.zeros(len(words) + WINDOW, dtype=np.int64)
            cuts = np.searchsorted(owner[at], np.arange(b - a + 1))
            low, high = np.searchsorted(hit_doc, ids[a:b]), np.searchsorted(hit_doc, ids[a:b], side="right")
            for i in np.flatnonzero(high > low):
                mine = slice(cuts[i], cuts[i + 1])
                marked[at[mine]] = np.isin(code[mine], hit_code[low[i] : high[i]])
            sums = np.append(0, np.cumsum(marked))
            h, at = runs(words, bounds, WINDOW)
            near = sums[at + WINDOW - BLOCK + 1] > sums[at]
            all_h.append(h[near])
            all_doc.append(ids[a:b][owner[at[near]]])
        h, doc = np.concatenate(all_h), np.concatenate(all_doc)
        order = np.lexsort((doc, h))
        h, doc = h[order], doc[order]
        starts = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
        last = np.append(starts[1:], len(h))[: len(starts)] - 1
        h, least, most = h[starts], doc[starts], doc[last]
        part = (h >> np.uint64(32)) % np.uint64(parts)
        packed = _packed(part.astype(np.int64), parts, h=h, least=least, most=most)
        return pd.DataFrame([(*row, key[0]) for row in packed], columns=["part", "h", "least", "most", "home"])

    def owned(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """For every home, its windows that some document has before one of its own."""
        h, least, most = _joined(rows["h"], np.uint64), _joined(rows["least"], np.int64), _joined(rows["most"], np.int64)
        home = np.repeat(rows["home"].to_numpy(dtype=np.int64), [len(x) // 8 for x in rows["h"]])
        _, where = np.unique(h, return_inverse=True)
        first = np.full(where.max() + 1 if len(where) else 0, np.iinfo(np.int64).max)
        np.minimum.at(first, where, least)
        late = first[where] < most
        packed = _packed(home[late], parts, h=h[late], first=first[where][late])
        return pd.DataFrame(packed, columns=["home", "h", "first"])

    def kept(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        h, first = _joined(found["h"], np.uint64), _joined(found["first"], np.int64)
        order = np.argsort(h)
        h, first = h[order], first[order]
        texts, ids = list(rows["text"]), rows["doc"].to_numpy(dtype=np.int64)
        out = []
        for a, b in slices(texts):
            words, bounds = word_hashes(texts[a:b])
            own, at = runs(words, bounds, WINDOW)
            owner = np.repeat(np.arange(b - a), np.diff(bounds))
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if len(h):
                place = np.minimum(np.searchsorted(h, own), len(h) - 1)
                repeated = at[(h[place] == own) & (first[place] < ids[a:b][owner[at]])]
                gone[repeated] += 1
                np.subtract.at(gone, repeated + WINDOW, 1)
            gone = np.cumsum(gone)[:-1] > 0
            for i in range(b - a):
                mine = (texts[a + i] or "").encode("utf-8", "replace").split()
                drop = gone[bounds[i] : bounds[i + 1]]
                n = int(drop.sum())
                left = b" ".join([w for w, d in zip(mine, drop.tolist()) if not d] if n else mine)
                out.append((ids[a + i], len(mine), n, hashlib.sha256(left).hexdigest(), left.decode() if keep_text else None))
        return pd.DataFrame(out, columns=["doc", "n_words", "n_removed", "kept_sha256", "kept"])

    # The texts are dealt to their homes once; both later uses read the same shuffle.
    homes = docs.withColumn("home", F.pmod("doc", F.lit(parts)).cast("int")).repartition(parts, "home").groupBy("home")
    packed = docs.mapInPandas(probed, "part int, h binary, doc binary, size binary, known binary, code binary")
    hits = packed.groupBy("part").applyInPandas(hit, "home int, doc binary, code binary")
    windows = homes.cogroup(hits.groupBy("home")).applyInPandas(extended, "part int, h binary, least binary, most binary, home int")
    early = windows.groupBy("part").applyInPandas(owned, "home int, h binary, first binary")
    result = homes.cogroup(early.groupBy("home")).applyInPandas(
        kept, "doc long, n_words long, n_removed long, kept_sha256 string, kept string"
    )
    result = result.withColumnRenamed("doc", doc_id)
    return result if keep_text else result.drop("kept")
