"""Self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared by multi-match prefixes.  With a fixed order of all shingles, two sets
of a similarity of at least s share at least k shingles among the first n - ceil(s n) + k
of each, for every k.  A longer prefix costs more postings but asks for more matches.

1. *Census.*  Every document's prefix, for a k that grows with its size, is checked for
   shingles that any other document's prefix has.  Fewer than k rule all partners out.
   Shingles travel packed, a few bytes each; those repeated within a batch are counted
   there and sent once, so a shingle of very many documents fills no task.
2. *Neighbourhoods.*  Documents left over, one for each distinct set, meet in groups that
   share a smallest shingle under one of several hashes, at most ``CROWD`` at a time, and
   are compared exactly.  This links large groups of copies without listing their pairs.
3. *Join.*  Pairs that never met and aren't connected yet are found through prefixes
   ordered by frequency, each document choosing its k by the estimated cost of its
   candidates, and verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.components import connected
from wordloom.llm.hashing import mix, runs, slices, word_hashes
from wordloom.sources.tables import fresh_dir

WORDS = 5
PERCENT = 80
MEETINGS = 6
CROWD = 4096
CELLS = 1 << 17
#: Cost of verifying a candidate, in postings looked at.
VERIFY = 50


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text's begin.

    Fewer than ``WORDS`` words make one shingle of all of them.
    """
    words, bounds = word_hashes(texts, lower=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, at = runs(words, bounds, WORDS)
    hashes, docs = [found], [owner[at]]
    sizes = np.diff(bounds)
    for size in range(1, WORDS):
        found, at = runs(words, bounds, size)
        short = sizes[owner[at]] == size
        hashes.append(mix(found[short] + np.uint64(size)))
        docs.append(owner[at[short]])
    h, d = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((h, d))
    h, d = h[order], d[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    return h[new], np.searchsorted(d[new], np.arange(len(texts) + 1))


def least_shared(n: np.ndarray) -> np.ndarray:
    """The fewest shingles that a partner shares with a set of ``n``."""
    return (n * PERCENT + 99) // 100


def matches_asked(n: np.ndarray) -> np.ndarray:
    """The matches that a set of ``n`` needs among all prefixes to have a partner.

    A partner of m shingles, o of them shared, gives at least o - ceil(0.8 m) +
    matches_asked(m).  From n = 32 on that is always enough; smaller sizes are tested.
    """
    return np.maximum(1, n // 5)


def _census(docs: DataFrame, parts: int) -> DataFrame:
    """(``doc``, ``n``, ``digest``, ``possible``) for every document."""

    def count(texts: list[str | None], ids: np.ndarray) -> pd.DataFrame:
        shingles, bounds = shingle_sets(texts)
        n = np.diff(bounds)
        digest = np.zeros(len(n), dtype=np.uint64)
        full = n > 0
        digest[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), bounds[:-1][full]) if full.any() else 0
        asked = matches_asked(n)
        owner = np.repeat(np.arange(len(n)), n)
        near = np.arange(len(shingles)) - bounds[owner] < (n - least_shared(n) + asked)[owner]
        h, owner = shingles[near], owner[near]
        values, where, times = np.unique(h, return_inverse=True, return_counts=True)
        here = times[where] > 1
        matches = np.bincount(owner[here], minlength=len(n)) - asked
        single = ~here
        # A shingle of several documents in this batch is sent twice, for no document in particular.
        h = np.concatenate([h[single], np.repeat(values[times > 1], 2)])
        who = np.concatenate([owner[single], np.full(2 * (times > 1).sum(), len(n))])
        part = ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((who, part))
        h, who, part = h[order].astype(np.uint32), who[order], part[order]
        at = np.searchsorted(part, np.arange(parts + 1))
        home = ids % parts
        rows = []
        for p in range(parts):
            a, b = at[p], at[p + 1]
            mine = np.flatnonzero(home == p)
            doc, size = np.unique(who[a:b], return_counts=True)
            named = np.append(ids, np.int64(-1))[doc]
            rows.append(
                (p, h[a:b].tobytes(), named.tobytes(), size.astype(np.int64).tobytes(), (doc == len(n)).tobytes(),
                 ids[mine].tobytes(), matches[mine].astype(np.int64).tobytes(), n[mine].astype(np.int64).tobytes(),
                 digest[mine].tobytes())
            )
        return pd.DataFrame(rows, columns=["part", "h", "doc", "size", "nobody", "id", "matches", "n", "digest"])

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = list(batch["text"]), batch["doc"].to_numpy(dtype=np.int64)
            for a, b in slices(texts, 4_000_000):
                yield count(texts[a:b], ids[a:b])

    join = lambda column, kind: np.frombuffer(b"".join(column), dtype=kind)

    def shared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        h, doc, size = join(rows["h"], np.uint32), join(rows["doc"], np.int64), join(rows["size"], np.int64)
        nobody = join(rows["nobody"], bool)
        order = np.argsort(h, kind="stable")
        same = np.zeros(len(h), dtype=bool)
        if len(h) > 1:
            equal = h[order][1:] == h[order][:-1]
            same[order[1:]] |= equal
            same[order[:-1]] |= equal
        hits = np.add.reduceat(same.astype(np.int64), np.cumsum(size) - size) if len(size) else np.zeros(0, np.int64)
        some = ~nobody & (hits > 0)
        ids, matches = np.concatenate([join(rows["id"], np.int64), doc[some]]), np.concatenate([join(rows["matches"], np.int64), hits[some]])
        known = len(ids) - some.sum()
        n = np.concatenate([join(rows["n"], np.int64), np.zeros(some.sum(), np.int64)])
        digest = np.concatenate([join(rows["digest"], np.int64), np.zeros(some.sum(), np.int64)])
        home = ids % parts
        row = np.arange(len(ids)) < known
        return pd.DataFrame(
            [
                (p, ids[m].tobytes(), matches[m].tobytes(), n[m].tobytes(), digest[m].tobytes(), row[m].tobytes())
                for p in range(parts)
                if (m := home == p).any()
            ],
            columns=["home", "id", "matches", "n", "digest", "row"],
        )

    def judged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, matches, row = join(rows["id"], np.int64), join(rows["matches"], np.int64), join(rows["row"], bool)
        values, where = np.unique(ids, return_inverse=True)
        hits = np.bincount(where, weights=np.where(row, 0, matches), minlength=len(values)).astype(np.int64)
        n = join(rows["n"], np.int64)[row]
        return pd.DataFrame(
            {"doc": ids[row], "n": n, "digest": join(rows["digest"], np.int64)[row], "possible": (matches[row] + hits[where[row]] >= 0) & (n > 0)}
        )

    packed = docs.mapInPandas(
        prefixes, "part int, h binary, doc binary, size binary, nobody binary, id binary, matches binary, n binary, digest binary"
    )
    met = packed.groupBy("part").applyInPandas(shared, "home int, id binary, matches binary, n binary, digest binary, row binary")
    return met.groupBy("home").applyInPandas(judged, "doc long, n long, digest long, possible boolean")


def _links_within(h: np.ndarray, owner: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Similar pairs among a few sets, given their shingles and owners: a matrix of truth values."""
    count = len(n)
    _, column, times = np.unique(h, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    keep = times[column] > 1
    column, owner = rank[column[keep]], owner[keep]
    common = np.zeros((count, count), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [a, a + 4096])
        block = np.zeros((count, 4096), dtype=np.float32)
        block[owner[i:j], column[i:j] - a] = 1
        common += block @ block.T
    return 100 * common >= PERCENT * (n[:, None] + n[None, :] - common)


def _trees(links: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever ``links`` connects."""
    left = np.ones(len(links), dtype=bool)
    edges = []
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root] = False
        todo = [root]
        while todo:
            at = todo.pop()
            new = np.flatnonzero(links[at] & left)
            left[new] = False
            edges += [(root, int(x)) for x in new]
            todo += new.tolist()
    return edges


def _meet(sets: DataFrame, parts: int) -> DataFrame:
    """Links (``a``, ``b``) between sets of one neighbourhood; ``rooms`` name a set's neighbourhoods."""
    rooms = sets.select("doc", F.posexplode("rooms").alias("turn", "room"))
    crowds = rooms.groupBy("turn", "room").count().filter("count > 1")
    placed = rooms.join(crowds, ["turn", "room"]).select("doc", "room")
    rows = placed.join(sets.select("doc", "shingles"), "doc").withColumn("part", F.pmod("room", F.lit(parts)))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, group in rows.groupby("room", sort=False):
            sets_ = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
            n = np.array([len(x) for x in sets_])
            ids = group["doc"].to_numpy()
            found = _links_within(np.concatenate(sets_), np.repeat(np.arange(len(n)), n), n)
            edges += [(ids[a], ids[b]) for a, b in _trees(found)]
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return rows.groupBy("part").applyInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; A-Z and a-z are alike.  ``component_id`` is the smallest
    id reachable over links.  Ids are unique integers.  A null text or one without words
    has no shingles and no links.  Sets are compared by 64-bit shingle hashes.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, "similar")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    _census(docs, parts).write.parquet(f"{path}/census")
    census = spark.read.parquet(f"{path}/census")
    same = census.filter("n > 0").groupBy("digest", "n").agg(F.min("doc").alias("first"))
    chosen = census.filter("possible").groupBy("digest", "n").agg(F.min("doc").alias("doc")).select("doc")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for a, b in slices(texts):
                h, bounds = shingle_sets(texts[a:b])
                rooms = [np.minimum.reduceat(mix(h + np.uint64(turn)), bounds[:-1]) for turn in range(1, MEETINGS + 1)]
                yield pd.DataFrame(
                    {
                        "doc": batch["doc"].iloc[a:b],
                        "n": np.diff(bounds),
                        "shingles": [h[i:j].tobytes() for i, j in zip(bounds, bounds[1:])],
                        "rooms": list(np.stack(rooms, axis=1).view(np.int64)),
                    }
                )

    found = docs.join(chosen, "doc").mapInPandas(sets, "doc long, n long, shingles binary, rooms array<long>")
    found.write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    # A crowded neighbourhood is dealt into several of at most about CROWD sets.
    rooms = found.select("doc", F.posexplode("rooms").alias("turn", "room"))
    sizes = rooms.groupBy("turn", "room").count().filter(F.col("count") > CROWD)
    dealt = rooms.join(sizes, ["turn", "room"], "left").select(
        "doc", "turn", F.xxhash64("turn", "room", F.pmod(F.xxhash64("doc"), F.coalesce(F.ceil(F.col("count") / CROWD), F.lit(1)))).alias("room")
    )
    dealt = dealt.groupBy("doc").agg(F.transform(F.sort_array(F.collect_list(F.struct("turn", "room"))), lambda x: x["room"]).alias("rooms"))
    dealt.write.parquet(f"{path}/rooms")
    found = found.drop("rooms").join(spark.read.parquet(f"{path}/rooms"), "doc")
    _meet(found, parts).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    connected(near).write.parquet(f"{path}/early")
    _join(found, spark.read.parquet(f"{path}/early")).write.parquet(f"{path}/far")
    links = near.union(spark.read.parquet(f"{path}/far"))
    # Equal sets are linked through their first document.
    members = census.join(same, ["digest", "n"], "left").select("doc", "n", F.coalesce("first", "doc").alias("first"))
    groups = connected(links).withColumnRenamed("id", "first")
    return members.join(groups, "first", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def _join(found: DataFrame, early: DataFrame) -> DataFrame:
    """Links between sets that shared no neighbourhood and aren't connected by ``early``."""
    spark = found.sparkSession

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            all_ = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in batch["shingles"]]) if len(batch) else np.zeros(0, np.uint64)
            cell, times = np.unique(all_ % np.uint64(CELLS), return_counts=True)
            yield pd.DataFrame({"cell": cell.astype(np.int64), "times": times.astype(np.int64)})

    # How often the shingles of each of CELLS classes occur orders them; its size is fixed.
    counted = found.select("shingles").mapInPandas(cells, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    load = np.zeros(CELLS, dtype=np.int64)
    load[counted["cell"]] = counted["times"]
    shared = spark.sparkContext.broadcast(load)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        load = shared.value
        for batch in batches:
            rows = []
            for doc, raw in zip(batch["doc"], batch["shingles"]):
                h = np.frombuffer(raw, dtype=np.uint64)
                cost = load[h % np.uint64(CELLS)]
                order = np.lexsort((h, cost))
                n = len(h)
                base = n - int(least_shared(np.array([n]))[0])
                looked = np.cumsum(cost[order])[base : base + 1 + n // 4]
                asked = np.arange(1, len(looked) + 1)
                k = int(np.argmin(looked + VERIFY * looked / asked)) + 1
                level = np.maximum(1, np.arange(1, base + k + 1) - base)
                rows.append((doc, k, h[order[: base + k]].view(np.int64), level))
            yield pd.DataFrame(rows, columns=["doc", "asked", "token", "level"])

    postings = found.select("doc", "shingles").mapInPandas(prefixes, "doc long, asked int, token array<long>, level array<int>")
    labels = found.select("doc", "n", "rooms").join(early.select(F.col("id").alias("doc"), "component"), "doc", "left")
    labels = labels.withColumn("component", F.coalesce("component", "doc"))
    rows = postings.join(labels, "doc").select(
        "doc", "n", "asked", "component", "rooms", F.inline(F.arrays_zip("token", "level"))
    )
    # Shingles whose documents are all connected can't give a new link.
    mixed = rows.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("token")
    rows = rows.join(mixed, "token")
    a, b = rows.alias("a"), rows.alias("b")
    met = " or ".join(f"a.rooms[{i}] = b.rooms[{i}]" for i in range(MEETINGS))
    pairs = a.join(
        b,
        F.expr(
            f"a.token = b.token and a.doc < b.doc and a.component != b.component and not ({met})"
            f" and 100 * least(a.n, b.n) >= {PERCENT} * greatest(a.n, b.n)"
            " and greatest(a.level, b.level) <= least(a.asked, b.asked)"
        ),
    ).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"), F.least("a.asked", "b.asked").alias("asked"))
    pairs = pairs.groupBy("a", "b", "asked").count().filter("count >= asked").select("a", "b")
    one = found.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    two = found.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.loc[ok, ["a", "b"]]

    return pairs.join(one, "a").join(two, "b").mapInPandas(verified, "a long, b long")
