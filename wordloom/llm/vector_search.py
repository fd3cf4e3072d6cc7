"""Nearest neighbours by cross-polytope hashing.

A table turns all vectors by a pseudo-random rotation, three rounds of random signs and a
fast Hadamard transform, and files each under the signed axis it then lies closest to.  A
query looks into the cells of its closest axes in every table; what it finds there is
ranked by the exact inner product of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLES = 12
PROBES = 16
#: Vectors of one cell that a task compares at a time; larger cells are dealt out.
CROWD = 20_000
#: Among so few vectors of a length, a query looks into every cell of one table.
FEW = 1000


def padded(length: int) -> int:
    """The power of two to which vectors are filled up before they are turned."""
    return 1 << max(1, (length - 1).bit_length())


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x`` after rounds of random signs and a normalised Hadamard transform."""
    count, size = x.shape
    for flips in signs:
        x = x * flips
        half = 1
        while half < size:
            pairs = x.reshape(count, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def cells(vectors: np.ndarray, probes: int, tables: int, seed: int) -> np.ndarray:
    """The ``probes`` closest cells of every vector in every table: vectors x tables x probes."""
    size = padded(vectors.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.pad(unit, [(0, 0), (0, size - vectors.shape[1])])
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        turned = rotate(unit, rng.choice([-1.0, 1.0], (3, size)))
        closest = np.argsort(-np.hstack([turned, -turned]), axis=1, kind="stable")[:, :probes]
        out.append(closest + table * 2 * size)
    return np.stack(out, axis=1)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
    seed: int = 0,
) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` rows nearest to each query row.

    Nearness is the inner product in double precision, ties go to the smaller id, and a
    row isn't its own neighbour.  Vectors that are null, zero or hold a null or a number
    that isn't finite take no part.  Vectors are compared with those of their own length.
    Where fewer than ``k`` others exist, all of them are found.
    Vectors of very different norms lower the recall, since cells go by direction.
    """
    usable = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")
    ).filter(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    )

    lengths = usable.groupBy(F.size("v").alias("length")).count().filter(F.col("count") <= FEW)
    small = {row.length for row in lengths.collect()}

    def filed(probes: int, search: bool):
        def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, alike in batch.groupby(batch["v"].map(len)):
                    for a in range(0, len(alike), 2048):
                        part = alike.iloc[a : a + 2048]
                        if search and length in small:
                            found = np.tile(np.arange(2 * padded(length)), (len(part), 1))
                        else:
                            found = cells(np.stack(part["v"]), probes, tables, seed).reshape(len(part), -1)
                        # Each length has cells of its own.
                        yield pd.DataFrame({"id": part["id"], "v": part["v"], "cell": list(found + (length << 32))})

        return file

    schema = "id long, v array<double>, cell array<long>"
    members = usable.select("id", "v").mapInPandas(filed(1, False), schema).withColumn("cell", F.explode("cell"))
    asked = usable.filter(F.coalesce("asks", F.lit(False))).select("id", "v").mapInPandas(filed(probes, True), schema)
    # One row for each of the tables' cells, whose number depends only on the lengths of the vectors.
    sizes = F.broadcast(members.groupBy("cell").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("shares")))
    members = members.join(sizes, "cell").withColumn("share", F.expr("cast(pmod(xxhash64(id), shares) as int)"))
    members = members.select("id", "v", "cell", "share")
    asked = asked.withColumn("cell", F.explode("cell")).join(sizes, "cell")
    asked = asked.select("id", "v", "cell", F.explode(F.expr("sequence(0, shares - 1)")).alias("share"))

    def rank(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, base = rows["id"].to_numpy(), np.stack(rows["v"])
            order = np.argsort(ids)
            ids, base = ids[order], base[order]
            for a in range(0, len(queries), 256):
                part = queries.iloc[a : a + 256]
                rough = np.stack(part["v"]) @ base.T
                for query, v, near in zip(part["id"], part["v"], rough):
                    near[ids == query] = -np.inf
                    # The product of many rows rounds differently with their place; near ties are kept and ranked anew.
                    least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                    some = np.flatnonzero((near >= least - 1e-9 * abs(least)) & (near > -np.inf) if least > -np.inf else near > -np.inf)
                    score = (base[some] * v).sum(axis=1)
                    best = np.lexsort((ids[some], -score))[:k]
                    found.append((query, ids[some][best], score[best]))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    found = members.groupBy("cell", "share").cogroup(asked.groupBy("cell", "share")).applyInPandas(
        rank, "query_id long, ids array<long>, scores array<double>"
    )
    # A query has at most ``k`` finds from each cell it looks into.
    finds = F.arrays_zip(F.transform("scores", lambda x: -x).alias("far"), F.col("ids").alias("vec_id"))
    best = found.select("query_id", finds.alias("finds")).groupBy("query_id").agg(
        F.sort_array(F.flatten(F.collect_list("finds"))).alias("finds")
    )
    # A vector found in several cells has equal entries, which sorting puts side by side.
    new = F.filter("finds", lambda x, i: (i == 0) | (x["vec_id"] != F.get(F.col("finds"), i - 1)["vec_id"]))
    best = best.select("query_id", F.posexplode(F.slice(new, 1, k)).alias("at", "find"))
    return best.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("find.vec_id").alias("vec_id"), (-F.col("find.far")).alias("score")
    )
