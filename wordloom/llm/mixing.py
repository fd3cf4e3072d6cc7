"""Mixing sources to target weights.

Weights are given for the nodes of a tree (domain, language, source).  The budget flows
from the root: siblings share their parent's budget by weight, and what one can't supply
goes to its siblings before it goes to relatives further up.  A leaf may repeat its
documents in several epochs.  Each epoch has its own seeded order; the last one is taken
up to the budget.

The tree is a table, so a corpus may have as many sources as it has web sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.sources.tables import fresh_dir

#: UTF-8 bytes that make up one token id of a multilingual vocabulary, about.
BYTES_A_TOKEN = 2.6
Path = tuple[str, ...]


def estimated_tokens(text: Column) -> Column:
    """About how many token ids a text has, in any script; 0 for null and empty texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_A_TOKEN), F.lit(0)).cast("long")


def _share(children: DataFrame, parents: DataFrame, above: list[str], path: str) -> DataFrame:
    """Gives each child its part ``given`` of what its parent was given.

    A child gets ``weight * level``, at most its ``room``, with one ``level`` for all
    siblings that uses up the parent's budget.  The level starts at 0 and rises to where
    the budget would be used up if no further child ran full; the number of steps grows
    with the logarithm of the numbers, not with that of children.
    """
    spark = children.sparkSession
    parents.select(*above, F.col("given").alias("budget"), F.lit(0.0).alias("level")).write.parquet(f"{path}/0")
    open_ = children.where("weight > 0")
    full = F.col("room") <= F.col("weight") * F.col("level")
    step, moved = 0, True
    while moved:
        levels = spark.read.parquet(f"{path}/{step}")
        sums = open_.join(levels, above).groupBy(*above).agg(
            F.sum(F.when(full, F.col("room")).otherwise(0.0)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        )
        raised = F.greatest("level", F.coalesce((F.col("budget") - F.col("used")) / F.col("open"), F.col("level")))
        # Less than a millionth is rounding.
        moves = raised > F.col("level") * (1 + 1e-9) + 1e-9
        levels.join(sums, above).select(*above, "budget", raised.alias("level"), moves.alias("moved")).write.parquet(f"{path}/{step + 1}")
        step += 1
        moved = not spark.read.parquet(f"{path}/{step}").where("moved").isEmpty()
    levels = spark.read.parquet(f"{path}/{step}").select(*above, "level")
    given = F.when(F.col("weight") > 0, F.least("room", F.col("weight") * F.col("level")))
    return children.join(levels, above, "left").withColumn("given", F.coalesce(given, F.lit(0.0))).drop("level")


def budgets(supply: DataFrame, names: list[str], weights: dict[Path, float], total: float | None, epochs: int, path: str) -> DataFrame:
    """``(*names, n, given)``: the tokens that each leaf gives.

    ``supply`` has the tokens ``n`` of every leaf, ``names`` are the columns that lead to it
    from the root.  ``weights`` has the weight of a node against its siblings; nodes without
    one weigh 1.  Without ``total``, as many tokens are given as there are.  Steps are
    written below ``path``.
    """
    spark = supply.sparkSession
    n = F.coalesce(F.sum("n"), F.lit(0))
    wanted = n.cast("double") if total is None else F.lit(float(total))
    # The root is a level of its own, so that all levels are joined alike.
    given = supply.agg(F.least(wanted, n * float(epochs)).alias("given")).withColumn("_root", F.lit(0))
    for depth in range(1, len(names) + 1):
        above, here = ["_root", *names[: depth - 1]], names[:depth]
        nodes = supply.groupBy(*here).agg(F.sum("n").alias("n")).withColumns({"_root": F.lit(0), "room": F.col("n") * float(epochs)})
        rows = [(*node, float(w)) for node, w in weights.items() if len(node) == depth]
        known = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in here) + ", weight double")
        nodes.join(known, here, "left").fillna(1.0, "weight").write.parquet(f"{path}/nodes{depth}")
        nodes = spark.read.parquet(f"{path}/nodes{depth}")
        _share(nodes, given, above, f"{path}/levels{depth}").write.parquet(f"{path}/given{depth}")
        given = spark.read.parquet(f"{path}/given{depth}")
    return given.select(*names, "n", "given")


def drawn(names: list[str], seed: int) -> Column:
    """A number from 0 to 1 that a leaf draws."""
    return F.shiftrightunsigned(F.xxhash64(*names, F.lit(seed)), 11) / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[Path, float],
    total: int | None = None,
    epochs: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """The documents of the mixture, one row for each epoch in which one is taken.

    ``levels`` names the levels of the tree, top first, with the column that gives each; a
    null counts as "".  ``tokens`` is a document's number of tokens, by default estimated
    from its bytes, which scripts use up differently (Chinese twice as fast as English), and
    ``total`` the number wanted, by default as many as the documents
    have.  Added columns: ``epoch`` and ``n_tokens``, which replace columns of these names.
    Documents without text are taken with their neighbours in the order.
    """
    spark = docs.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    tokens = estimated_tokens(F.col(text)) if tokens is None else F.coalesce(tokens.cast("long"), F.lit(0))
    placed = docs.withColumns(
        {name: F.coalesce(c.cast("string"), F.lit("")) for name, c in zip(names, levels.values(), strict=True)} | {"_tokens": tokens}
    )
    path = fresh_dir(spark, "mixing")
    placed.select(F.col(doc_id).alias("doc"), *names, F.col("_tokens").alias("n")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    sizes.groupBy(*names).agg(F.sum("n").alias("n")).write.parquet(f"{path}/supply")
    given = budgets(spark.read.parquet(f"{path}/supply"), names, weights, total, epochs, path)
    # A hair more, so that rounding doesn't take a whole epoch away.
    full = F.when(F.col("n") > 0, F.floor(F.col("given") * (1 + 1e-12) / F.col("n"))).otherwise(1).cast("long")
    plan = given.select(*names, full.alias("_full"), F.greatest(F.col("given") - full * F.col("n"), F.lit(0.0)).alias("_rest"))

    # The last epoch's documents in the order of a 62-bit hash; those up to ``_cut`` are taken.
    # The cut is looked for in 1,024 parts of a leaf, then in 1,024 parts of that part.
    place = lambda c: F.shiftrightunsigned(F.xxhash64(c, F.lit(seed), "_full"), 2)
    last = sizes.join(plan, names).filter("_rest > 1e-6").withColumns({"at": place(F.col("doc")), "before": F.lit(0).cast("long")})
    for shift in (52, 42):
        last = last.withColumn("part", F.shiftright("at", shift))
        earlier = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        sums = last.groupBy(*names, "_rest", "before", "part").agg(F.sum("n").alias("n"))
        sums = sums.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        edge = sums.filter("before <= _rest and before + n > _rest").select(*names, "part", "before")
        last = last.drop("before").join(edge, [*names, "part"])
    # The document on the edge of the budget is taken as often as the part of it that fits, so
    # that the budgets of many small leaves hold together.
    within = Window.partitionBy(*names).orderBy("at")
    last = last.withColumn("sum", F.col("before") + F.sum("n").over(within) - F.col("n") * (1 - drawn(names, seed)))
    cuts = last.groupBy(*names).agg(
        F.coalesce(F.max(F.when(F.col("sum") <= F.col("_rest"), F.col("at"))), F.min("part") * (1 << 42) - 1).alias("_cut")
    )
    plan.join(cuts, names, "left").write.parquet(f"{path}/plan")

    kept = placed.join(spark.read.parquet(f"{path}/plan"), names)
    copies = F.col("_full") + F.coalesce(place(F.col(doc_id)) <= F.col("_cut"), F.lit(False)).cast("int")
    kept = kept.withColumn("_copies", copies).filter("_copies > 0").withColumn("n_tokens", F.col("_tokens"))
    kept = kept.withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))))
    return kept.drop(*names, "_tokens", "_full", "_rest", "_cut", "_copies")
