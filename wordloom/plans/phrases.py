"""Phrases of any length that recur, each in its longest form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Two or more words of a-z in a row.  Possessive, so that long lines need no stack.
WORD_RUN = r"(?<!\S)[a-z]++(?!\S)(?:\s++[a-z]++(?!\S))++"


def _joined(ids: Column, shift: int, length: int) -> Column:
    """A hash for every place of ``ids`` of what stands there and ``shift`` places on."""
    n = F.greatest(F.size(ids) - shift, F.lit(0))
    return F.zip_with(F.slice(ids, 1, n), F.slice(ids, shift + 1, n), lambda a, b: F.xxhash64(F.lit(length), a, b))


def _with_counts(asked: DataFrame, min_count: int) -> DataFrame:
    """Adds ``c``, how often the hash ``h`` occurs; 0 if that is less than ``min_count``."""
    counts = asked.where("h is not null").groupBy("h").agg(F.count("*").alias("c")).where(F.col("c") >= min_count)
    return asked.join(counts, "h", "left").withColumn("c", F.coalesce("c", F.lit(0)))


def blocks_of_step(spark: SparkSession, root: str, step: int) -> DataFrame:
    """The blocks that lengths tried in ``step`` are made of; only their files are read.

    Lengths between ``2**k`` and ``2**(k + 1)`` need blocks of level ``k``.  They are tried from
    step ``k`` on, and ``k`` more steps halve what lies between.
    """
    return spark.read.parquet(f"{root}/blocks").where(F.col("level") >= (step + 1) // 2)


def recurring_phrases_job(lines: DataFrame, work_dir: str, min_count: int = 10) -> DataFrame:
    """``(phrase, n_words, cnt)`` of phrases that stand in at least ``min_count`` places.

    A phrase is left out if a longer one with the same count contains it.  Null and empty
    lines hold no phrase.

    What starts at one place becomes rarer as it gets longer.  Its lengths are searched
    by doubling, then by halving between two lengths whose counts differ, for those where
    the count drops.  Steps grow with the logarithm of the longest phrase, and each step
    only follows places whose phrase is frequent so far.  Phrases are compared by 64-bit
    hashes.  Intermediate tables are kept in ``work_dir``.
    """
    spark, root = lines.sparkSession, work_dir.rstrip("/")
    runs = lines.select(F.explode(F.regexp_extract_all(F.lower("line"), F.lit(WORD_RUN), 0)).alias("run"))
    runs = runs.select(F.monotonically_increasing_id().alias("run_id"), F.split("run", r"\s+").alias("words"))
    runs.write.parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    runs.select("run_id", F.transform("words", lambda w: F.xxhash64(w)).alias("ids")).write.parquet(f"{root}/blocks/level=0")

    # A row stands for the words from ``at`` on: ``a`` of them occur ``ca`` times and have the hash
    # ``ha``, ``b`` of them occur ``cb`` times.  ``b`` is null while lengths are still being doubled.
    ids = F.col("ids")
    pairs = spark.read.parquet(f"{root}/blocks/level=0").select("run_id", F.posexplode(
        F.arrays_zip(_joined(ids, 1, 2).alias("h"), F.concat(F.array(F.lit(None).cast("long")), F.slice(ids, 1, F.size(ids) - 2)).alias("before"))
    ).alias("at", "pair"))
    state = _with_counts(pairs.select("run_id", "at", "pair.h", "pair.before"), min_count).where("c > 0")
    state = state.selectExpr("run_id", "at", "before", "2 a", "c ca", "h ha", "cast(null as int) b", "0L cb")
    state.write.parquet(f"{root}/places/step=0")

    step = 0
    while True:
        state = spark.read.parquet(f"{root}/places/step={step}").where("b is null or b - a > 1")
        if state.isEmpty():
            break
        step += 1
        # Blocks of 2**level words; any length is covered by two of them that may overlap.
        blocks = spark.read.parquet(f"{root}/blocks/level={step - 1}").where(F.size("ids") > 1 << (step - 1))
        blocks.select("run_id", _joined(ids, 1 << (step - 1), 1 << step).alias("ids")).write.parquet(f"{root}/blocks/level={step}")
        blocks = blocks_of_step(spark, root, step)
        asked = state.withColumn("n", F.expr("coalesce(cast((a + b) / 2 as int), 2 * a)"))
        asked = asked.withColumn("level", F.length(F.bin(F.col("n") - 1)) - 1)
        first, second = F.get("ids", F.col("at")), F.get("ids", F.expr("at + n - shiftleft(1, level)"))
        asked = asked.join(blocks, ["run_id", "level"], "left")
        asked = asked.withColumn("h", F.when(second.isNotNull(), F.xxhash64("n", first, second))).drop("ids", "level")
        place = "'run_id', run_id, 'at', at, 'before', before"
        shorter = F.expr(f"if(ca != c, named_struct({place}, 'a', a, 'ca', ca, 'ha', ha, 'b', n, 'cb', c), null)")
        longer = F.expr(f"if(c > 0 and (b is null or c != cb), named_struct({place}, 'a', n, 'ca', c, 'ha', h, 'b', b, 'cb', cb), null)")
        found = _with_counts(asked, min_count).select(F.explode(F.array(shorter, longer)).alias("r"))
        found.where("r is not null").select("r.*").write.parquet(f"{root}/places/step={step}")

    # Here no longer phrase that starts alike has the same count.  One that starts earlier
    # has it if the same word stands before every place.
    ends = spark.read.parquet(f"{root}/places").where("b - a = 1").groupBy("ha", "a").agg(
        F.count("*").alias("cnt"), F.count("before").alias("n_before"), F.min("before").alias("low"),
        F.max("before").alias("high"), F.min(F.struct("run_id", "at")).alias("place"))
    longest = ends.where("n_before < cnt or low != high").select("place.*", "a", "cnt")
    phrase = F.array_join(F.slice("words", F.col("at") + 1, F.col("a")), " ")
    return longest.join(runs, "run_id").select(phrase.alias("phrase"), F.col("a").alias("n_words"), "cnt")


RECURRING_PHRASES_SQL = r"""
WITH tokens AS (SELECT string_split_regex(lower(line), '[ \t\n\x0B\f\r]+') AS t FROM prose_lines),
starts AS (SELECT t, unnest(range(1, len(t))) AS i FROM tokens),
spans AS (SELECT array_to_string(t[i:j], ' ') AS phrase, j - i + 1 AS n
          FROM (SELECT t, i, unnest(range(i + 1, len(t) + 1)) AS j FROM starts WHERE regexp_full_match(t[i], '[a-z]+'))),
c AS (SELECT phrase, n, count(*) AS cnt FROM spans WHERE regexp_full_match(phrase, '[a-z]+( [a-z]+)+')
      GROUP BY ALL HAVING count(*) >= 10),
inner_parts AS (SELECT regexp_replace(phrase, '^[a-z]+ ', '') AS phrase, cnt FROM c
                UNION SELECT regexp_replace(phrase, ' [a-z]+$', ''), cnt FROM c)
SELECT phrase, CAST(n AS INTEGER) AS n_words, cnt FROM c ANTI JOIN inner_parts USING (phrase, cnt)
"""
