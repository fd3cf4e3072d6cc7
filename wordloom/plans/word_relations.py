"""Words that belong together, and words that may be misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.frequency import count_by
from wordloom.operators.tokens import class_tokens
from wordloom.functions.tokenize import LONGWORD
from wordloom.plans.text_queries import bounded_neighbor_counts


def closest_neighbors(stripes: DataFrame) -> DataFrame:
    """``(token, tied)``: the other token with the highest bond to each token, null if it has none.

    ``stripes`` has ``(token, neighbor, cnt)``.  The bond of a and b is
    ``cnt(a,b)**2 / (total(a) * total(b))``; equal bonds go to the smallest token.  For one
    token only ``cnt**2 / total(neighbor)`` matters.  It is compared as a whole number and
    24 decimals, which tells all fractions apart for totals up to 10**12.
    """
    totals = stripes.groupBy(F.col("token").alias("neighbor")).agg(F.sum("cnt").cast("decimal(18,0)").alias("d"))
    digits = 10**12
    bonds = stripes.where("token != neighbor").join(totals, "neighbor")
    bonds = bonds.withColumn("square", F.expr("cast(cnt as decimal(18,0)) * cast(cnt as decimal(18,0))"))
    bonds = bonds.withColumn("rest", F.expr(f"cast(square % d as decimal(18,0)) * {digits}"))
    bonds = bonds.withColumn("last", F.expr(f"cast(rest % d as decimal(18,0)) * {digits}"))
    best = F.min(F.expr("struct(-(square div d), -(rest div d), -(last div d), neighbor)"))
    tied = bonds.groupBy("token").agg(best.alias("best")).select("token", F.col("best.neighbor").alias("tied"))
    return stripes.select("token").distinct().join(tied, "token", "left")


def word_groups_job(lines: DataFrame, work_dir: str) -> DataFrame:
    """``(token, group_id, n_tokens)``: tokens connected by ties to their closest neighbours.

    Following ties always ends at two tokens tied to each other, since bonds only rise on
    the way.  The smaller one is the end of its group.  Each step doubles how far every
    token has followed, and writes where it is to ``work_dir``.
    """
    spark, root = lines.sparkSession, work_dir.rstrip("/")
    closest_neighbors(bounded_neighbor_counts(lines)).write.parquet(f"{root}/ties")
    ties = spark.read.parquet(f"{root}/ties")
    back = ties.select(F.col("token").alias("tied"), F.col("tied").alias("back"))
    is_end = F.col("tied").isNull() | ((F.col("back") == F.col("token")) & (F.col("token") < F.col("tied")))
    ends = ties.join(back, "tied", "left").select("token", F.when(is_end, F.col("token")).otherwise(F.col("tied")).alias("to"))
    ends.write.parquet(f"{root}/step=0")
    step, moved = 0, True
    while moved:
        now = spark.read.parquet(f"{root}/step={step}")
        further = now.select(F.col("token").alias("to"), F.col("to").alias("next"))
        now.join(further, "to").select("token", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")).write.parquet(
            f"{root}/step={step + 1}")
        step += 1
        moved = not spark.read.parquet(f"{root}/step={step}").where("moved").isEmpty()
    found = spark.read.parquet(f"{root}/step={step}")
    groups = found.groupBy("to").agg(F.min("token").alias("group_id"), F.count("*").alias("n_tokens"))
    return found.join(groups, "to").select("token", "group_id", "n_tokens")


def misspelling_job(lines: DataFrame, work_dir: str) -> DataFrame:
    """``(token, cnt, suggestion, suggestion_cnt)`` of words one slip apart from a more frequent word.

    A slip adds, removes or replaces one letter or swaps two that stand side by side.  Each
    word is filed under all forms that such a slip leaves alike, so only words with a form in
    common meet; the alphabet bounds how many these are.  Counts are saved in ``work_dir``.
    """
    path = f"{work_dir.rstrip('/')}/counts"
    count_by(class_tokens(lines, "whitespace", LONGWORD), "token").write.parquet(path)
    words = lines.sparkSession.read.parquet(path)
    # A form is a text, the side on which the word has it and the side where others are looked for.
    form = "named_struct('text', {}, 'side', '{}', 'other', '{}')".format
    left, right = "substr(token, 1, i - 1)", "substr(token, i + 1)"
    swapped = "concat(substr(token, 1, i - 1), '<', array_join(array_sort(split(substr(token, i, 2), '')), ''), '>', substr(token, i + 2))"
    forms = F.expr(f"""concat(
        array({form('token', 'whole', 'cut')}),
        transform(sequence(1, length(token)), i -> {form(f"concat({left}, {right})", 'cut', 'whole')}),
        transform(sequence(1, length(token)), i -> {form(f"concat({left}, '*', {right})", 'same', 'same')}),
        transform(sequence(1, length(token) - 1), i -> {form(swapped, 'same', 'same')}))""")
    filed = words.select("token", "cnt", F.explode(forms).alias("form")).select("token", "cnt", "form.*")
    best = filed.groupBy("text", F.col("side").alias("other")).agg(F.min(F.struct((-F.col("cnt")).alias("less"), F.col("token").alias("word"))).alias("best"))
    near = filed.join(best, ["text", "other"]).where("-best.less > cnt")
    return near.groupBy("token", "cnt").agg(F.min("best").alias("best")).select(
        "token", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_cnt"))


MISSPELLING_SQL = r"""
WITH c AS (SELECT token, count(*) AS cnt
           FROM (SELECT unnest(string_split_regex(lower(line), '[ \t\n\x0B\f\r]+')) AS token FROM prose_lines)
           WHERE regexp_full_match(token, '[a-z]{5,25}') GROUP BY token)
SELECT a.token, a.cnt, arg_min(b.token, (-b.cnt, b.token)) AS suggestion, max(b.cnt) AS suggestion_cnt
FROM c a JOIN c b ON b.cnt > a.cnt AND abs(len(a.token) - len(b.token)) <= 1 AND damerau_levenshtein(a.token, b.token) = 1
GROUP BY ALL
"""
