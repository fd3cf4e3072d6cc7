"""Per-folder and growing-input ("first k folders") questions.

The corpus comes in folders ``AA`` to ``AK``; scaling runs re-ran a query
over the first folder, the first two, and so on.  Rather than re-reading the
corpus once per folder set, these plans aggregate once by key, keeping for
each key the vector of its counts over the first ``k`` folders for every
``k`` (the sum over rows whose folder is among the first ``k``): one
shuffle, pre-aggregated map-side, whose buffer is ``K`` numbers per key.
Expanding a key to its ``K`` prefix rows then happens inside the task after
that shuffle, and what follows is a filter (thresholds), a per-group top-n
with a partial limit before its small shuffle, or an aggregate over at most
``K`` groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import tokenize as tk
from wordloom.functions.text import DEFAULT_FOLDERS, folder_of, in_folders
from wordloom.operators import frequency as fq
from wordloom.operators.tokens import class_tokens
from wordloom.plans import oracle_sql as q
from wordloom.plans import text_queries as tq


def with_folder(lines: DataFrame) -> DataFrame:
    """The line table with a ``folder`` column (the path before its first '/')."""
    return lines.withColumn("folder", folder_of(F.col("path")))


def _folder_index(folder: Column, folders) -> Column:
    """1-based position of ``folder`` in ``folders`` (null when absent)."""
    pairs = []
    for i, name in enumerate(folders, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)[folder]


def prefix_totals(
    rows: DataFrame, key: str, folders=DEFAULT_FOLDERS, value: str | None = None, parts: int | None = None
) -> DataFrame:
    """``(key, _cum)``: per key, ``_cum[k-1]`` = its total over the rows of the first ``k`` folders.

    ``rows`` has a ``folder`` column and either one row per occurrence
    (``value`` None) or a ``value`` column to sum.  Folders outside ``folders``
    never count; keys only there are dropped.  With ``parts``, rows are dealt out
    by key into so many parts before they are summed, which suits keys that hardly repeat.
    """
    idx = _folder_index(F.col("folder"), folders)
    known = rows.where(idx.isNotNull()).withColumn("_i", idx)
    if parts is not None:
        known = known.repartition(parts, key)
    amount = F.lit(1).cast("long") if value is None else F.col(value).cast("long")
    cums = [F.coalesce(F.sum(F.when(F.col("_i") <= k, amount)), F.lit(0).cast("long")) for k in range(1, len(folders) + 1)]
    return known.groupBy(key).agg(F.array(*cums).alias("_cum"))


def prefix_rows(totals: DataFrame, key: str) -> DataFrame:
    """``(n_folders, key, cnt)`` from ``prefix_totals``: one row per prefix where the key occurs."""
    exploded = totals.select(key, F.posexplode("_cum").alias("_p", "cnt"))
    return exploded.where(F.col("cnt") > 0).select((F.col("_p") + 1).cast("int").alias("n_folders"), key, "cnt")


def top_distinct_prefix_counts(totals: DataFrame, n: int, key: str) -> DataFrame:
    """``(n_folders, cnt, key)`` from ``prefix_totals``: per prefix, the ``n`` highest distinct counts.

    Each count comes with the greatest key that has it.  Of keys whose counts are equal over every
    prefix only the greatest can be that one, so the many rare keys are not expanded.
    """
    greatest = totals.groupBy("_cum").agg(F.max(key).alias(key))
    return fq.top_distinct_counts_per_group(prefix_rows(greatest, key), ["n_folders"], n, key)


def word_counts_by_folder(lines: DataFrame) -> DataFrame:
    """``(folder, token, cnt)``: each letter-only word's count in each folder."""
    return tq.word_counts(with_folder(lines), by=("folder",))


WORD_COUNTS_BY_FOLDER_SQL = (
    f"SELECT split_part(path, '/', 1) AS folder, token, count(*) AS cnt FROM "
    f"(SELECT path, unnest({q.WHITESPACE}) AS token FROM corpus_lines) "
    f"WHERE regexp_full_match(token, {q.WORD}) GROUP BY folder, token"
)


def top_words_per_folder(lines: DataFrame, n: int = 100) -> DataFrame:
    """``(folder, token, cnt)``: each folder's ``n`` most frequent words, ties by word."""
    return fq.top_k_per_group(word_counts_by_folder(lines), ["folder"], n, "token")


TOP_WORDS_PER_FOLDER_SQL = (
    f"SELECT folder, token, cnt FROM (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY cnt DESC, token) AS rk "
    f"FROM ({WORD_COUNTS_BY_FOLDER_SQL})) WHERE rk <= 100"
)


def vocabulary_by_folder_prefix(lines: DataFrame, folders=DEFAULT_FOLDERS) -> DataFrame:
    """``(n_folders, n_distinct, n_tokens)`` over the first ``k`` folders, every ``k``.

    From each word's prefix totals: ``n_distinct`` counts words with a
    non-zero total at ``k`` and ``n_tokens`` sums the totals.  Every ``k`` has
    a row, zero when empty.
    """
    totals = prefix_totals(_words_with_folder(lines), "token", folders)
    per_k = totals.select(F.posexplode("_cum").alias("_p", "_c")).groupBy("_p").agg(
        F.count_if(F.col("_c") > 0).alias("n_distinct"), F.sum("_c").alias("n_tokens")
    )
    grid = lines.sparkSession.range(len(folders)).select(
        F.col("id").cast("int").alias("_p"), F.lit(0).cast("bigint").alias("n_distinct"),
        F.lit(0).cast("bigint").alias("n_tokens"),
    )
    both = per_k.unionByName(grid).groupBy("_p").agg(
        F.sum("n_distinct").cast("bigint").alias("n_distinct"), F.sum("n_tokens").cast("bigint").alias("n_tokens")
    )
    return both.select((F.col("_p") + 1).cast("int").alias("n_folders"), "n_distinct", "n_tokens")


def _words_with_folder(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    return class_tokens(with_folder(lines), tokenizer, tk.WORD, keep=("folder",))


def _prefix_sql(inner: str, folders=DEFAULT_FOLDERS) -> str:
    """Rows of ``inner`` (with a ``folder`` column) repeated for each prefix ``k`` holding the folder."""
    values = ", ".join(f"('{name}', {i})" for i, name in enumerate(folders, start=1))
    return (
        f"SELECT k AS n_folders, x.* FROM ({inner}) x JOIN (VALUES {values}) f(fname, fidx) ON x.folder = f.fname "
        f"JOIN range(1, {len(folders) + 1}) r(k) ON f.fidx <= r.k"
    )


_WORDS_WITH_FOLDER_SQL = (
    f"SELECT split_part(path, '/', 1) AS folder, token FROM (SELECT path, unnest({q.WHITESPACE}) AS token "
    f"FROM corpus_lines) WHERE regexp_full_match(token, {q.WORD})"
)
VOCABULARY_BY_FOLDER_PREFIX_SQL = (
    f"SELECT CAST(r.k AS INTEGER) AS n_folders, count(DISTINCT w.token) AS n_distinct, count(w.token) AS n_tokens "
    f"FROM range(1, 12) r(k) LEFT JOIN ("
    f"SELECT n_folders, token FROM ({_prefix_sql(_WORDS_WITH_FOLDER_SQL)})) w ON w.n_folders = r.k GROUP BY r.k"
)


def top_words_by_folder_prefix(lines: DataFrame, n: int = 100, folders=DEFAULT_FOLDERS) -> DataFrame:
    """``(n_folders, token, cnt)``: the top ``n`` words over the first ``k`` folders, every ``k``."""
    prefixed = prefix_rows(prefix_totals(_words_with_folder(lines), "token", folders), "token")
    return fq.top_k_per_group(prefixed, ["n_folders"], n, "token")


TOP_WORDS_BY_FOLDER_PREFIX_SQL = (
    f"SELECT CAST(n_folders AS INTEGER) AS n_folders, token, cnt FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY n_folders ORDER BY cnt DESC, token) AS rk FROM (SELECT n_folders, token, sum(cnt) AS cnt FROM "
    f"({_prefix_sql(WORD_COUNTS_BY_FOLDER_SQL)}) GROUP BY n_folders, token)) WHERE rk <= 100"
)


def top_number_word_bigrams_by_folder_prefix(lines: DataFrame, n: int = 100, folders=DEFAULT_FOLDERS) -> DataFrame:
    """``(n_folders, pair, cnt)``: top ``n`` number-word pairs over the first ``k`` folders."""
    pairs = tq.number_word_bigrams(with_folder(lines), keep=("folder",))
    prefixed = prefix_rows(prefix_totals(pairs, "pair", folders), "pair")
    return fq.top_k_per_group(prefixed, ["n_folders"], n, "pair")


def selected_folders_top_words(lines: DataFrame, folders=DEFAULT_FOLDERS, n: int = 100) -> DataFrame:
    """Top ``n`` words over a list of folders in which a folder named twice counts twice.

    Only the listed folders are read (pushed down as path-prefix filters);
    each folder's counts are multiplied by how often it is listed.
    """
    times: dict[str, int] = {}
    for name in folders:
        times[name] = times.get(name, 0) + 1
    if not times:
        return top_words_empty(lines)
    pairs = []
    for name, t in times.items():
        pairs += [F.lit(name), F.lit(t)]
    weight = F.create_map(*pairs)[F.col("folder")]
    chosen = with_folder(lines.where(in_folders(F.col("path"), times)))
    per_folder = word_counts_by_folder(chosen)
    weighted = per_folder.select("token", (F.col("cnt") * weight).alias("cnt"))
    return fq.top_k(fq.sum_by(weighted, "token"), n, "token")


def top_words_empty(lines: DataFrame) -> DataFrame:
    """An empty ``(token, cnt)`` result with the right schema."""
    return tq.top_words(lines.limit(0), 1)


def restrict_to_folders(lines: DataFrame, folders) -> DataFrame:
    """Rows of the given folders only (all rows when ``folders`` is None)."""
    if folders is None:
        return lines
    return lines.where(in_folders(F.col("path"), folders))


def threshold_suite_rows(
    lines: DataFrame, min_count: int = 1000, count: int = 1000, n: int = 100, by_prefix: bool = False,
    folders=DEFAULT_FOLDERS,
) -> DataFrame:
    """Rows ``([n_folders,] output, key, cnt)`` of the four threshold outputs.

    ``word-count``: space-split words with count >= ``min_count``;
    ``word-pairs``: chained word pairs with count == ``count``;
    ``word-count100``: the ``n`` highest distinct word counts;
    ``word-pairs100``: the ``n`` highest distinct number-context pair counts.
    With ``by_prefix`` each is computed for the first ``k`` folders, every ``k``.
    """
    if by_prefix:
        lf = with_folder(lines)
        word_totals = prefix_totals(_words_with_folder(lines, "space"), "token", folders)
        words = prefix_rows(word_totals, "token")
        parts = fq.parts_of(lines)
        chained = tq.chained_word_pairs(lines, with_folder_col=True)
        chained = prefix_rows(prefix_totals(chained, "pair", folders, parts=parts), "pair")
        context = tq.number_context_pairs(lf, keep=("folder",))
        g = ["n_folders"]
        top_words_ = top_distinct_prefix_counts(word_totals, n, "token")
        top_context = top_distinct_prefix_counts(prefix_totals(context, "pair", folders, parts=parts), n, "pair")
    else:
        words = tq.space_word_counts(lines)
        chained = tq.chained_word_pair_counts(lines)
        context = tq.number_context_pair_counts(lines)
        g = []
        top_words_ = fq.top_distinct_counts(words, n, "token")
        top_context = fq.top_distinct_counts(context, n, "pair")

    def rows(df: DataFrame, output: str, key: str) -> DataFrame:
        return df.select(*g, F.lit(output).alias("output"), F.col(key).alias("key"), F.col("cnt").cast("bigint"))

    return (
        rows(fq.having_min_count(words, min_count), "word-count", "token")
        .unionByName(rows(fq.having_exact_count(chained, count), "word-pairs", "pair"))
        .unionByName(rows(top_words_, "word-count100", "token"))
        .unionByName(rows(top_context, "word-pairs100", "pair"))
    )


def threshold_suite_by_folder_prefix(lines: DataFrame, folders=DEFAULT_FOLDERS) -> DataFrame:
    """``(n_folders, output, key, cnt)``: the threshold suite over the first ``k`` folders."""
    return threshold_suite_rows(lines, by_prefix=True, folders=folders)


def incremental_folder_counts_upsert(lines: DataFrame, root: str, folders=DEFAULT_FOLDERS) -> DataFrame:
    """Adds one folder at a time, in order, to the keyed word-count table at ``root``.

    Each folder is one batch (reading only that folder's rows); a folder
    already applied is skipped, so a re-run after a stop resumes where it
    left off.  Returns ``(token, cnt, n_folders)`` of the final table.
    """
    from wordloom.operators.upsert import KeyedCounts

    table = KeyedCounts(lines.sparkSession, root, key="token", cnt_type="bigint", batches_column="n_folders")
    for name in folders:
        part = lines.where(in_folders(F.col("path"), [name]))
        counts = tq.word_counts(part).select(F.lit(name).alias("batch"), "token", "cnt")
        table.upsert(counts)
    return table.read()


INCREMENTAL_FOLDER_COUNTS_UPSERT_SQL = (
    f"SELECT token, count(*) AS cnt, count(DISTINCT folder) AS n_folders FROM ({_WORDS_WITH_FOLDER_SQL}) "
    f"WHERE folder IN ({', '.join(repr(f) for f in DEFAULT_FOLDERS)}) GROUP BY token"
)


_NUMBER_WORD_PAIRS_WITH_FOLDER_SQL = (
    f"SELECT split_part(path, '/', 1) AS folder, t[i] || ' ' || t[i + 1] AS pair FROM "
    f"(SELECT path, t, unnest(range(1, len(t))) AS i FROM (SELECT path, {q.WHITESPACE} AS t FROM corpus_lines) "
    f"WHERE len(t) > 1) WHERE regexp_full_match(t[i], {q.NUMBER}) AND regexp_full_match(t[i + 1], {q.WORD})"
)
TOP_NUMBER_WORD_BIGRAMS_BY_FOLDER_PREFIX_SQL = (
    f"SELECT CAST(n_folders AS INTEGER) AS n_folders, pair, cnt FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY n_folders ORDER BY cnt DESC, pair) AS rk FROM (SELECT n_folders, pair, count(*) AS cnt FROM "
    f"({_prefix_sql(_NUMBER_WORD_PAIRS_WITH_FOLDER_SQL)}) GROUP BY n_folders, pair)) WHERE rk <= 100"
)
