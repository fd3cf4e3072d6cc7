"""Text queries over a line table ``(line_id, path, line, ...)``.

Every function takes the line table as a DataFrame and returns a lazy
DataFrame; nothing is collected.  ``path`` is the document (file) a line
belongs to and ``line_id`` orders the lines of a file.  Each query's DuckDB
statement over the same table (registered as ``corpus_lines``) sits next to it
as ``<NAME>_SQL`` and is used by the tests as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import tokenize as tk
from wordloom.functions.text import folder_of
from wordloom.operators import frequency as fq
from wordloom.operators import pairs as pr
from wordloom.operators.tokens import class_tokens, token_table
from wordloom.plans import oracle_sql as q

# ---------------------------------------------------------------- token tables


def tokens_raw(lines: DataFrame) -> DataFrame:
    """Token table ``(line_id, pos, token)``: split at every single space, case kept."""
    return token_table(lines, "raw")


def tokens_space(lines: DataFrame) -> DataFrame:
    """Token table of the lower-cased lines split at every single space."""
    return token_table(lines, "space")


def tokens_alnum(lines: DataFrame) -> DataFrame:
    """Token table of the lower-cased lines split at each code point outside a-z, 0-9."""
    return token_table(lines, "alnum")


def tokens_nonword(lines: DataFrame) -> DataFrame:
    """Token table of the lower-cased lines split on runs of non-word characters."""
    return token_table(lines, "nonword")


def tokens_whitespace(lines: DataFrame) -> DataFrame:
    """Token table of the lower-cased lines split on runs of ASCII white space."""
    return token_table(lines, "whitespace")


def _token_table_sql(split: str) -> str:
    return (
        f"SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, token FROM ("
        f"SELECT line_id, unnest(t) AS token, generate_subscripts(t, 1) AS pos "
        f"FROM (SELECT line_id, {split} AS t FROM corpus_lines))"
    )


TOKENS_RAW_SQL = _token_table_sql(q.RAW)
TOKENS_SPACE_SQL = _token_table_sql(q.SPACE)
TOKENS_ALNUM_SQL = _token_table_sql(q.ALNUM)
TOKENS_NONWORD_SQL = _token_table_sql(q.NONWORD_RUNS)
TOKENS_WHITESPACE_SQL = _token_table_sql(q.WHITESPACE)

# ---------------------------------------------------------------- counts


def raw_word_count(lines: DataFrame) -> DataFrame:
    """Every raw space-separated token with its count, empty tokens included."""
    toks = lines.select(F.explode(tk.raw_tokens(F.col("line"))).alias("token"))
    return fq.count_by(toks, "token")


RAW_WORD_COUNT_SQL = f"SELECT token, count(*) AS cnt FROM (SELECT unnest({q.RAW}) AS token FROM corpus_lines) GROUP BY token"


def bounded_token_count(lines: DataFrame) -> DataFrame:
    """Words of 5-25 letters and numbers of 2-12 digits, split at each non-alphanumeric."""
    return fq.count_by(class_tokens(lines, "alnum", tk.BOUNDED), "token")


def _class_count_sql(split: str, pattern: str) -> str:
    return (
        f"SELECT token, count(*) AS cnt FROM (SELECT unnest({split}) AS token FROM corpus_lines) "
        f"WHERE regexp_full_match(token, {pattern}) GROUP BY token"
    )


BOUNDED_TOKEN_COUNT_SQL = _class_count_sql(q.ALNUM, q.BOUNDED)


def space_word_counts(lines: DataFrame, by=()) -> DataFrame:
    """Letter-only words split at single spaces, with their full counts."""
    return fq.count_by(class_tokens(lines, "space", tk.WORD, keep=by), *by, "token")


SPACE_WORD_COUNTS_SQL = _class_count_sql(q.SPACE, q.WORD)


def frequent_words(lines: DataFrame, min_count: int = 1000) -> DataFrame:
    """Space-split letter-only words whose total count reaches ``min_count``."""
    return fq.having_min_count(space_word_counts(lines), min_count)


FREQUENT_WORDS_SQL = f"SELECT * FROM ({SPACE_WORD_COUNTS_SQL}) WHERE cnt >= 1000"


def top_word_frequencies(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest distinct word counts, each with the greatest word having it."""
    return fq.top_distinct_counts(space_word_counts(lines), n, "token")


TOP_WORD_FREQUENCIES_SQL = (
    f"SELECT cnt, max(token) AS token FROM ({SPACE_WORD_COUNTS_SQL}) GROUP BY cnt ORDER BY cnt DESC LIMIT 100"
)


def whitespace_token_count(lines: DataFrame) -> DataFrame:
    """Bounded words and numbers after splitting on white space."""
    return fq.count_by(class_tokens(lines, "whitespace", tk.BOUNDED), "token")


WHITESPACE_TOKEN_COUNT_SQL = _class_count_sql(q.WHITESPACE, q.BOUNDED)


def word_counts(lines: DataFrame, by=()) -> DataFrame:
    """White-space-split letter-only words with their counts, per ``by`` columns."""
    return fq.count_by(class_tokens(lines, "whitespace", tk.WORD, keep=by), *by, "token")


WORD_COUNTS_SQL = _class_count_sql(q.WHITESPACE, q.WORD)


def exact_count_words(lines: DataFrame, count: int = 1000) -> DataFrame:
    """Words of 5-25 letters, split on white space, seen exactly ``count`` times."""
    return fq.having_exact_count(fq.count_by(class_tokens(lines, "whitespace", tk.LONGWORD), "token"), count)


EXACT_COUNT_WORDS_SQL = f"SELECT * FROM ({_class_count_sql(q.WHITESPACE, q.LONGWORD)}) WHERE cnt = 1000"


def number_token_count(lines: DataFrame) -> DataFrame:
    """Tokens wholly of digits after splitting on white space, kept as written."""
    return fq.count_by(class_tokens(lines, "whitespace", tk.NUMBER), "token")


NUMBER_TOKEN_COUNT_SQL = _class_count_sql(q.WHITESPACE, q.NUMBER)


def top_words(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent letter-only words (white-space split), ties by word."""
    return fq.top_k(word_counts(lines), n, "token")


TOP_WORDS_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) ORDER BY cnt DESC, token LIMIT 100"


def top_bounded_tokens(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent bounded tokens (split at each non-alphanumeric)."""
    return fq.top_k(bounded_token_count(lines), n, "token")


TOP_BOUNDED_TOKENS_SQL = f"SELECT * FROM ({BOUNDED_TOKEN_COUNT_SQL}) ORDER BY cnt DESC, token LIMIT 100"


def count_of_counts(lines: DataFrame) -> DataFrame:
    """How many letter-only words occur exactly ``cnt`` times, for each ``cnt``."""
    return fq.count_by(word_counts(lines), "cnt", name="n_words")


COUNT_OF_COUNTS_SQL = f"SELECT cnt, count(*) AS n_words FROM ({WORD_COUNTS_SQL}) GROUP BY cnt"


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per letter-only word: number of files containing it and its total count."""
    per_file = word_counts(lines, by=("path",))
    return per_file.groupBy("token").agg(F.count(F.lit(1)).alias("n_files"), F.sum("cnt").alias("cnt"))


WORD_DOCUMENT_FREQUENCY_SQL = (
    f"SELECT token, count(DISTINCT path) AS n_files, count(*) AS cnt FROM "
    f"(SELECT path, unnest({q.WHITESPACE}) AS token FROM corpus_lines) "
    f"WHERE regexp_full_match(token, {q.WORD}) GROUP BY token"
)

# ---------------------------------------------------------------- in-line pairs


def _pair_key(sep: str):
    return F.concat_ws(sep, F.col("left"), F.col("right"))


def exact_count_bigrams(lines: DataFrame, count: int = 1000) -> DataFrame:
    """Two-token windows of words within a line seen exactly ``count`` times.

    A one-token line is a window of that token alone, keyed by the token.
    """
    # One-token windows depend on the exact token count, so trailing delimiters
    # are stripped; an all-delimiter line yields only an empty, rejected token.
    wins = pr.adjacent_pairs(lines, tk.split_keeping_leading(F.col("line"), "whitespace"), singletons=True)
    right = F.coalesce(F.col("right"), F.col("left"))
    kept = wins.where(tk.full_match(F.col("left"), tk.WORD) & tk.full_match(right, tk.WORD))
    counts = fq.count_by(kept.select(_pair_key(" ").alias("pair")), "pair")
    return fq.having_exact_count(counts, count)


def _windows_sql(split: str, singletons: bool) -> str:
    hi = "greatest(len(t) - 1, 1)" if singletons else "len(t) - 1"
    return (
        f"SELECT t[i] AS l, CASE WHEN len(t) > 1 THEN t[i + 1] END AS r FROM "
        f"(SELECT t, unnest(range(1, {hi} + 1)) AS i FROM (SELECT {split} AS t FROM corpus_lines) WHERE len(t) > 0)"
    )


EXACT_COUNT_BIGRAMS_SQL = (
    f"SELECT concat_ws(' ', l, r) AS pair, count(*) AS cnt FROM ({_windows_sql(q.WHITESPACE, True)}) "
    f"WHERE regexp_full_match(l, {q.WORD}) AND regexp_full_match(coalesce(r, l), {q.WORD}) "
    f"GROUP BY pair HAVING count(*) = 1000"
)


def true_word_bigrams(lines: DataFrame) -> DataFrame:
    """Adjacent pairs of letter-only words within a line (no one-word windows)."""
    pairs = pr.adjacent_pairs(lines, tk.plain_split(F.col("line"), "whitespace"), singletons=False)
    kept = pairs.where(tk.full_match(F.col("left"), tk.WORD) & tk.full_match(F.col("right"), tk.WORD))
    return fq.count_by(kept.select(_pair_key(" ").alias("pair")), "pair")


TRUE_WORD_BIGRAMS_SQL = (
    f"SELECT l || ' ' || r AS pair, count(*) AS cnt FROM ({_windows_sql(q.WHITESPACE, False)}) "
    f"WHERE regexp_full_match(l, {q.WORD}) AND regexp_full_match(r, {q.WORD}) GROUP BY pair"
)


def number_word_bigrams(lines: DataFrame, keep=()) -> DataFrame:
    """``(*keep, pair)``: every adjacent ``NUMBER WORD`` pair of a line, joined by a space."""
    pairs = pr.adjacent_pairs(lines, tk.plain_split(F.col("line"), "whitespace"), singletons=False, keep=keep)
    kept = pairs.where(tk.full_match(F.col("left"), tk.NUMBER) & tk.full_match(F.col("right"), tk.WORD))
    return kept.select(*keep, _pair_key(" ").alias("pair"))


def number_word_bigram_counts(lines: DataFrame, by=()) -> DataFrame:
    """Counts of adjacent ``NUMBER WORD`` pairs within a line, per ``by`` columns."""
    return fq.count_by(number_word_bigrams(lines, keep=by), *by, "pair")


def top_number_word_bigrams(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent adjacent number-then-word pairs, ties by pair."""
    return fq.top_k(number_word_bigram_counts(lines), n, "pair")


NUMBER_WORD_BIGRAM_COUNTS_SQL = (
    f"SELECT l || ' ' || r AS pair, count(*) AS cnt FROM ({_windows_sql(q.WHITESPACE, False)}) "
    f"WHERE regexp_full_match(l, {q.NUMBER}) AND regexp_full_match(r, {q.WORD}) GROUP BY pair"
)
TOP_NUMBER_WORD_BIGRAMS_SQL = f"SELECT * FROM ({NUMBER_WORD_BIGRAM_COUNTS_SQL}) ORDER BY cnt DESC, pair LIMIT 100"


def number_context_pairs(lines: DataFrame, keep=()) -> DataFrame:
    """``(*keep, pair)``: each word of a line with the latest number before it, as ``number:word``."""
    pairs = pr.number_context_pairs(lines, number=tk.NUMBER, word=tk.WORD, keep=keep)
    return pairs.select(*keep, F.concat_ws(":", "number", "word").alias("pair"))


def number_context_pair_counts(lines: DataFrame, by=()) -> DataFrame:
    """Counts of ``number:word`` pairs: each word with the latest number before it on its line."""
    return fq.count_by(number_context_pairs(lines, keep=by), *by, "pair")


def top_number_context_pairs(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest distinct number-context pair counts, with the greatest pair of each."""
    return fq.top_distinct_counts(number_context_pair_counts(lines), n, "pair")


_NUMBER_CONTEXT_TOKENS_SQL = (
    f"SELECT line_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos "
    f"FROM (SELECT line_id, {q.NONWORD_RUNS} AS t FROM corpus_lines)"
)
NUMBER_CONTEXT_PAIR_COUNTS_SQL = (
    f"SELECT num || ':' || tok AS pair, count(*) AS cnt FROM ("
    f"SELECT tok, last_value(CASE WHEN regexp_full_match(tok, {q.NUMBER}) THEN tok END IGNORE NULLS) "
    f"OVER (PARTITION BY line_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS num "
    f"FROM ({_NUMBER_CONTEXT_TOKENS_SQL})) "
    f"WHERE num IS NOT NULL AND regexp_full_match(tok, {q.WORD}) GROUP BY pair"
)
TOP_NUMBER_CONTEXT_PAIRS_SQL = (
    f"SELECT cnt, max(pair) AS pair FROM ({NUMBER_CONTEXT_PAIR_COUNTS_SQL}) GROUP BY cnt ORDER BY cnt DESC LIMIT 100"
)

# ---------------------------------------------------------------- chained pairs


def raw_word_pairs(lines: DataFrame, block_span: int = pr.DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Each raw token with the raw token before it in its file, across line ends.

    The pair is ``previous:token``; a token after an empty token (or first in
    its file) forms no pair; the token itself may be empty (``word:``).
    """
    pairs = pr.chained_pairs(
        lines, tk.raw_tokens(F.col("line")), first_partner=None, drop_empty_left=True, block_span=block_span,
        ends=tk.raw_ends(F.col("line")),
    )
    return fq.count_by(pairs.select(_pair_key(":").alias("pair")), "pair")


def _chained_sql(split: str, pattern: str | None, first: str | None, drop_empty_left: bool) -> str:
    keep = f"WHERE regexp_full_match(tok, {pattern})" if pattern else ""
    prev = f"coalesce(prev, '{first}')" if first is not None else "prev"
    cond = "prev IS NOT NULL AND prev <> ''" if drop_empty_left else f"{prev} IS NOT NULL"
    return (
        f"SELECT {prev} || ':' || tok AS pair, count(*) AS cnt FROM ("
        f"SELECT tok, lag(tok) OVER (PARTITION BY path ORDER BY line_id, pos) AS prev FROM ("
        f"SELECT * FROM (SELECT path, line_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos "
        f"FROM (SELECT path, line_id, {split} AS t FROM corpus_lines)) {keep})) "
        f"WHERE {cond} GROUP BY pair"
    )


RAW_WORD_PAIRS_SQL = _chained_sql(q.RAW, None, None, True)


def _bounded_chain():
    """The kept bounded tokens of a line, and its first and last kept token: ``(seq, ends)``."""
    line = F.col("line")
    return tk.kept_tokens(line, "alnum", tk.BOUNDED), tk.kept_ends(line, "alnum", tk.BOUNDED)


def bounded_token_pairs(lines: DataFrame, block_span: int = pr.DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Counts of ``previous:token`` over bounded tokens chained within a file (the first with '')."""
    seq, ends = _bounded_chain()
    pairs = pr.chained_pairs(lines, seq, first_partner="", block_span=block_span, ends=ends)
    return fq.count_by(pairs.select(_pair_key(":").alias("pair")), "pair")


BOUNDED_TOKEN_PAIRS_SQL = _chained_sql(q.ALNUM, q.BOUNDED, "", False)


def top_chained_pairs(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent chained bounded-token pairs, ties by pair."""
    return fq.top_k(bounded_token_pairs(lines), n, "pair")


TOP_CHAINED_PAIRS_SQL = f"SELECT * FROM ({BOUNDED_TOKEN_PAIRS_SQL}) ORDER BY cnt DESC, pair LIMIT 100"


def chained_word_pairs(lines: DataFrame, with_folder_col: bool = False,
                       block_span: int = pr.DEFAULT_BLOCK_SPAN) -> DataFrame:
    """``([folder,] pair)``: each word with the previous word of its file (non-word-run split)."""
    kept = tk.kept_tokens(F.col("line"), "nonword", tk.WORD)
    ends = tk.kept_ends(F.col("line"), "nonword", tk.WORD)
    pairs = pr.chained_pairs(lines, kept, first_partner="", block_span=block_span, ends=ends)
    by = [folder_of(F.col("path")).alias("folder")] if with_folder_col else []
    return pairs.select(*by, _pair_key(":").alias("pair"))


def chained_word_pair_counts(lines: DataFrame, block_span: int = pr.DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Counts of ``previous:word`` with non-word-run splitting, chained within a file."""
    return fq.count_by(chained_word_pairs(lines, block_span=block_span), "pair")


def exact_count_chained_pairs(lines: DataFrame, count: int = 1000) -> DataFrame:
    """Chained word pairs of a file seen exactly ``count`` times."""
    return fq.having_exact_count(chained_word_pair_counts(lines), count)


EXACT_COUNT_CHAINED_PAIRS_SQL = f"SELECT * FROM ({_chained_sql(q.NONWORD_RUNS, q.WORD, '', False)}) WHERE cnt = 1000"

# ---------------------------------------------------------------- stripes


def fold_stripes(flat: DataFrame) -> DataFrame:
    """``(token, neighbor, cnt)`` rows folded into ``(token, stripe map)``.

    Entries are sorted by neighbour; a token whose only rows have a null
    neighbour gets an empty map.  The fold runs last, on already counted rows.
    """
    entry = F.when(F.col("neighbor").isNotNull(), F.struct(F.col("neighbor").alias("k"), F.col("cnt").alias("v")))
    entries = F.sort_array(F.collect_list(entry))
    return flat.groupBy("token").agg(F.map_from_entries(entries).alias("stripe"))


def raw_neighbor_counts(lines: DataFrame) -> DataFrame:
    """Flat stripes ``(token, neighbor, cnt)`` of raw tokens; lone tokens have a null neighbour."""
    return pr.neighbor_counts(lines, tk.raw_tokens(F.col("line")), lone=True)


def raw_word_stripes(lines: DataFrame) -> DataFrame:
    """Per raw token, the counts of the tokens directly left and right of it in a line."""
    return fold_stripes(raw_neighbor_counts(lines))


def bounded_neighbor_counts(lines: DataFrame) -> DataFrame:
    """Flat stripes of bounded tokens: both tokens kept and directly adjacent."""
    return pr.neighbor_counts(lines, tk.plain_split(F.col("line"), "alnum"), keep_pattern=tk.BOUNDED)


def bounded_token_stripes(lines: DataFrame) -> DataFrame:
    """Neighbour maps of bounded tokens; a rejected or empty token breaks adjacency."""
    return fold_stripes(bounded_neighbor_counts(lines))


def neighbor_relative_frequency(lines: DataFrame) -> DataFrame:
    """Per bounded token, each bounded neighbour's share of all its neighbours."""
    flat = bounded_neighbor_counts(lines)
    totals = flat.groupBy("token").agg(F.sum("cnt").alias("_total"))
    rel = flat.join(totals, "token").select(
        "token", "neighbor", "cnt", (F.col("cnt") / F.col("_total")).alias("rel")
    )
    return rel


def _neighbors_sql(split: str, pattern: str | None, lone: bool) -> str:
    both = "regexp_full_match(a, {p}) AND regexp_full_match(b, {p})".format(p=pattern) if pattern else "TRUE"
    lone_sql = (
        f" UNION ALL SELECT t[1] AS a, NULL AS b FROM (SELECT {split} AS t FROM corpus_lines) WHERE len(t) = 1"
        if lone
        else ""
    )
    return (
        f"SELECT a AS token, b AS neighbor, count(*) AS cnt FROM ("
        f"SELECT a, b FROM (SELECT t[i] AS a, t[i + 1] AS b FROM (SELECT t, unnest(range(1, len(t))) AS i "
        f"FROM (SELECT {split} AS t FROM corpus_lines) WHERE len(t) > 1)) WHERE {both} "
        f"UNION ALL SELECT b, a FROM (SELECT t[i] AS a, t[i + 1] AS b FROM (SELECT t, unnest(range(1, len(t))) AS i "
        f"FROM (SELECT {split} AS t FROM corpus_lines) WHERE len(t) > 1)) WHERE {both}{lone_sql}"
        f") GROUP BY a, b"
    )


RAW_NEIGHBOR_COUNTS_SQL = _neighbors_sql(q.RAW, None, True)
BOUNDED_NEIGHBOR_COUNTS_SQL = _neighbors_sql(q.ALNUM, q.BOUNDED, False)
NEIGHBOR_RELATIVE_FREQUENCY_SQL = (
    f"SELECT token, neighbor, cnt, cnt / sum(cnt) OVER (PARTITION BY token) AS rel "
    f"FROM ({BOUNDED_NEIGHBOR_COUNTS_SQL})"
)


def top_neighbors(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(token, neighbor, cnt)``: each bounded token's ``n`` most frequent bounded neighbours.

    A bounded slice of the stripe: ties by neighbour ascending.  Per-task
    partial limits keep even a very frequent token's shuffle to ``n`` rows per task.
    """
    return fq.top_k_per_group(bounded_neighbor_counts(lines), ["token"], n, "neighbor")


TOP_NEIGHBORS_SQL = (
    f"SELECT token, neighbor, cnt FROM (SELECT *, row_number() OVER (PARTITION BY token ORDER BY cnt DESC, neighbor) "
    f"AS rk FROM ({BOUNDED_NEIGHBOR_COUNTS_SQL})) WHERE rk <= 10"
)


def chained_pair_document_frequency(lines: DataFrame, block_span: int = pr.DEFAULT_BLOCK_SPAN) -> DataFrame:
    """``(pair, n_files, cnt)``: per chained bounded pair, the files it occurs in and its total count.

    Few pairs recur within a file, so they are dealt out as they are, by the size of the text.
    """
    seq, ends = _bounded_chain()
    pairs = pr.chained_pairs(lines, seq, first_partner="", block_span=block_span, ends=ends)
    parts = fq.parts_of(lines)
    pairs = pairs.select("path", _pair_key(":").alias("pair")).repartition(parts, "pair", "path")
    per_file = fq.count_by(pairs, "pair", "path").repartition(parts, "pair")
    return per_file.groupBy("pair").agg(F.count(F.lit(1)).alias("n_files"), F.sum("cnt").alias("cnt"))


CHAINED_PAIR_DOCUMENT_FREQUENCY_SQL = (
    f"SELECT coalesce(prev, '') || ':' || tok AS pair, count(DISTINCT path) AS n_files, count(*) AS cnt FROM ("
    f"SELECT path, tok, lag(tok) OVER (PARTITION BY path ORDER BY line_id, pos) AS prev FROM ("
    f"SELECT * FROM (SELECT path, line_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos "
    f"FROM (SELECT path, line_id, {q.ALNUM} AS t FROM corpus_lines)) "
    f"WHERE regexp_full_match(tok, {q.BOUNDED}))) GROUP BY pair"
)
