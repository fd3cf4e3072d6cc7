"""Pair and neighbour generators.

Pairs inside one line are built from the line's token array with ``slice`` and
``arrays_zip``: no shuffle, no Python.  Pairs that chain across the lines of a
document (a file, ``path``) need each line's predecessor in ``line_id`` order;
``chained_pairs`` finds it without ever sending a whole document to one task,
so a hot file holding a large share of the corpus still spreads over the
cluster (see its docstring).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.tokenize import full_match

# Lines of one document are cut into blocks of this many consecutive line ids.
# A block is the unit that is ordered inside one task; the carry from earlier
# blocks comes from a table with one row per block.
DEFAULT_BLOCK_SPAN = 1 << 20


def _zip_next(arr: Column) -> Column:
    """Array of ``{left, right}`` structs of consecutive elements."""
    m = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.arrays_zip(F.slice(arr, 1, m).alias("left"), F.slice(arr, 2, m).alias("right"))


def _line_ends(base: DataFrame) -> DataFrame:
    """``(_doc, _ord, _first, _last)`` of lines whose sequence ``_s`` is non-empty.

    Written as an outer generator followed by a filter so that the filter stays
    above the tokenizer instead of being pushed below it and tokenizing twice.
    """
    ends = F.array(
        F.struct(F.get("_s", 0).alias("_first"), F.get("_s", F.size("_s") - 1).alias("_last"))
    )
    return base.select("_doc", "_ord", F.inline_outer(ends)).where(F.col("_first").isNotNull())


def adjacent_pairs(lines: DataFrame, tokens: Column, singletons: bool = True, keep=()) -> DataFrame:
    """``(*keep, left, right)`` for every two consecutive tokens of a line.

    With ``singletons`` a line of exactly one token gives one window holding
    that token alone (``right`` is null), the behaviour of a two-wide sliding
    window over a one-element sequence.
    """
    arr = lines.select(*keep, tokens.alias("_t"))
    m = F.greatest(F.size("_t") - 1, F.lit(1 if singletons else 0))
    zipped = F.arrays_zip(F.slice("_t", 1, m).alias("left"), F.slice("_t", 2, m).alias("right"))
    out = arr.select(*keep, F.inline_outer(zipped))
    return out.where(F.col("left").isNotNull())


def chained_pairs(
    lines: DataFrame,
    seq: Column,
    doc: str = "path",
    order: str = "line_id",
    first_partner: str | None = "",
    drop_empty_left: bool = False,
    block_span: int = DEFAULT_BLOCK_SPAN,
    carry_in: DataFrame | None = None,
    ends: tuple[Column, Column] | None = None,
) -> DataFrame:
    """``(doc, left, right)``: each element of a document's sequence with the one before it.

    ``seq`` is the per-line array that takes part in the chain (all tokens, or
    only the kept ones).  A document is all lines with the same ``doc``,
    ordered by ``order``; the chain runs across line ends.

    * ``first_partner``: the partner of a document's first element (``""``
      gives ``":token"`` pairs), or ``None`` for no pair.
    * ``drop_empty_left``: drop pairs whose left side is an empty token.
    * ``carry_in``: optional ``(doc, last)`` table of the element that precedes
      each document's lines in this input (the state of an incremental run).
    * ``ends``: optional cheaper expressions for a line's first and last
      element (null for an empty sequence), used instead of ``seq`` for the
      carry between lines.

    Plan: pairs inside a line are a zip of the array.  For the first element of
    a line, the predecessor is the last element of the latest earlier line with
    a non-empty sequence.  Lines are grouped in blocks of ``block_span``
    consecutive ``order`` values; inside a block ``lag`` finds the predecessor,
    and a second window over each block's first and last line carries the last
    element to the next non-empty block.  The input is read twice.  No task ever orders more than one
    block, however large a document is.
    """
    base = lines.select(F.col(doc).alias("_doc"), F.col(order).alias("_ord"), seq.alias("_s"))

    inner = base.select("_doc", F.inline_outer(_zip_next(F.col("_s")))).where(F.col("left").isNotNull())

    if ends is None:
        line_ends = _line_ends(base)
    else:
        line_ends = lines.select(
            F.col(doc).alias("_doc"), F.col(order).alias("_ord"), ends[0].alias("_first"), ends[1].alias("_last")
        ).where(F.col("_first").isNotNull())
    ends = line_ends.withColumn("_blk", F.floor(F.col("_ord") / F.lit(block_span)))
    in_block = Window.partitionBy("_doc", "_blk").orderBy("_ord")
    ends = ends.select("*", F.lag("_last").over(in_block).alias("_prev"), F.lead("_ord").over(in_block).alias("_next"))

    # Both uses of the window need the same columns of the line ends, so they read one exchange.
    within = ends.where(F.col("_prev").isNotNull()).select("_doc", F.col("_prev").alias("left"), F.col("_first").alias("right"))

    # Only the first line of a block looks back past it, to the last line of an earlier one.
    across = Window.partitionBy("_doc").orderBy("_ord")
    borders = ends.where(F.col("_prev").isNull() | F.col("_next").isNull())
    borders = borders.select("*", F.lag("_last").over(across).alias("_carry")).where(F.col("_prev").isNull())
    before = [F.col("_carry")]
    if carry_in is not None:
        state = carry_in.select(F.col(carry_in.columns[0]).alias("_doc"), F.col(carry_in.columns[1]).alias("_state"))
        borders = borders.join(state, ["_doc"], "left")
        before.append(F.col("_state"))
    if first_partner is not None:
        before.append(F.lit(first_partner))
    opening = borders.select("_doc", F.coalesce(*before).alias("left"), F.col("_first").alias("right")).where(
        F.col("left").isNotNull()
    )

    pairs = inner.unionByName(within).unionByName(opening)
    if drop_empty_left:
        pairs = pairs.where(F.col("left") != "")
    return pairs.withColumnRenamed("_doc", doc)


def last_elements(lines: DataFrame, seq: Column, doc: str = "path", order: str = "line_id") -> DataFrame:
    """``(doc, last)``: the last element of each document's sequence (documents
    whose lines are all empty sequences are absent)."""
    base = lines.select(F.col(doc).alias("_doc"), F.col(order).alias("_ord"), seq.alias("_s"))
    ends = _line_ends(base)
    return ends.groupBy("_doc").agg(F.max_by("_last", "_ord").alias("last")).withColumnRenamed("_doc", doc)


def number_context_pairs(lines: DataFrame, number: str = "[0-9]+", word: str = "[a-z]+", keep=()) -> DataFrame:
    """``(*keep, number, word)``: every word of a line with the latest number before it.

    Tokens are the lower-cased line split on runs of non-word characters.  The
    line is rewritten as its tokens joined by single spaces and cut in front of
    every number token, so each segment starts with the number that governs
    the words in it; words do not clear the number and a new line starts with
    none.  Two generators and built-in string functions, no window.
    """
    joined = F.regexp_replace(F.lower(F.col("line")), r"\W+", " ")
    segments = lines.select(*keep, F.explode(F.split(joined, r" (?=(?:" + number + r")(?: |\z))", -1)).alias("_seg"))
    head = F.substring_index(F.col("_seg"), " ", 1)
    numbered = segments.where(full_match(head, number)).select(
        *keep, head.alias("number"), F.explode(F.split(F.col("_seg"), " ", -1)).alias("word")
    )
    return numbered.where(full_match(F.col("word"), word))


def neighbor_counts(lines: DataFrame, tokens: Column, keep_pattern: str | None = None, lone: bool = False) -> DataFrame:
    """``(token, neighbor, cnt)``: how often ``neighbor`` stood directly next to ``token`` in a line.

    Both directions count, and a token next to itself adds two.  With
    ``keep_pattern`` both tokens must wholly match it; any other token (empty
    ones included) still occupies its position and so breaks adjacency.  With
    ``lone`` a one-token line adds ``(token, null)`` so that a token that never
    has a neighbour still appears.

    Adjacent pairs are counted unordered first, keyed by ``(least, greatest)``,
    and only the aggregated rows are mirrored into both directions, so the
    shuffle carries half the rows that generating both directions up front would.
    """
    arr = lines.select(tokens.alias("_t"))
    pairs = _zip_next(F.col("_t"))
    if lone:
        single = F.array(F.struct(F.element_at("_t", 1).alias("left"), F.lit(None).cast("string").alias("right")))
        pairs = F.when(F.size("_t") == 1, single).otherwise(pairs)
    flat = arr.select(F.inline_outer(pairs)).where(F.col("left").isNotNull())
    if keep_pattern is not None:
        flat = flat.where(full_match(F.col("left"), keep_pattern) & full_match(F.col("right"), keep_pattern))
    lone_row = F.col("right").isNull()
    lo = F.when(lone_row, F.col("left")).otherwise(F.least("left", "right"))
    hi = F.when(lone_row, F.lit(None).cast("string")).otherwise(F.greatest("left", "right"))
    undirected = flat.groupBy(lo.alias("_a"), hi.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))

    def row(token: str, neighbor: str, times: int = 1) -> Column:
        return F.struct(
            F.col(token).alias("token"), F.col(neighbor).alias("neighbor"), (F.col("_c") * times).alias("cnt")
        )

    mirrored = (
        F.when(F.col("_b").isNull(), F.array(row("_a", "_b")))
        .when(F.col("_a") == F.col("_b"), F.array(row("_a", "_b", 2)))
        .otherwise(F.array(row("_a", "_b"), row("_b", "_a")))
    )
    return undirected.select(F.inline(mirrored))
