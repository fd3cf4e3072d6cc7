"""Tokenizers and token classes as Spark column expressions.

Every tokenizer follows the split rule of ``java.lang.String.split`` with a
zero limit, which is what line-oriented word-count jobs have always used:

* trailing empty tokens are dropped,
* a leading empty token stays when the line starts with a delimiter,
* a line with no delimiter at all (the empty line included) is its own only token,
* a line made only of delimiters gives no tokens.

Spark's ``split`` keeps trailing empty tokens, so the trailing delimiters are
stripped first and an all-delimiter line is mapped to an empty array.
All of it stays inside JVM expressions (whole-stage code generation); nothing
runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns (Java regular expressions).
SPACE = " "  # every single U+0020 space
ALNUM_BREAK = "[^a-z0-9]"  # every single code point outside a-z and 0-9
NONWORD_RUN = r"\W+"  # runs outside A-Z, a-z, 0-9 and '_'
WHITESPACE_RUN = r"\s+"  # runs of ASCII white space: space, \t, \n, \x0B, \f, \r

# Token classes, always matched against the whole token.
WORD = "[a-z]+"
NUMBER = "[0-9]+"
LONGWORD = "[a-z]{5,25}"
BOUNDED = "[a-z]{5,25}|[0-9]{2,12}"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (Java ``String.matches``)."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


# Delimiters that are plain characters, which can be trimmed without a regular expression.
TRIMMED = {SPACE: " ", WHITESPACE_RUN: " \t\n\x0b\f\r"}


def without_closing(text: Column, delimiter: str) -> Column:
    """``text`` without the delimiters that end it.

    Where a pattern is needed, a run is tried only from its start and never again in part,
    so long runs inside a line cost no more than their length and no stack.
    """
    if delimiter in TRIMMED:
        return F.rtrim(text, F.lit(TRIMMED[delimiter]))
    one = delimiter.rstrip("+")
    return F.regexp_replace(text, f"(?<!{one}){one}++" + r"\z", "")


def java_split(text: Column, delimiter: str) -> Column:
    """``text.split(delimiter)`` with Java's zero-limit rule, as an array column."""
    stripped = without_closing(text, delimiter)
    return F.when((text != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, delimiter, -1)
    )


def raw_tokens(line: Column) -> Column:
    """Split at every single space, keeping case, punctuation and empty tokens."""
    return java_split(line, SPACE)


def space_tokens(line: Column) -> Column:
    """Lower-case, then split at every single space."""
    return java_split(F.lower(line), SPACE)


def alnum_tokens(line: Column) -> Column:
    """Lower-case, then split at every code point outside a-z and 0-9."""
    return java_split(F.lower(line), ALNUM_BREAK)


def nonword_tokens(line: Column) -> Column:
    """Lower-case, then split on runs of non-word characters."""
    return java_split(F.lower(line), NONWORD_RUN)


def whitespace_tokens(line: Column) -> Column:
    """Lower-case, then split on runs of ASCII white space."""
    return java_split(F.lower(line), WHITESPACE_RUN)


TOKENIZERS = {
    "raw": raw_tokens,
    "space": space_tokens,
    "alnum": alnum_tokens,
    "nonword": nonword_tokens,
    "whitespace": whitespace_tokens,
}

# Split patterns per tokenizer, for plans that only keep non-empty tokens of a
# class and therefore can skip the trailing-delimiter handling.
SPLIT_PATTERN = {
    "raw": SPACE,
    "space": SPACE,
    "alnum": ALNUM_BREAK,
    "nonword": NONWORD_RUN,
    "whitespace": WHITESPACE_RUN,
}


def tokens_of(line: Column, tokenizer: str) -> Column:
    """Array of tokens of ``line`` for a tokenizer name in ``TOKENIZERS``."""
    return TOKENIZERS[tokenizer](line)


# Characters that make up a token for each tokenizer (the complement of its delimiter).
TOKEN_CHAR = {
    "raw": "[^ ]",
    "space": "[^ ]",
    "alnum": "[a-z0-9]",
    "nonword": r"\w",
    "whitespace": r"\S",
}


def kept_tokens(line: Column, tokenizer: str, pattern: str) -> Column:
    """The tokens of one class, in order, as an array; one regular-expression pass.

    A token is a maximal run of token characters, so a token of the class is a
    match of ``pattern`` with no token character directly before or after it.
    Empty tokens never match a class, so this equals filtering the full
    tokenizer's output.
    """
    text = line if tokenizer == "raw" else F.lower(line)
    edge = TOKEN_CHAR[tokenizer]
    return F.regexp_extract_all(text, F.lit("(?<!" + edge + ")(?:" + pattern + ")(?!" + edge + ")"), 0)


def kept_ends(line: Column, tokenizer: str, pattern: str) -> tuple[Column, Column]:
    """First and last token of a class in a line (null when it has none), without listing them all.

    The first is the leftmost boundary-anchored match; the last is found by a
    greedy prefix that leaves the rightmost match for the group.
    """
    text = line if tokenizer == "raw" else F.lower(line)
    edge = TOKEN_CHAR[tokenizer]
    one = "(?<!" + edge + ")(?:" + pattern + ")(?!" + edge + ")"
    first = F.nullif(F.regexp_extract(text, one, 0), F.lit(""))
    last = F.nullif(F.regexp_extract(text, r"(?s)\A.*(" + one + ")", 1), F.lit(""))
    return first, last


def split_keeping_leading(line: Column, tokenizer: str) -> Column:
    """The tokenizer without its all-delimiter rule: trailing delimiters stripped, then split.

    Differs from the full tokenizer only on a line made of delimiters, which
    gives ``[""]`` here instead of no tokens.  Exact wherever a lone empty
    token cannot count (anything filtered to a non-empty token class).
    """
    text = line if tokenizer == "raw" else F.lower(line)
    pattern = SPLIT_PATTERN[tokenizer]
    return F.split(without_closing(text, pattern), pattern, -1)


def plain_split(line: Column, tokenizer: str) -> Column:
    """The tokenizer's split with every empty token kept, for pairs of non-empty classes.

    Extra empty tokens only add pairs with an empty side, which a class
    filter rejects, so pairs of two non-empty class tokens come out exact.
    """
    text = line if tokenizer == "raw" else F.lower(line)
    return F.split(text, SPLIT_PATTERN[tokenizer], -1)


def raw_ends(line: Column) -> tuple[Column, Column]:
    """First and last raw token of a line (both null when it has no tokens), without splitting.

    A line of only spaces has no tokens; otherwise the first token ends at the
    first space and the last one starts after the last space once trailing
    spaces are gone (``rtrim`` removes exactly U+0020).
    """
    trimmed = F.rtrim(line)
    none = (line != "") & (trimmed == "")
    first = F.when(~none, F.substring_index(line, " ", 1))
    last = F.when(~none, F.substring_index(trimmed, " ", -1))
    return first, last
