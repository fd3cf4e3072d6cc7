"""SQL fragments for writing DuckDB statements of the queries.

The queries' own SQL statements live beside each query; these helpers spell
the tokenizers in DuckDB's dialect (RE2 patterns, where ``\\s`` lacks the
vertical tab, so white space is listed explicitly).
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
ALNUM_BREAK = "[^a-z0-9]"
NONWORD = "[^0-9A-Za-z_]"


def split_sql(expr: str, delim: str) -> str:
    """DuckDB array of ``expr`` split with Java's zero-limit rule."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '(?:{delim})+') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace({expr}, '(?:{delim})+$', ''), '{delim}') END)"
    )


RAW = split_sql("line", " ")
SPACE = split_sql("lower(line)", " ")
ALNUM = split_sql("lower(line)", ALNUM_BREAK)
NONWORD_RUNS = split_sql("lower(line)", NONWORD + "+")
WHITESPACE = split_sql("lower(line)", WS + "+")

WORD = "'[a-z]+'"
NUMBER = "'[0-9]+'"
LONGWORD = "'[a-z]{5,25}'"
BOUNDED = "'[a-z]{5,25}|[0-9]{2,12}'"
