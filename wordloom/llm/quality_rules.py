"""Line-first cleaning of documents.

Each line is judged on its own: lines that do not read as sentences, navigation
bars and legal or site boilerplate are removed.  A document is then rejected when
the removed lines held too much of its text, or when it is too short or repeats
itself too much.  Everything is a column expression over one row, so a document
costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.text import let, words

# Marks that end a sentence, optionally followed by closing quotes or brackets.
SENTENCE_END = r"[.!?…。！？؟।][\"'”’»)\]]*\z"
SYMBOLS = r"[#*$%&|<>]"
# Marks that prose hardly has: symbols, separators of menu entries, doubled exclamation marks.
MARKS = r"[#*$%&|<>»•·]|!!"
NAVIGATION = (
    r"(?i)^\W*(?:home|menu|login|log in|sign in|sign up|register|search|next|previous|back to top|read more|"
    r"click here|share|contact us|site map|startseite|anmelden|accueil|connexion|inicio|iniciar sesión)\b"
)
BOILERPLATE = (
    r"(?i)(?=[actdeplu©])(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|"
    r"todos los derechos reservados|licensed under|copyright (?:©|\(c\)|\d{4})|©|terms of (?:use|service)|"
    r"privacy policy|cookie policy|uses cookies|enable javascript|lorem ipsum|powered by)"
)
#: Characters for each mark that a line may have, and the longest navigation and boilerplate lines.
CHARS_PER_MARK = 30
NAVIGATION_CHARS = 50
BOILERPLATE_CHARS = 250


def line_fails(line: Column) -> Column:
    """Whether a line, without white space at its end, breaks a rule: no sentence end, too many marks, navigation, boilerplate."""
    size = F.char_length(line)
    return (
        ~F.right(line, F.lit(4)).rlike(SENTENCE_END)
        | (F.regexp_count(line, F.lit(MARKS)) * CHARS_PER_MARK > size)
        | ((size <= NAVIGATION_CHARS) & line.rlike(NAVIGATION))
        | ((size <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
    )


def repeated_words(tokens: Column, size: int = 5) -> Column:
    """Words lying in a window of ``size`` words that occurs twice or more in ``tokens``.

    Windows are compared by a 64-bit hash within one text.
    """

    def covered(ranked: Column) -> Column:
        same = lambda e, other: F.coalesce(e["h"] == other["h"], F.lit(False))
        repeated = F.filter(ranked, lambda e, i: same(e, F.get(ranked, i - 1)) | same(e, F.get(ranked, i + 1)))
        starts = F.array_sort(F.transform(repeated, lambda e: e["at"]))
        first = F.struct(F.lit(-size).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            starts,
            first,
            lambda s, at: F.struct(at.alias("last"), (s["total"] + F.least(F.lit(size), at - s["last"])).alias("total")),
            lambda s: s["total"],
        )

    def over_windows(windows: Column) -> Column:
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(pairs), covered)
        )

    def over_hashes(hashes: Column) -> Column:
        # The last windows are shorter than the rest, so they equal no other.
        window = lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])
        return let(F.transform(hashes, window), over_windows)

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), over_hashes)


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_lost_percent: int = 50,
) -> DataFrame:
    """Each document with its cleaned text, its measures and the verdict ``kept``.

    Added columns: ``clean_text`` (the lines that pass, in order), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``clean_chars``, ``base_failed`` and ``kept``; columns of these names are
    replaced.  A null or empty text has no words, an empty ``clean_text`` and is not
    kept.  Lines without words are neither judged nor kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns(
        {"_words": words(whole), "_lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))}
    )
    # CR LF and LF end a line alike.
    split = split.withColumn("_ended", F.transform("_lines", lambda x: F.rtrim(x, F.lit(" \t\n\x0b\f\r"))))
    measured = split.withColumns(
        {
            "clean_text": F.array_join(F.filter("_ended", lambda x: ~line_fails(x)), "\n"),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "_line_chars": F.char_length(F.array_join("_ended", "\n")),
        }
    )
    measured = measured.withColumns(
        {
            "clean_chars": F.char_length("clean_text").cast("long"),
            "base_failed": (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        }
    )
    lost = F.col("_line_chars") - F.col("clean_chars")
    kept = ~F.col("base_failed") & (100 * lost <= max_lost_percent * F.col("_line_chars"))
    return measured.withColumn("kept", kept).drop("_words", "_lines", "_ended", "_line_chars")
