"""Word counts as they stood after any day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import tokenize as tk
from wordloom.operators.history import CountHistory
from wordloom.operators.tokens import class_tokens

SECONDS_A_DAY = 86_400


def word_count_history_job(lines: DataFrame, root: str, compact_after: int = 8) -> DataFrame:
    """``(token, valid_from, valid_to, cnt)``: the counts of letter-only words and when they held.

    The lines that landed on each UTC day (``landed_at``) are applied in order of the days.  A
    day reads and writes only its own rows; days that the table at ``root`` already has are
    skipped, so the job can stop and start again anywhere.  After ``compact_after`` new days
    the saved changes are gathered, which changes no row.
    """
    table = CountHistory(lines.sparkSession, root)
    day = F.floor(F.unix_seconds("landed_at") / SECONDS_A_DAY).cast("int")
    landed = lines.select(day.alias("n"), F.date_from_unix_date(day).alias("day")).distinct().where("n IS NOT NULL")
    new = 0
    for row in landed.orderBy("n").collect():
        begin, end = (F.timestamp_seconds(F.lit((row.n + k) * SECONDS_A_DAY)) for k in (0, 1))
        today = lines.where((F.col("landed_at") >= begin) & (F.col("landed_at") < end))
        new += table.apply(row.day, class_tokens(today, "whitespace", tk.WORD))
        if new >= compact_after:
            table.compact()
            new = 0
    return table.read()


WORD_COUNT_HISTORY_SQL = """
SELECT token, day AS valid_from, lead(day) OVER w AS valid_to, CAST(sum(n) OVER w AS BIGINT) AS cnt FROM (
  SELECT token, day, count(*) AS n FROM (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day,
           unnest(string_split_regex(lower(line), '[ \\t\\n\\x0B\\f\\r]+')) AS token FROM corpus_lines)
  WHERE regexp_full_match(token, '[a-z]+') GROUP BY ALL)
WINDOW w AS (PARTITION BY token ORDER BY day)
"""
