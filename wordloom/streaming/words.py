"""Running word counts, running top-n lists and windowed word counts over a line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.functions import tokenize as tk
from wordloom.operators import frequency as fq
from wordloom.operators.tokens import class_tokens
from wordloom.sources.attempts import newest_attempt, read_keyed_attempts, write_attempt


def _start(stream: DataFrame, name: str, checkpoint: str, sink, mode: str, trigger) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def _changelog_sink(out_dir: str):
    """Writes each micro-batch's updated rows to a new attempt below ``out_dir/batch_id=<id>``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, f"{out_dir}/batch_id={batch_id}")

    return sink


def _latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """For each key, the row of the newest micro-batch that updated it."""
    log = read_keyed_attempts(spark, out_dir, "batch_id", schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values])
    return newest.select(*[c.split(" ")[0] for c in schema.split(", ")])


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming ``(token, cnt)``: running count of each letter-only word (white-space split)."""
    return fq.count_by(class_tokens(lines, "whitespace", tk.WORD), "token")


def start_word_count(lines: DataFrame, checkpoint: str, out_dir: str, trigger=None) -> StreamingQuery:
    """Starts the running word count; each micro-batch publishes its updated counts."""
    return _start(word_count_updates(lines), "word_count", checkpoint, _changelog_sink(out_dir), "update", trigger)


def word_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(token, cnt)``: the counts published so far."""
    return _latest(spark, out_dir, ["token"], "token string, cnt bigint")


def _top_sink(out_dir: str, n: int):
    """Publishes the top ``n`` after each micro-batch.

    Counts only grow, so a word that is neither in the previous top list nor
    updated in this micro-batch cannot enter the list: the new list is the top
    ``n`` of (previous list, with updated counts) and the updated words.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = newest_attempt(spark, out_dir, "batch_id", below=batch_id)
        candidates = batch.select("token", "cnt")
        if prev is not None:
            candidates = prev.join(candidates, "token", "left_anti").unionByName(candidates)
        write_attempt(fq.top_k(candidates, n, "token"), f"{out_dir}/batch_id={batch_id}")

    return sink


def start_top_words(lines: DataFrame, checkpoint: str, out_dir: str, n: int = 100, trigger=None) -> StreamingQuery:
    """Starts the running top-``n`` words; full running counts live in the checkpointed state."""
    return _start(word_count_updates(lines), "top_words", checkpoint, _top_sink(out_dir, n), "update", trigger)


def top_words_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(token, cnt)``: the most recently published top list."""
    newest = newest_attempt(spark, out_dir, "batch_id")
    return spark.createDataFrame([], "token string, cnt bigint") if newest is None else newest


WINDOWED = "window_start timestamp, token string, cnt bigint"


def hourly_counts(lines: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Streaming ``(window_start, token, cnt)`` per tumbling UTC hour of ``time_col``.

    The watermark (``delay`` behind the latest ``time_col`` seen) bounds the
    state: an hour's counts are final and its state dropped once the watermark
    passes the hour's end, and rows older than the watermark are dropped.
    """
    timed = lines.where(F.col(time_col).isNotNull()).withWatermark(time_col, delay)
    words = class_tokens(timed, "whitespace", tk.WORD, keep=(time_col,))
    grouped = words.groupBy(F.window(time_col, "1 hour").alias("w"), "token").agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.select(F.col("w.start").alias("window_start"), "token", "cnt")


HOURLY_LANDED_WORD_COUNTS_SQL = (
    "SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS window_start, token, count(*) AS cnt FROM "
    "(SELECT landed_at, unnest(string_split_regex(lower(line), '[ \\t\\n\\x0B\\f\\r]+')) AS token "
    "FROM corpus_lines) WHERE regexp_full_match(token, '[a-z]+') GROUP BY window_start, token"
)


def start_hourly_landed_counts(lines: DataFrame, checkpoint: str, out_dir: str, trigger=None) -> StreamingQuery:
    """Word counts per arrival hour (``landed_at``), each hour published once, when a later line has passed its end.

    Arrival time is never late, so nothing is dropped.
    """
    stream = hourly_counts(lines, "landed_at", "0 seconds")
    return _start(stream, "hourly_landed", checkpoint, _changelog_sink(out_dir), "append", trigger)


def closed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(window_start, token, cnt)`` of the hours that have passed."""
    return read_keyed_attempts(spark, out_dir, "batch_id", WINDOWED).drop("batch_id")


def start_watermarked_written_counts(
    lines: DataFrame, checkpoint: str, out_dir: str, delay: str = "1 day", trigger=None
) -> StreamingQuery:
    """Word counts per hour of ``written_at``; rows arriving later than ``delay`` behind the newest are dropped."""
    stream = hourly_counts(lines, "written_at", delay)
    return _start(stream, "watermarked_written", checkpoint, _changelog_sink(out_dir), "update", trigger)


def windowed_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(window_start, token, cnt)``: the latest published count of every window and word."""
    return _latest(spark, out_dir, ["window_start", "token"], WINDOWED)
