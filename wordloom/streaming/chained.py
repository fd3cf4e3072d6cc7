"""Chained bounded-token pairs over a line stream.

A file's lines arrive in order but may be split over micro-batches, so the
last kept token of each file is carried from one micro-batch to the next.
That carry is explicit state: ``state/batch_id=<b>`` holds ``(path, last)``
after micro-batch ``b`` (written once per attempt, never overwritten).  Pairs of a micro-batch are computed with the batch
chaining operator (using the carry for each file's first line in the batch)
and added to a keyed counts table whose upserts are recorded per
micro-batch, so a replayed micro-batch is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.functions import tokenize as tk
from wordloom.operators import frequency as fq
from wordloom.operators import pairs as pr
from wordloom.operators.upsert import KeyedCounts
from wordloom.sources.attempts import newest_attempt, write_attempt

#: Micro-batches after which the counts are gathered into one table again.
COMPACT_AFTER = 50


def _sink(out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each line is cut into tokens once; everything below reads the cached ones.
        batch = batch.select("path", "line_id", tk.kept_tokens(F.col("line"), "alnum", tk.BOUNDED).alias("kept")).persist()
        state_dir = f"{out_dir}/state"
        table = KeyedCounts(spark, f"{out_dir}/counts", key="pair", batches_column="n_batches")
        carry = newest_attempt(spark, state_dir, "batch_id", below=batch_id)
        pairs = pr.chained_pairs(batch, F.col("kept"), first_partner="", carry_in=carry)
        counts = fq.count_by(pairs.select(F.concat_ws(":", "left", "right").alias("pair")), "pair")
        table.upsert(counts.select(F.lit(str(batch_id)).alias("batch"), "pair", "cnt"))
        if table.loose_versions() >= COMPACT_AFTER:
            table.compact()
        lasts = pr.last_elements(batch, F.col("kept"))
        if carry is not None:
            lasts = carry.join(lasts, "path", "left_anti").unionByName(lasts)
        write_attempt(lasts, f"{state_dir}/batch_id={batch_id}")
        batch.unpersist()

    return sink


def start_chained_pairs(lines: DataFrame, checkpoint: str, out_dir: str, trigger=None) -> StreamingQuery:
    """Starts the streaming chained-pair count (bounded tokens, chained within a file)."""
    writer = (
        lines.select("path", "line_id", "line").writeStream.queryName("chained_pairs")
        .option("checkpointLocation", checkpoint).foreachBatch(_sink(out_dir))
    )
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def chained_pairs_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(pair, cnt)`` counted so far."""
    return KeyedCounts(spark, f"{out_dir}/counts", key="pair").read().select("pair", "cnt")
