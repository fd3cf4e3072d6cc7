"""What changed between the saved counts of one run and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.saved_counts import rejected_lines, valid_entries
from wordloom.plans.saved_counts import _CHECKED_SQL


def saved_run_changes_job(runs: DataFrame, work_dir: str) -> DataFrame:
    """``(job, run_id, key, old_cnt, new_cnt, change)`` of every key that a run counted differently.

    A run is compared with the one before it of the same job, the first with an empty one.
    ``old_cnt`` is null where a key was ``added``, ``new_cnt`` where it was ``removed``.  An
    entry sent again within a run (same file and text) counts once.  Malformed lines are
    saved in ``work_dir/rejects``; a run that has nothing else still counts as an empty run.

    Each count is handed to its own run as the new one and to the next run as the old one,
    so all runs are compared in one aggregation, spread by key.
    """
    rejected_lines(runs).write.parquet(work_dir.rstrip("/") + "/rejects")
    following = F.lead("run_id").over(Window.partitionBy("job").orderBy("run_id"))
    order = runs.select("job", "run_id").distinct().select("job", "run_id", following.alias("next_run"))
    entries = valid_entries(runs.dropDuplicates(["job", "run_id", "part_file", "line"]))
    counts = entries.groupBy("job", "run_id", "key").agg(F.sum(F.col("cnt").cast("decimal(38,0)")).cast("decimal(38,0)").alias("cnt"))
    none = F.lit(None).cast("decimal(38,0)")
    handed = F.array(
        F.struct("run_id", none.alias("old"), F.col("cnt").alias("new")),
        F.struct(F.col("next_run").alias("run_id"), F.col("cnt").alias("old"), none.alias("new")),
    )
    both = counts.join(order, ["job", "run_id"]).select("job", "key", F.inline(handed)).where("run_id IS NOT NULL")
    pairs = both.groupBy("job", "run_id", "key").agg(F.max("old").alias("old_cnt"), F.max("new").alias("new_cnt"))
    change = F.when(F.col("old_cnt").isNull(), "added").when(F.col("new_cnt").isNull(), "removed").otherwise("changed")
    changed = pairs.where(~F.col("old_cnt").eqNullSafe(F.col("new_cnt")))
    return changed.select("job", "run_id", "key", "old_cnt", "new_cnt", change.alias("change"))


SAVED_RUN_CHANGES_SQL = f"""
WITH counts AS (
  SELECT job, run_id, k AS key, CAST(sum(CAST(after AS HUGEINT)) AS DECIMAL(38,0)) AS cnt
  FROM (SELECT DISTINCT job, run_id, part_file, line, k, after FROM ({_CHECKED_SQL.replace("count_outputs", "run_series")}) WHERE reason IS NULL)
  GROUP BY ALL),
runs AS (SELECT job, run_id, lag(run_id) OVER (PARTITION BY job ORDER BY run_id) AS earlier FROM (SELECT DISTINCT job, run_id FROM run_series)),
new AS (SELECT r.job, r.run_id, key, cnt FROM runs r JOIN counts c ON c.job = r.job AND c.run_id = r.run_id),
old AS (SELECT r.job, r.run_id, key, cnt FROM runs r JOIN counts c ON c.job = r.job AND c.run_id = r.earlier)
SELECT job, run_id, key, old.cnt AS old_cnt, new.cnt AS new_cnt,
       CASE WHEN old.cnt IS NULL THEN 'added' WHEN new.cnt IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new FULL JOIN old USING (job, run_id, key) WHERE old.cnt IS DISTINCT FROM new.cnt
"""
