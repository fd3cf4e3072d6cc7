"""Second-stage jobs over saved count files (table ``count_outputs``).

``count_outputs`` holds one row per line of a ``part-r-NNNNN`` file written by
a counting run: ``(line_id, run_id, job, part_file, line)``.  Ranking jobs read
one run back, set malformed lines aside and rank the rest; merging jobs add
several runs into one keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators import frequency as fq
from wordloom.operators.saved_counts import rejected_lines, valid_entries


def _one_run(count_outputs: DataFrame, run_id) -> DataFrame:
    if run_id is None:
        run_id = count_outputs.select(F.min("run_id")).scalar()
    return count_outputs.where(F.col("run_id") == run_id)


def rank_saved_counts(count_outputs: DataFrame, run_id=None, n: int = 100) -> DataFrame:
    """``(cnt, key)``: the ``n`` highest distinct counts of one run, greatest key of each.

    ``run_id`` None means the lowest run id in the table.  Every valid line is
    one entry (re-sent lines included); invalid lines never contribute.
    """
    entries = valid_entries(_one_run(count_outputs, run_id))
    return fq.top_distinct_counts(entries, n, "key")


_CHECKED_SQL = """
SELECT *, CASE
  WHEN ntab = 0 THEN 'no_tab'
  WHEN ntab > 1 THEN 'extra_tab'
  WHEN after = '' THEN 'empty_count'
  WHEN NOT regexp_full_match(after, '[0-9]+') THEN 'bad_count'
  WHEN length(ltrim(after, '0')) > 19 OR (length(ltrim(after, '0')) = 19 AND ltrim(after, '0') > '9223372036854775807')
    THEN 'too_large'
  END AS reason
FROM (SELECT *, length(line) - length(replace(line, chr(9), '')) AS ntab,
             split_part(line, chr(9), 2) AS after, split_part(line, chr(9), 1) AS k FROM count_outputs)
"""

RANK_SAVED_COUNTS_SQL = f"""
SELECT CAST(after AS BIGINT) AS cnt, max(k) AS key FROM ({_CHECKED_SQL})
WHERE reason IS NULL AND run_id = (SELECT min(run_id) FROM count_outputs)
GROUP BY cnt ORDER BY cnt DESC LIMIT 100
"""


def saved_count_rejects(count_outputs: DataFrame) -> DataFrame:
    """``(line_id, run_id, part_file, line, reason)`` for every malformed line."""
    return rejected_lines(count_outputs).select("line_id", "run_id", "part_file", "line", "reason")


SAVED_COUNT_REJECTS_SQL = (
    f"SELECT line_id, run_id, part_file, line, reason FROM ({_CHECKED_SQL}) WHERE reason IS NOT NULL"
)


def merged_counts(count_outputs: DataFrame, job: str = "word-count", runs=None) -> DataFrame:
    """``(key, cnt decimal(38,0), n_runs)``: one total per key over the chosen runs.

    A line re-sent within a run (same run, part file and text) counts once.
    """
    chosen = count_outputs.where(F.col("job") == job)
    if runs is not None:
        chosen = chosen.where(F.col("run_id").isin(list(runs)))
    # Re-sent lines are removed first, spread by the line itself, so a key that
    # appears in many runs is never gathered un-reduced; the per-key totals then
    # aggregate partially before their shuffle.
    unique = valid_entries(chosen.dropDuplicates(["run_id", "part_file", "line"]))
    return unique.groupBy("key").agg(
        F.sum(F.col("cnt").cast("decimal(38,0)")).alias("cnt"),
        F.count_distinct("run_id").alias("n_runs"),
    )


MERGE_SAVED_COUNTS_SQL = f"""
SELECT k AS key, CAST(sum(CAST(after AS HUGEINT)) AS DECIMAL(38,0)) AS cnt, count(DISTINCT run_id) AS n_runs
FROM (SELECT DISTINCT run_id, part_file, line, k, after, reason, job FROM ({_CHECKED_SQL}))
WHERE reason IS NULL AND job = 'word-count' GROUP BY k
"""


def merge_saved_counts(count_outputs: DataFrame, root: str, job: str = "word-count", runs=None) -> DataFrame:
    """Upserts the chosen runs of one job into the keyed counts table at ``root``.

    Returns the table ``(key, cnt decimal(38,0), n_runs)``.  Runs already merged
    are skipped, so re-running (also after a stop) leaves the same table.
    """
    from wordloom.operators.upsert import KeyedCounts

    chosen = count_outputs.where(F.col("job") == job)
    if runs is not None:
        chosen = chosen.where(F.col("run_id").isin(list(runs)))
    entries = valid_entries(chosen.dropDuplicates(["run_id", "part_file", "line"]))
    per_run = entries.groupBy(F.col("run_id").cast("string").alias("batch"), "key").agg(
        F.sum(F.col("cnt").cast("decimal(38,0)")).alias("cnt")
    )
    table = KeyedCounts(count_outputs.sparkSession, root, key="key", cnt_type="decimal(38,0)",
                        batches_column="n_runs")
    table.upsert(per_run)
    return table.read()


def rank_saved_counts_job(count_outputs: DataFrame, output_dir: str, run_id=None, n: int = 100) -> DataFrame:
    """The ranking job: quarantine a run's malformed lines, save the ranking, return it read back.

    Writes ``rejects`` (Parquet: line_id, part_file, line, reason; every run adds
    a folder ``attempt=<id>``) and ``ranked`` (``count<TAB>key`` lines, highest
    count first, replacing an earlier ranking) below ``output_dir``.
    """
    from wordloom.sources import counts as cf
    from wordloom.sources.attempts import write_attempt

    run = _one_run(count_outputs, run_id)
    write_attempt(
        rejected_lines(run).select("line_id", "part_file", "line", "reason"), output_dir.rstrip("/") + "/rejects"
    )
    ranked = fq.top_distinct_counts(valid_entries(run), n, "key")
    cf.write_ranked(ranked, output_dir.rstrip("/") + "/ranked", "key")
    return cf.read_ranked(count_outputs.sparkSession, output_dir.rstrip("/") + "/ranked").select("cnt", "key")
