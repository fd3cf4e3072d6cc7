"""Command line for the saving jobs.

    python -m wordloom.cli JOB TABLES_DIR FOLDER [FOLDER ...] OUTPUT

JOB is one of ``corpus-report``, ``raw-count-suite``, ``bounded-count-suite``
or ``threshold-suite``; TABLES_DIR holds ``corpus_lines.parquet``; the
folders choose the input (``AA`` .. ``AK``) and OUTPUT is the folder the job
writes (it must not exist).
"""

from __future__ import annotations

import argparse
import sys

from wordloom.plans import jobs
from wordloom.sources.tables import load_table

JOBS = {
    "corpus-report": jobs.corpus_report_job,
    "raw-count-suite": jobs.raw_count_suite_job,
    "bounded-count-suite": jobs.bounded_count_suite_job,
    "threshold-suite": jobs.threshold_suite_job,
}


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="wordloom", description="Run a corpus job over chosen folders.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("paths", nargs="+", metavar="FOLDER ... OUTPUT")
    args = parser.parse_args(argv)
    if len(args.paths) < 2:
        parser.error("give one or more input folders, then the output location")
    args.folders, args.output = args.paths[:-1], args.paths[-1]
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("wordloom-" + args.job).getOrCreate()
    lines = load_table(spark, args.tables_dir, "corpus_lines")
    result = JOBS[args.job](lines, args.output, args.folders)
    print(f"{args.job}: {result.count()} lines saved below {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
