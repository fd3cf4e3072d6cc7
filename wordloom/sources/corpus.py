"""The corpus as files: whole-file texts, writing one text file per path, and
reading text folders back as numbered lines.

Line numbers are recovered without ordering a whole file in one task: every
input split of a file is read in order by one task, so a line's number is the
number of lines in the file's earlier splits plus its position inside its
split.  The per-split line counts form a small table (one row per split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.pairs import DEFAULT_BLOCK_SPAN

_LINES = "sort_array(collect_list(struct({order} AS o, {text} AS t)))"


def _ordered_join(order: str, text: str) -> F.Column:
    return F.array_join(F.transform(F.expr(_LINES.format(order=order, text=text)), lambda e: e["t"]), "\n")


def file_texts(lines: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """``(path, text, n_lines)``: each file's lines in ``line_id`` order joined by LF.

    Lines are first joined per block of ``block_span`` consecutive line ids
    (ordered inside one task), then the block texts of a file are joined in
    block order, so sorting work is spread even for a very large file.  The
    result row of a file holds its whole text, which bounds a file's size by
    what one row can hold.
    """
    blk = F.floor(F.col("line_id") / F.lit(block_span)).alias("blk")
    blocks = lines.select("path", "line_id", "line", blk).groupBy("path", "blk").agg(
        _ordered_join("line_id", "line").alias("btext"), F.count(F.lit(1)).alias("n")
    )
    return blocks.groupBy("path").agg(
        _ordered_join("blk", "btext").alias("text"), F.sum("n").alias("n_lines")
    )


FILE_TEXTS_SQL = (
    "SELECT path, string_agg(line, chr(10) ORDER BY line_id) AS text, count(*) AS n_lines "
    "FROM corpus_lines GROUP BY path"
)


#: Schemes of Hadoop file systems and the scheme under which the file writer knows them.
WRITER_SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "gcs": "gs"}


def writer_uri(spark: SparkSession, root: str) -> str:
    """``root`` as a URI for the file writer, on the file system where Spark would read it.

    Raises ValueError for a file system that the writer doesn't know.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme = WRITER_SCHEMES.get(uri.getScheme())
    if scheme is None:
        raise ValueError(f"cannot write corpus files to {root}: no writer for {uri.getScheme()}:")
    return f"{scheme}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"


def _write_files(root: str):
    def write(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        written: dict[str, int] = {}
        current, out = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            paths = pdf["path"].to_numpy()
            starts = [0] + [i for i in range(1, len(paths)) if paths[i] != paths[i - 1]] + [len(paths)]
            for a, b in zip(starts[:-1], starts[1:]):
                path = paths[a]
                if path != current:
                    if out is not None:
                        out.close()
                    target = base.rstrip("/") + "/" + path
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(target)
                    current = path
                chunk = pdf["line"].iloc[a:b]
                out.write(("\n".join(chunk) + "\n").encode("utf-8"))
                written[path] = written.get(path, 0) + (b - a)
        if out is not None:
            out.close()
        yield pd.DataFrame({"path": list(written), "n_lines": list(written.values())})

    return write


def write_corpus_files(lines: DataFrame, root: str) -> None:
    """Writes one text file per ``path`` under ``root``, lines in ``line_id`` order, each ended by LF.

    Rows are hash-partitioned by path and sorted inside each task; a task then
    streams each of its files to the file system on which Spark finds ``root``.  A retried task rewrites its files from
    the start, so a lost executor leaves no partial file behind.
    """
    target = writer_uri(lines.sparkSession, root)
    staged = lines.select("path", "line_id", "line").repartition("path").sortWithinPartitions("path", "line_id")
    staged.mapInPandas(_write_files(target), "path string, n_lines long").write.format("noop").mode("overwrite").save()


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line_no, line)`` of every text file below ``root`` (1-based line numbers).

    ``path`` is the file's location relative to ``root``.  Only LF ends a line.
    """
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
        .select(
            # The path is URL-encoded; a literal '+' must survive the decoding.
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits, ["_file", "_start"])
    base = root.rstrip("/").split(":/", 1)[-1].lstrip("/")
    rel = F.regexp_replace(F.col("_file"), r"\A.*?" + _quote(base) + "/", "")
    return numbered.select(
        rel.alias("path"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def _quote(text: str) -> str:
    """``text`` as a literal inside a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


CORPUS_TEXT_LOAD_SQL = (
    "SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_id) AS line_no, line FROM corpus_lines"
)


def corpus_text_load(lines: DataFrame, root: str) -> DataFrame:
    """Round trip: write the corpus as one text file per path under ``root``, read it back numbered."""
    write_corpus_files(lines, root)
    return read_numbered_lines(lines.sparkSession, root)
