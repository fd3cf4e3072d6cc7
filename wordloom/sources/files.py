"""Plain text files: reading folders as lines, writing DataFrames as text lines.

Lines are separated by LF only: a CR inside a token is data, so readers and
writers set ``lineSep`` to ``\\n`` instead of Spark's default of any of CR, LF
and CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_IF_EXISTS = "errorifexists"
OVERWRITE = "overwrite"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_lines(spark: SparkSession, paths, recursive: bool = False) -> DataFrame:
    """``(value)``: one row per line of the given files or folders, in any order.

    Several paths are read as one input (a path listed twice is read twice).
    A folder holding only sub-folders gives no rows unless ``recursive``.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(list(paths))


def read_lines_with_source(spark: SparkSession, paths, recursive: bool = False) -> DataFrame:
    """``(file_path, line)``: every line with the file it came from."""
    lines = read_lines(spark, paths, recursive)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def write_lines(df: DataFrame, line: Column, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """Writes one text line per row of ``df`` (rows in the DataFrame's order)."""
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
