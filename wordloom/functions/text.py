"""Small text expressions: folders of paths and the line formats of saved results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The input folders of the encyclopedia dump, in name order: AA, AB, ..., AK.
DEFAULT_FOLDERS = tuple("A" + chr(ord("A") + i) for i in range(11))


def folder_of(path: Column) -> Column:
    """The folder of a ``FOLDER/FILE`` path: the text before the first '/'."""
    return F.substring_index(path, "/", 1)


def in_folders(path: Column, folders) -> Column:
    """Predicate selecting rows of the given folders.

    Written as ``startswith`` tests so that Parquet scans receive them as
    pushed ``StringStartsWith`` filters and can skip row groups.
    """
    folders = list(dict.fromkeys(folders))
    if not folders:
        return F.lit(False)
    cond = None
    for name in folders:
        test = path.startswith(name + "/")
        cond = test if cond is None else (cond | test)
    return cond


def tab_line(key: Column, cnt: Column) -> Column:
    """``KEY<TAB>COUNT`` (counts in plain decimal)."""
    return F.concat(key, F.lit("\t"), cnt.cast("string"))


def ranked_line(cnt: Column, key: Column) -> Column:
    """``COUNT<TAB>KEY``, the form of ranked lists."""
    return F.concat(cnt.cast("string"), F.lit("\t"), key)


def tuple_line(key: Column, cnt: Column) -> Column:
    """``(KEY,COUNT)``, the form of tuple outputs."""
    return F.concat(F.lit("("), key, F.lit(","), cnt.cast("string"), F.lit(")"))


def stripe_text(stripe: Column) -> Column:
    """``{n1=c1, n2=c2}`` with entries in code-point order of the neighbour."""
    entries = F.sort_array(F.map_entries(stripe))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))
