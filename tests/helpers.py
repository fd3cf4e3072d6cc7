"""Small test inputs and result normalisation."""

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_id bigint, path string, line string, written_at timestamp, landed_at timestamp"


def make_lines(spark: SparkSession, docs, step: int = 3):
    """A line table from ``[(path, text), ...]``; each text is split on LF into lines.

    Returns ``(DataFrame, rows)`` where rows are ``(line_id, path, line)``.
    """
    rows, full = [], []
    line_id = 0
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for i, (path, text) in enumerate(docs):
        for line in text.split("\n"):
            line_id += step
            rows.append((line_id, path, line))
            full.append((line_id, path, line, base, base + dt.timedelta(hours=i)))
    return spark.createDataFrame(full, LINE_SCHEMA), rows


# Characters that exercise every tokenizer: spaces, tabs, no-break space,
# punctuation, '_', ':', digits, capitals, accents (composed and decomposed),
# Greek, CJK and an emoji.
ALPHABET = ["a", "b", "c", "z", "Q", "0", "1", "7", " ", " ", "  ", "\t", " ", ",", ".", "_", ":", "-",
            "é", "é", "β", "鯖", "\U0001f600", "\r", "\x0b", "'", "(", "K", "K"]
WORDS = ["alpha", "bravo", "charlie", "delta", "the", "of", "a", "12", "007", "1999", "x", "snake_case",
         "zzzzzzzzzzzzzzzzzzzzzzzzzz", "abcde", "0123456789012"]


def random_docs(seed: int, n_docs: int = 6, max_lines: int = 30):
    """Made-up documents of random words and odd characters, for brute-force comparison."""
    rnd = random.Random(seed)
    docs = []
    for d in range(n_docs):
        lines = []
        for _ in range(rnd.randint(1, max_lines)):
            parts = []
            for _ in range(rnd.randint(0, 12)):
                if rnd.random() < 0.6:
                    parts.append(rnd.choice(WORDS))
                else:
                    parts.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 3))))
            lines.append("".join(parts))
        folder = "A" + "ABCDE"[d % 5]
        docs.append((f"{folder}/wiki_{d:02d}", "\n".join(lines)))
    return docs


def as_dict(df: DataFrame, key: str, value: str = "cnt"):
    return {r[key]: r[value] for r in df.collect()}


def norm(rows):
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float):
                x = round(x, 6)
            elif x.__class__.__name__ == "Decimal":
                x = int(x)
            elif isinstance(x, dt.datetime):
                x = x.replace(tzinfo=None)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)
