"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are measures of the line and of its
two neighbours; a second set of weights ties the states of adjacent lines.  The field is
trained on labelled documents, each line taking its document's label.  A document's score
is the probability of "good" over its lines, from forward-backward, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training documents, and lines in one chain while training (longer documents give several).
SAMPLE = 4000
CHAIN = 64
STEPS = 250
SYMBOLS = "#*$%&|<>!"
MEASURES = 12


def measure_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each line that has a word, and the lines' lengths.

    A text without words counts as one empty line.
    """
    rows, sizes = [], []
    for line in (text or "").split("\n"):
        words = line.split()
        n = len(words)
        if not n:
            continue
        size = len(line)
        marks = [line.count(c) for c in SYMBOLS]
        upper = sum(map(str.isupper, words)) / n
        again = sum(map(eq, words, words[1:])) / n
        rows.append(
            (
                1.0,
                np.log(n),
                min(1.0, size / n / 20),
                upper,
                again,
                len(set(words)) / n,
                min(1.0, sum(marks) / n),
                min(1.0, marks[5] / n),
                min(1.0, marks[8] / n),
                float(words[-1][-1] in ".!?…。！？"),
                min(1.0, line.count(",") / n),
                float(n < 4),
            )
        )
        sizes.append(size)
    if not rows:
        return np.zeros((1, MEASURES)), np.ones(1)
    return np.array(rows), np.array(sizes, dtype=float)


def with_neighbours(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The measures of each line, the line before and the line after; zeros past an end."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[starts] = 0
    after[starts[1:] - 1] = 0
    return np.hstack([x, before, after])


def forward_backward(good: np.ndarray, ties: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """The probability of each line being good, and the expected pairs of adjacent states.

    ``good`` is the log-odds of each line alone, ``ties`` the 2 x 2 weights of neighbours.
    All chains advance together, one line at a time.
    """
    unary = np.stack([np.zeros_like(good), good], axis=1)
    order = np.argsort(-sizes, kind="stable")
    first, left = starts[order], sizes[order]
    active = np.searchsorted(-left, -np.arange(left[0]), side="left")  # chains longer than t
    alpha, beta = unary.copy(), np.zeros_like(unary)
    for t in range(1, left[0]):
        i = first[: active[t]] + t
        alpha[i] += np.logaddexp(alpha[i - 1, :1] + ties[0], alpha[i - 1, 1:] + ties[1])
    for t in range(left[0] - 1, 0, -1):
        i = first[: active[t]] + t
        ahead = beta[i] + unary[i]
        beta[i - 1] = np.logaddexp(ahead[:, :1] + ties[:, 0], ahead[:, 1:] + ties[:, 1])
    both = alpha + beta
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), dtype=bool)
    inner[starts] = False
    i = np.flatnonzero(inner)
    pairs = alpha[i - 1, :, None] + ties + (beta[i] + unary[i])[:, None, :] - total[i, None, None]
    return np.exp(both[:, 1] - total), np.exp(pairs).sum(axis=0)


def fit(chains: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the measures and of adjacent states, by gradient ascent with Adam."""
    cut = [(c[i : i + CHAIN], y) for c, y in zip(chains, labels, strict=True) for i in range(0, len(c), CHAIN)]
    if not cut:
        return np.zeros(3 * MEASURES), np.zeros((2, 2))
    sizes = np.array([len(c) for c, _ in cut])
    starts = np.cumsum(sizes) - sizes
    x = with_neighbours(np.vstack([c for c, _ in cut]), starts)
    y = np.repeat([float(label) for _, label in cut], sizes)
    seen = np.diag([(sizes - 1)[[label == k for _, label in cut]].sum() for k in (0, 1)]).astype(float)
    w = np.zeros(x.shape[1] + 4)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p, pairs = forward_backward(x @ w[:-4], w[-4:].reshape(2, 2), starts, sizes)
        slope = np.concatenate([x.T @ (y - p), (seen - pairs).ravel()]) / len(cut) - 0.001 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w += 0.1 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-4], w[-4:].reshape(2, 2)


def score_texts(texts: list[str | None], weights: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """The quality of each text, 0 to 1."""
    measured = [measure_lines(t) for t in texts]
    if not measured:
        return np.zeros(0)
    sizes = np.array([len(x) for x, _ in measured])
    starts = np.cumsum(sizes) - sizes
    x = with_neighbours(np.vstack([x for x, _ in measured]), starts)
    p, _ = forward_backward(x @ weights, ties, starts, sizes)
    length = np.concatenate([n for _, n in measured])
    return np.clip(np.add.reduceat(p * length, starts) / np.add.reduceat(length, starts), 0, 1)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Fits the field on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are left out.
    Without any labelled document every score is 0.5.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [measure_lines(t)[0].ravel() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "lines": lines})

    got = rows.mapInPandas(measures, "doc_id long, quality int, lines array<double>").toPandas()
    got = got.sort_values("doc_id", kind="stable")
    return fit([np.asarray(x).reshape(-1, MEASURES) for x in got["lines"]], [int(q > 0) for q in got["quality"]])


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """Adds ``score``, the quality of every text; null and empty texts have one too.

    A column named ``score`` is replaced.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                yield part.assign(score=score_texts(list(part[text]), *model))

    docs = docs.drop("score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(scored, schema + ", score double")
