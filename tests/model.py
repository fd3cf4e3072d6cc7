"""Plain-Python statement of the text rules, used as a brute-force model in the tests."""

import re
from collections import Counter

SPACE = " "
ALNUM_BREAK = "[^a-z0-9]"
NONWORD_RUN = r"\W+"
WHITESPACE_RUN = r"\s+"

WORD = re.compile(r"[a-z]+", re.ASCII)
NUMBER = re.compile(r"[0-9]+", re.ASCII)
LONGWORD = re.compile(r"[a-z]{5,25}", re.ASCII)
BOUNDED = re.compile(r"[a-z]{5,25}|[0-9]{2,12}", re.ASCII)


def java_split(text, pattern):
    """``String.split(pattern)``: trailing empty tokens dropped; no match gives the text itself."""
    if not re.search(pattern, text, flags=re.ASCII):
        return [text]
    parts = re.split(pattern, text, flags=re.ASCII)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(line, kind):
    if kind == "raw":
        return java_split(line, SPACE)
    pattern = {"space": SPACE, "alnum": ALNUM_BREAK, "nonword": NONWORD_RUN, "whitespace": WHITESPACE_RUN}[kind]
    return java_split(line.lower(), pattern)


def is_(pattern, token):
    return pattern.fullmatch(token) is not None


def docs_in_order(rows):
    """rows: (line_id, path, line) -> {path: [line, ...]} in line_id order."""
    out = {}
    for line_id, path, line in sorted(rows):
        out.setdefault(path, []).append(line)
    return out


def count_class(rows, kind, pattern):
    return Counter(t for _, _, line in rows for t in tokens(line, kind) if is_(pattern, t))


def raw_counts(rows):
    return Counter(t for _, _, line in rows for t in tokens(line, "raw"))


def chained(rows, kind, pattern, first="", drop_empty_left=False):
    out = Counter()
    for lines in docs_in_order(rows).values():
        prev = None
        seen = False
        for line in lines:
            for t in tokens(line, kind):
                if pattern is not None and not is_(pattern, t):
                    continue
                if not seen:
                    seen = True
                    if first is not None:
                        out[first + ":" + t] += 1
                elif not (drop_empty_left and prev == ""):
                    out[prev + ":" + t] += 1
                prev = t
    return out


def neighbors(rows, kind, pattern=None, lone=False):
    out = Counter()
    for _, _, line in rows:
        ts = tokens(line, kind)
        if lone and len(ts) == 1:
            out[(ts[0], None)] += 0
        for a, b in zip(ts, ts[1:]):
            if pattern is None or (is_(pattern, a) and is_(pattern, b)):
                out[(a, b)] += 1
                out[(b, a)] += 1
    return out


def stripes(rows, kind, pattern=None, lone=False):
    flat = neighbors(rows, kind, pattern, lone)
    result = {}
    for (a, b), c in flat.items():
        entry = result.setdefault(a, {})
        if b is not None and c > 0:
            entry[b] = entry.get(b, 0) + c
    if pattern is not None:
        result = {k: v for k, v in result.items() if v}
    return result


def windows(rows, singletons):
    out = []
    for _, _, line in rows:
        ts = tokens(line, "whitespace")
        if singletons and len(ts) == 1:
            out.append((ts[0], None))
        out.extend(zip(ts, ts[1:]))
    return out


def number_context(rows):
    out = Counter()
    for _, _, line in rows:
        num = None
        for t in tokens(line, "nonword"):
            if is_(NUMBER, t):
                num = t
            elif num is not None and is_(WORD, t):
                out[num + ":" + t] += 1
    return out


def top_k(counter, n):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:n]


def top_distinct(counter, n):
    best = {}
    for k, c in counter.items():
        if c not in best or k > best[c]:
            best[c] = k
    return sorted(((c, k) for c, k in best.items()), key=lambda x: -x[0])[:n]
