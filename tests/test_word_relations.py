"""Recurring phrases, word groups and misspellings against brute force over small made-up texts."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.helpers import make_lines
from wordloom.plans import phrases, word_relations
from wordloom.plans.text_queries import bounded_neighbor_counts


def all_phrases(texts, min_count):
    counts = Counter()
    for text in texts:
        tokens = re.split("[ \t\n\x0b\f\r]+", text.lower())
        for i in range(len(tokens)):
            for j in range(i, len(tokens)):
                if not re.fullmatch("[a-z]+", tokens[j]):
                    break
                if j > i:
                    counts[tuple(tokens[i : j + 1])] += 1
    counts = {p: c for p, c in counts.items() if c >= min_count}
    covered = {(part, c) for p, c in counts.items() for part in (p[1:], p[:-1])}
    return {(" ".join(p), len(p), c) for p, c in counts.items() if (p, c) not in covered}


@pytest.mark.parametrize("min_count", [1, 3])
def test_recurring_phrases_equal_brute_force(spark, scratch, min_count):
    rnd = random.Random(min_count)
    passage = " ".join(rnd.choice("abcdefghij") for _ in range(45))
    texts = [" ".join(rnd.choice(["a", "b", "c", "So", "x1", "b,", "a b", "é"]) for _ in range(rnd.randint(0, 12))) for _ in range(60)]
    texts += ["so " * 21, "", " ", "\ta  b\t", "one"] + [f"{rnd.choice('xyz')} {passage} {rnd.choice('xyz')}" for _ in range(6)]
    lines, _ = make_lines(spark, [("AA/a", "\n".join(texts))])
    got = phrases.recurring_phrases_job(lines.repartition(4), scratch, min_count).collect()
    assert len(got) == len({r.phrase for r in got})
    assert {tuple(r) for r in got} == all_phrases(texts, min_count)


def test_phrases_of_a_very_long_line(spark, scratch):
    long = " ".join(f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100]}" for i in range(1000))
    lines, _ = make_lines(spark, [("AA/a", f"{long}\n{long} end")])
    assert [tuple(r) for r in phrases.recurring_phrases_job(lines, scratch, 2).collect()] == [(long, 1000, 2)]
    # Lengths tried in the sixth step are made of blocks of 8 words or more.
    assert {r.level for r in phrases.blocks_of_step(spark, scratch, 6).collect()} == set(range(3, 10))


def test_word_groups_equal_brute_force(spark, scratch):
    rnd = random.Random(4)
    names = [a * 5 + b for a in "abcdefg" for b in "hijk"]
    texts = [" ".join(rnd.choice(names[k : k + 5]) for _ in range(rnd.randint(1, 4))) for k in range(24) for _ in range(3)]
    lines, _ = make_lines(spark, [("AA/a", "\n".join([*texts, "alone alone", "single"]))])
    stripe, total = defaultdict(dict), Counter()
    for r in bounded_neighbor_counts(lines).collect():
        stripe[r.token][r.neighbor] = r.cnt
        total[r.token] += r.cnt
    group = {t: {t} for t in stripe}
    for a, near in stripe.items():
        bonds = [(-Fraction(s * s, total[a] * total[b]), b) for b, s in near.items() if a != b]
        if bonds:
            both = group[a] | group[min(bonds)[1]]
            group.update(dict.fromkeys(both, both))
    got = word_relations.word_groups_job(lines, scratch).collect()
    assert {tuple(r) for r in got} == {(t, min(g), len(g)) for t, g in group.items()}
    assert len(got) == len(stripe) and ("alone", "alone", 1) in {tuple(r) for r in got}


def test_misspellings_of_every_kind(spark, scratch):
    words = {"animal": 9, "animla": 2, "animals": 4, "anmal": 1, "anixal": 1, "nimalan": 1, "balloon": 3, "baloon": 3, "aaaaa": 2, "aaaaaa": 1}
    lines, _ = make_lines(spark, [("AA/a", "\n".join(w for w, n in words.items() for _ in range(n)))])
    got = {r.token: (r.cnt, r.suggestion, r.suggestion_cnt) for r in word_relations.misspelling_job(lines, scratch).collect()}
    assert got == {"animla": (2, "animal", 9), "animals": (4, "animal", 9), "anmal": (1, "animal", 9), "anixal": (1, "animal", 9), "aaaaaa": (1, "aaaaa", 2)}


def test_no_lines(spark, scratch):
    lines = make_lines(spark, [("AA/a", "")])[0].limit(0)
    assert phrases.recurring_phrases_job(lines, f"{scratch}/a").count() == 0
    assert word_relations.word_groups_job(lines, f"{scratch}/b").count() == 0
    assert word_relations.misspelling_job(lines, f"{scratch}/c").count() == 0
