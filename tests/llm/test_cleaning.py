"""Line rules, sharding and surrogates, on rows made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from wordloom.llm import pii, quality_rules, queries, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose over night and the mill stood still until noon."
TEXTS = [
    None, "", " \n\t", "one two three.", PROSE, f"{PROSE}\n{PROSE}\nHome | About | Login", "a b c d e " * 8, "x " * 3000 + ".",
    "Home » News » Sport\nLogin\nAll rights reserved.\n" + PROSE[:20], "# $ % & * |\n" + PROSE, "é ü 漢字 😀 a\x0bb\x0cc\r\nd", PROSE,
]


def repeated(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: r for r in quality_rules.clean_lines(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        n = repeated(words) if len(words) < 1000 else len(words) - 1
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")) and r.n_repeat_words == n
        assert r.base_failed == (len(words) < 10 or 100 * n > 20 * len(words)) and not (r.kept and r.base_failed)
    assert got[4].kept and not got[8].kept
    assert got[5].clean_text == f"{PROSE}\n{PROSE}"
    assert quality_rules.clean_lines(docs.limit(0)).count() == 0


def test_line_ends_do_not_change_the_verdict(spark):
    other = "Nobody in the village had seen so much water before."
    text = "\n".join([PROSE, "Home | About | Login", other, "", "The last line has no end"])
    forms = [text, text.replace("\n", "\r\n"), text.replace("\n", " \t\n"), text + "\r\n"]
    rows = quality_rules.clean_lines(spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")).collect()
    assert {(r.clean_text, r.clean_chars, r.kept) for r in rows} == {(f"{PROSE}\n{other}", len(PROSE) + len(other) + 1, True)}


def test_shards_grow_only_into_the_new_one(spark):
    docs = spark.range(5000).selectExpr("if(id % 50 = 0, null, id) as key", "'x' as extra", "id as slot")
    rows = sharding.place(docs, "key", 7).collect()
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert len(rows) == 5000 and all(sorted(v) == list(range(len(v))) for v in by.values())
    moved = sum(r.grown_shard == 7 for r in rows if r.key is not None)
    assert set(by) == set(range(7)) and 450 < moved < 780


# Made-up personal data.
PRIVATE = (
    'Write to ann.lee@mail.test or +1 (212) 555-0147, card 4111 1111 1111 1111, host 10.20.30.40, '
    'token = "0123456789abcdef0123456789abcdef01234567" for Mrs. Anna Petrova and Г-н Иван Петров.'
)


def test_surrogates_keep_the_form(spark):
    docs = spark.createDataFrame([(1, PRIVATE), (2, "Again ann.lee@mail.test and 10.20.30.40!"), (3, None), (4, ""), (5, PROSE)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    new = got[1].text
    for gone in ("ann.lee", "555-0147", "4111", "10.20.30.40", "0123456789abcdef", "Petrova", "Иван"):
        assert gone not in new
    form = re.fullmatch(
        r'Write to (\S+@\S+) or \+1 \(\d{3}\) \d{3}-\d{4}, card \d{4} \d{4} \d{4} \d{4}, host (\d+\.\d+\.\d+\.\d+), '
        r'token = "[0-9a-f]{40}" for Mrs\. [A-Z][a-z]+a [A-Z][a-z]+ and Г-н [А-Я][а-я]+ [А-Я][а-я]+\.', new)
    assert form and got[1].n_entities == 7
    assert form[1] in got[2].text and form[2] in got[2].text
    assert (got[3].text, got[4].text, got[5].text) == (None, "", PROSE)


def test_an_address_of_very_many_parts(spark):
    """Made up to exhaust a matcher that goes one call deeper for each part."""
    docs = spark.createDataFrame([(1, "To a@b" + ".c" * 100_000 + " and on")], "doc_id long, text string")
    text = pii.replace_personal_data(docs, "k").first().text
    assert text.startswith("To ") and text.endswith(" and on") and "@b.c.c" not in text


def test_the_key_comes_from_outside(monkeypatch):
    queries.surrogate_key.cache_clear()
    drawn = queries.surrogate_key()
    assert len(drawn) == 32 and drawn == queries.surrogate_key()
    queries.surrogate_key.cache_clear()
    monkeypatch.setenv("SURROGATE_KEY", "made up for the test")
    assert queries.surrogate_key() == "made up for the test"
    queries.surrogate_key.cache_clear()


@pytest.mark.parametrize("kind", ["Herr {}", "10.0.{}.7"])
def test_surrogates_of_different_entities_differ(spark, kind):
    names = [f"{a}{b}{c}" for a in "KLMNPR" for b in "aeiou" for c in ("bert", "dorf", "lin", "mann", "sen", "ter", "witz")]
    entities = [kind.format(n if "Herr" in kind else i) for i, n in enumerate(names)]
    docs = spark.createDataFrame([(i, f"so {e} said") for i, e in enumerate(entities)], "doc_id long, text string")
    texts = [r.text for r in pii.replace_personal_data(docs, "key").collect()]
    assert len(set(texts)) == len(entities) and not set(texts) & {f"so {e} said" for e in entities}


def test_surrogate_names_never_run_out(spark):
    """More surnames after one title than there are names of three syllables."""
    letters = "abcdefghijklmnopqr"
    names = [f"K{a}{b}{c}son" for a in letters for b in letters for c in letters][:5000]
    docs = spark.createDataFrame([(i, f"so Mr. {n} said") for i, n in enumerate(names)], "doc_id long, text string")
    texts = {r.text for r in pii.replace_personal_data(docs, "key").collect()}
    assert len(texts) == 5000 and all(re.fullmatch(r"so Mr\. [A-Z][a-z]+ said", t) for t in texts)


# Made-up telephone numbers, and figures that are none.
NUMBERS = ["212-555-0147", "212.555.0147", "1 212 555 0147", "030 1234567", "0171/1234567", "020 7946 0958", "01 23 45 67 89", "(030) 1234567", "Tel. 5550147"]
FIGURES = ["01.02.2024 13:00", "2024-01-15", "05/06/2024", "1,234,567", "1990-1995", "0.1234567", "10 000 000", "hotel 1234567"]


def test_national_telephone_numbers_are_replaced(spark):
    docs = spark.createDataFrame([(i, f"so {x}, then") for i, x in enumerate(NUMBERS + FIGURES + ["+1 212-555-0147"])], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.replace_personal_data(docs, "key").collect()}
    form = lambda x: re.sub(r"\d", "0", x)
    for i, x in enumerate(NUMBERS):
        assert got[i] != f"so {x}, then" and form(got[i]) == form(f"so {x}, then")
    assert [got[len(NUMBERS) + i] for i in range(len(FIGURES))] == [f"so {x}, then" for x in FIGURES]
    assert got[len(NUMBERS) + len(FIGURES)] == got[0].replace("so ", "so +1 ")


def test_names_are_replaced_wherever_they_recur(spark):
    """Made-up people; words in small letters and other documents stay as they are."""
    text = "Smith came. Mr. John Smith and Mrs. Anna Long-Lee met; Mr. Smith left, SMITH's long day. Anna and Lee stayed in London."
    docs = spark.createDataFrame([(1, text), (2, "Smith and Anna"), (3, "Mr. Smith")], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    form = re.fullmatch(
        r"(\w+) came\. Mr\. (\w+) \1 and Mrs\. (\w+a) (\w+)-(\w+) met; Mr\. \1 left, (\w+)'s long day\. \3 and \5 stayed in London\.", got[1].text)
    assert form and form[6] == form[1].upper() and len({*form.groups()}) == 6 and not {"Smith", "John", "Anna", "Long", "Lee"} & {*form.groups()}
    assert got[1].n_entities == 7 and got[2].text == "Smith and Anna" and got[3].text == f"Mr. {form[1]}"
