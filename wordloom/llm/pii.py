"""Replacement of personal data by consistent surrogates.

Names after a title, e-mail addresses, telephone and account numbers, IPv4 addresses
and secrets are found by pattern.  Where a document names someone with a title, the words
of that name are also replaced everywhere else in it.  Each entity gets a surrogate that
follows from a key and the entity alone, so it has the same one in every document:

* telephone and account numbers keep their length, separators, country code and leading
  zero; the other digits are permuted by a keyed Feistel network, which is one-to-one;
* IPv4 addresses stay IPv4 addresses, permuted the same way;
* names keep title, gender, script and number of parts, and each word of a name has its
  own surrogate, so "Mr. John Smith", "Mr. Smith" and "Smith" still belong together;
* e-mail addresses get an address in a reserved domain, in the case of the original;
* secrets keep their length, alphabet and case.

The surrogates that are not one-to-one by construction are checked for collisions over
the whole corpus, and colliding entities get the next surrogate of their sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.text import let
from wordloom.sources.tables import fresh_dir

# Titles that tell the gender of the person named after them.
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Г-жа", "Госпожа", "Κυρία"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Sr", "Señor", "Г-н", "Господин", "Κύριος"]

# Each pattern starts with a cheap test, since it is tried at every character.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = r"\+\d{1,3}(?:[ .-]?\(\d{2,4}\)|[ .-]?\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\(0\d{1,4}\) ?\d(?:[ -]?\d){4,9}(?!\d)"
ACCOUNT = r"(?=\d)(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d])"
# Numbers without a country code: 212-555-0147; 030 1234567; 01 23 45 67 89; any after a word for telephone.
NATIONAL = (
    r"(?=\d)(?<!\d)(?<!\d[.,/-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|0[1-9]\d{1,3}[ /-]\d{5,8}|0[1-9]\d{1,3}(?:[ /-]\d{2,4}){2,3}"
    r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
    r"|(?<=(?<!\p{L})(?i:(?:tele|cell)?phone|tel|telefon|teléfono|téléphone|fax|mobile|móvil|mobil)[.:]{0,2} {0,2})"
    r"\d(?:[ ./-]?\d){5,11})(?![.,/-]?\d)"
)
SECRET = (
    r"(?<=[\"'=:]|[=:] )(?<=(?i:token|secret|key|password|passwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
    r"[A-Za-z0-9+/_-]{8,}|(?<![A-Za-z0-9])[0-9a-fA-F]{32,128}(?![A-Za-z0-9])"
)
TITLED = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? \p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+){{0,2}}"
ENTITY = "|".join([EMAIL, IPV4, PHONE, ACCOUNT, SECRET, NATIONAL, TITLED])
# A word that may repeat a part of a name found elsewhere in the document.
CAPITALISED = r"(?=\p{Lu})(?<!\p{L})\p{Lu}\p{L}+"

# Syllables from which surrogate names are put together, 16 for each script.
SYLLABLES = {
    "latin": "bel dar fen gol han jor kel lim mar nev ost pel ran sil tor ven".split(),
    "cyrillic": "бел дар фен гол хан жор кел лим мар нев ост пел ран сил тор вен".split(),
    "greek": "βελ δαρ φεν γολ χαν ζορ κελ λιμ μαρ νεβ οστ πελ ραν σιλ τορ βεν".split(),
}
ROUNDS = 6


def kind_of(entity: Column) -> Column:
    """The type of a matched entity."""
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(rf"\A(?:{IPV4})\z"), "ipv4")
        .when(entity.rlike(r"\A[+(]"), "phone")
        .when(entity.rlike(r"\A\d(?:[ -]?\d){12,18}\z"), "account")
        .when(entity.rlike(r"\A\d(?:[ ./-]?\d){5,18}\z"), "phone")
        .when(entity.rlike(rf"\A(?:{TITLED})\z"), "name")
        .otherwise("secret")
    )


def _keyed(key: str, *parts: Column) -> Column:
    """A hexadecimal digest that can't be found without the key."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def _permute(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits; different strings of one length stay different."""

    def permuted(d: Column) -> Column:
        size, left = F.length(d), F.floor(F.length(d) / 2).cast("int")
        state = F.struct(F.substr(d, F.lit(1), left).alias("a"), F.substr(d, left + 1).alias("b"))

        def step(s: Column, i: Column) -> Column:
            width = F.length(s["a"])
            space = F.pow(F.lit(10.0), width).cast("long")
            a = F.pmod(s["a"].cast("long") + _number(_keyed(key, F.lit(kind), size, i, s["b"])), space)
            return F.struct(s["b"].alias("a"), F.lpad(a.cast("string"), width, "0").alias("b"))

        mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, step, lambda s: F.concat(s["a"], s["b"]))
        return F.when(size < 2, d).otherwise(mixed)

    return let(digits, permuted)


def _fill_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""

    def filled(s: Column, c: Column) -> Column:
        digit = c.rlike(r"\d")
        new = F.when(digit, F.substr(digits, s["n"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(s["out"], new).alias("out"), (s["n"] + digit.cast("int")).alias("n"))

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("n"))
    return F.aggregate(F.split(form, ""), start, filled, lambda s: s["out"])


def _number_surrogate(entity: Column, key: str, kind: str) -> Column:
    code = F.regexp_extract(entity, r"\A(?:\+\d{1,3}(?=[ .(-])|1(?=[ .-]\d{3}[ .-])|0)?" if kind == "phone" else r"\A", 0)
    rest = F.substr(entity, F.length(code) + 1)
    return F.concat(code, let(_permute(F.regexp_replace(rest, r"\D", ""), key, kind), lambda d: _fill_digits(rest, d)))


def _ipv4_surrogate(entity: Column, key: str) -> Column:
    octets = F.transform(F.split(entity, r"\."), lambda x: x.cast("long"))
    halves = let(
        octets, lambda o: F.struct((F.get(o, 0) * 256 + F.get(o, 1)).alias("a"), (F.get(o, 2) * 256 + F.get(o, 3)).alias("b"))
    )

    def step(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + _number(_keyed(key, F.lit("ipv4"), i, s["b"])), F.lit(65536))
        return F.struct(s["b"].alias("a"), a.alias("b"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        halves,
        step,
        lambda s: F.concat_ws(".", *[F.floor(h / 256).cast("string") if high else F.pmod(h, F.lit(256)).cast("string")
                                     for h in (s["a"], s["b"]) for high in (True, False)]),
    )


def _name_words(name: Column) -> Column:
    """The words of a name, without its title."""
    return F.regexp_extract_all(F.regexp_replace(name, r"\A\S+ ", ""), F.lit(r"\p{L}+"), F.lit(0))


def _word_key(word: Column) -> Column:
    """Under what a word's attempt is kept."""
    # No other entity begins with a space.
    return F.concat(F.lit(" "), F.lower(word))


def _word_surrogate(word: Column, key: str, attempt: Column) -> Column:
    """A name of three syllables, and one more for each further attempt: 16 times as many names."""
    script = F.when(word.rlike(r"\p{IsCyrillic}{2}"), "cyrillic").when(word.rlike(r"\p{IsGreek}{2}"), "greek").otherwise("latin")
    syllables = F.element_at(F.create_map(*[x for k, v in SYLLABLES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))]), script)

    def built(digest: Column) -> Column:
        at = lambda k: F.get(syllables, F.conv(F.substr(digest, k, F.lit(1)), 16, 10).cast("int"))
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.least(attempt + 3, F.lit(64))), at), ""))

    name = let(_keyed(key, F.lit("name"), F.lower(word), attempt), built)
    return F.when(F.upper(word) == word, F.upper(name)).otherwise(name)


def _ending(word: Column) -> Column:
    """What a woman's first name ends in."""
    return F.when(word.rlike(r"\p{IsCyrillic}{2}"), "а").when(word.rlike(r"\p{IsGreek}{2}"), "α").otherwise("a")


def _has_womans_first_name(name: Column) -> Column:
    return name.rlike(rf"\A(?:{'|'.join(FEMALE_TITLES)})\.? \p{{L}}+[ -]")


def _name_surrogate(entity: Column, key: str, attempts: Column) -> Column:
    """``entity`` with each word after its title replaced."""
    title = F.regexp_extract(entity, r"\A(\S+ )", 1)
    between = F.split(F.substr(entity, F.length(title) + 1), r"\p{L}+", -1)

    def part(word: Column, i: Column) -> Column:
        ending = F.when(_has_womans_first_name(entity) & (i == 0), _ending(word)).otherwise("")
        return F.concat(_word_surrogate(word, key, _attempt(attempts, _word_key(word))), ending, F.get(between, i + 1))

    return F.concat(title, F.array_join(F.transform(_name_words(entity), part), ""))


def _mentions(found: Column, key: str, attempts: Column) -> Column:
    """A map from each word of the names in ``found``, in small letters, to what replaces it."""
    names = F.filter(found, lambda e: e.rlike(rf"\A(?:{TITLED})\z"))
    words = F.array_distinct(F.flatten(F.transform(names, lambda e: F.transform(_name_words(e), F.lower))))
    women = F.transform(F.filter(names, _has_womans_first_name), lambda e: F.lower(F.get(_name_words(e), 0)))

    def replaced(word: Column) -> Column:
        ending = F.when(F.array_contains(women, word), _ending(word)).otherwise("")
        return F.concat(_word_surrogate(word, key, _attempt(attempts, _word_key(word))), ending)

    return let(words, lambda w: F.map_from_arrays(w, F.transform(w, replaced)))


def _attempt(attempts: Column, entity: Column) -> Column:
    return F.coalesce(F.try_element_at(attempts, entity), F.lit(0))


def surrogate(entity: Column, key: str, attempts: Column) -> Column:
    """The replacement of a matched entity; ``attempts`` has those whose first surrogate collides."""

    def replaced(kind: Column) -> Column:
        return (
            F.when(kind == "ipv4", _ipv4_surrogate(entity, key))
            .when(kind == "phone", _number_surrogate(entity, key, "phone"))
            .when(kind == "account", _number_surrogate(entity, key, "account"))
            .when(kind == "name", _name_surrogate(entity, key, attempts))
            .otherwise(_drawn(entity, key, _attempt(attempts, entity)))
        )

    return let(kind_of(entity), replaced)


def _drawn(entity: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an e-mail address or a secret."""
    email = entity.contains("@")
    kind = F.when(email, "email").otherwise("secret")

    def drawn(digest: Column) -> Column:
        local = F.translate(F.substring(digest, 1, 16), "0123456789", "ghijklmnop")
        secret = F.substr(F.repeat(digest, 1 + F.floor(F.length(entity) / 64).cast("int")), F.lit(1), F.length(entity))
        new = F.when(email, F.concat(local, F.lit(".private@example.org"))).otherwise(secret)
        return F.when((F.upper(entity) == entity) & (F.lower(entity) != entity), F.upper(new)).otherwise(new)

    return let(_keyed(key, kind, F.when(email, F.lower(entity)).otherwise(entity), attempt), drawn)


def _drawn_from(found: Column) -> Column:
    """Those of the entities, and of the words of names, whose surrogates may collide."""

    def parts(entity: Column) -> Column:
        return let(
            kind_of(entity),
            lambda kind: F.when(kind == "name", F.transform(_name_words(entity), _word_key)).when(kind.isin("email", "secret"), F.array(entity)).otherwise(
                F.array().cast("array<string>")
            ),
        )

    return F.array_distinct(F.flatten(F.transform(found, parts)))


def colliding(docs: DataFrame, key: str, text: str = "text", most: int = 100) -> DataFrame:
    """Entities (``entity``, ``attempt``) whose first surrogate another entity also has.

    Names are taken word by word, each in small letters after a space.  E-mail addresses
    differing only in case are one entity.  Attempts are raised until all surrogates
    differ; more than ``most`` rounds raise an error.
    """
    spark = docs.sparkSession
    found = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    hashed = docs.select(F.explode(_drawn_from(found)).alias("entity")).distinct()
    path = fresh_dir(spark, "surrogates")
    hashed.withColumn("attempt", F.lit(0)).write.parquet(f"{path}/0")
    entity, attempt = F.col("entity"), F.col("attempt")
    new = F.when(entity.startswith(" "), _word_surrogate(F.substr(entity, F.lit(2)), key, attempt)).otherwise(_drawn(entity, key, attempt))
    for done in range(most):
        table = spark.read.parquet(f"{path}/{done}")
        same = F.when(entity.contains("@"), F.lower(entity)).otherwise(entity)
        table = table.withColumns({"same": same, "new": F.lower(new)})
        first = table.groupBy("new").agg(F.min("same").alias("first"), F.max("same").alias("last"))
        clashes = first.filter("first != last").select("new", "first")
        if clashes.isEmpty():
            return table.filter("attempt > 0").select("entity", "attempt")
        later = F.col("first").isNotNull() & (F.col("same") != F.col("first"))
        table.join(clashes, "new", "left").select(
            "entity", (attempt + later.cast("int")).alias("attempt")
        ).write.parquet(f"{path}/{done + 1}")
    raise RuntimeError(f"surrogates still collide after {most} attempts")


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities`` added.

    Null and empty texts stay as they are.  Rows that repeat a ``doc_id`` are treated
    alike.  A column named ``n_entities`` is replaced; repeated parts of names count in it.
    """
    later = colliding(docs, key, text)
    docs = docs.withColumn("_found", F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0)))
    attempts = F.create_map().cast("map<string,int>")
    if not later.isEmpty():
        per_doc = (
            docs.select(F.col(doc_id).alias("_id"), F.explode(_drawn_from(F.col("_found"))).alias("entity"))
            .distinct()
            .join(later, "entity")
            .groupBy("_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts"))
        )
        docs = docs.join(per_doc, F.col(doc_id).eqNullSafe(F.col("_id")), "left").drop("_id")
        attempts = F.coalesce(F.col("_attempts"), attempts)

    some = F.coalesce(F.size("_found"), F.lit(0)) > 0
    named = F.exists("_found", lambda e: e.rlike(rf"\A(?:{TITLED})\z"))
    docs = docs.withColumn("_mentions", F.when(named, _mentions(F.col("_found"), key, attempts)))
    # Documents with names are also searched for words that may repeat a part of one.
    wide = f"{ENTITY}|{CAPITALISED}"
    named = F.col("_mentions").isNotNull()
    pieces = F.when(named, F.regexp_extract_all(F.col(text), F.lit(wide), F.lit(0))).otherwise(F.col("_found"))
    word = lambda e: e.rlike(r"\A\p{Lu}\p{L}+\z")
    docs = docs.withColumns({"_pieces": pieces, "_secrets": F.filter("_found", word)})
    plain = lambda e: word(e) & ~F.array_contains("_secrets", e)

    def replaced(e: Column) -> Column:
        mention = F.try_element_at(F.col("_mentions"), F.lower(e))
        cased = F.when(F.upper(e) == e, F.upper(mention)).otherwise(mention)
        return F.when(plain(e), F.coalesce(cased, e)).otherwise(surrogate(e, key, attempts))

    def rebuilt(between: Column) -> Column:
        piece = lambda e, i: F.concat(replaced(e), F.get(between, i + 1))
        return F.concat(F.get(between, 0), F.array_join(F.transform("_pieces", piece), ""))

    between = F.when(named, F.split(F.col(text), wide, -1)).otherwise(F.split(F.col(text), ENTITY, -1))
    known = lambda e: ~plain(e) | F.try_element_at(F.col("_mentions"), F.lower(e)).isNotNull()
    return docs.withColumns(
        {
            text: F.when(some, let(between, rebuilt)).otherwise(F.col(text)),
            "n_entities": F.when(some, F.size(F.filter("_pieces", known))).otherwise(0),
        }
    ).drop("_found", "_attempts", "_mentions", "_pieces", "_secrets")
