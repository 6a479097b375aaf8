"""Replace personal data by keyed surrogates.

E-mail and IP addresses, phone and card numbers, secrets and titled names are
found by patterns.  Every different entity gets one surrogate, drawn from a
hash of a secret key and the entity, so all mentions of it, in any text and
spelling, stay recognisable as the same (coreference): a name under any title, a
phone number with or without its country code.  A surrogate has the type and
format of what it replaces; names keep gender and script, and a name after a
title without gender takes the one that it mostly has elsewhere.  Two entities
never share a surrogate, and none is an entity that the corpus itself contains:
draws that collide are repeated with the next number, and formats with too little
room grow longer.

All steps are DataFrame expressions.  Only entities are shuffled in the draws;
a text moves once, and only if it has entities.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, stored

def _or_capitals(titles: str) -> str:
    return f"{titles}|{titles.upper()}"


MALE_TITLES = _or_capitals("Mr|Herr|Monsieur|Señor|Sr|г-н|господин")
FEMALE_TITLES = _or_capitals("Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа")
OTHER_TITLES = _or_capitals("Dr|Prof")
_TITLES = rf"(?:(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? )++"
# A name runs over all capitalised words, their initials and the particles between
# them.  Where all words have capitals, only a function word or a mark ends it.
_LETTER = r"[\p{L}\p{M}]"
_WORD = rf"\p{{Lu}}{_LETTER}*+(?:(?:-|['’](?![sS](?!{_LETTER}))){_LETTER}++)*+"
_NAME = rf"(?:(?:\p{{Lu}}\.)*+{_WORD}|(?:\p{{Lu}}\.)++(?= \p{{Lu}})|{_WORD})"
_PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al) )*+"
_NO_NAME = rf"(?!(?iu:and|is|was|are|were|has|had|said|who|with|from|for|of|at|by|the|that|i|und|ist|war|hat|и|был|была)(?!{_LETTER}|[.'’-]))"

SECRET_WORDS = "password|passwd|secret|token|api_key"
_SECRET = r"[\w/+-]++(?:\.[\w/+-]++)*+"
# What stands before a phone number proper: a country code (those of one and two
# digits are listed, all others have three) or a trunk 1 or 8, then a trunk 0.
_DIALLED_FIRST = (r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})?+"
                  r"|[18](?=(?:\D*+\d){10}$))?+(?:\D*+0)?+")

# Each begins where a run of its characters begins, so no run is tried twice.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})++",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    # International, with an area code in brackets, or national: 3-3-4 digits, after a trunk 8, or after a trunk 0.
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
             r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)"
             r"|(?<![\w+-])(?<!\d\.)(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|8[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]\d{2}[ -]\d{2}"
             r"|(?!\d\d[.-]\d\d[.-]\d{4})(?=\d{2,5}[ .-])0[1-9](?:[ .-]?\d){7,9})(?![ .-]?\d|\w)",
    "card": r"(?<![\w+-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "secret": rf"\b(?i:{SECRET_WORDS})\s?[=:]\s?[\"']?(?=[\w/+.-]{{8}})(?=[_/+.-]*+\w){_SECRET}"
              r"|\bAKIA[A-Z0-9]{16}(?!\w)|\b(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,}+(?!\w)",
    "name": rf"(?<![\w\p{{L}}]){_TITLES}{_PARTICLES}{_NAME}(?: {_PARTICLES}{_NO_NAME}{_NAME})*+",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Every entity has a digit or one of these strings; secrets follow "=" or ":".  Plain search for them is
# much faster than the patterns, which then see only the texts that need them.
_HINTS = [w for group in (MALE_TITLES, FEMALE_TITLES, OTHER_TITLES) for w in group.split("|")] + ["=", ":", "@", "AKIA"]

# Syllables and endings of made-up names, by script and gender.
SYLLABLES = {"latin": "ba be bo da do ga ka la le lo ma mi na ra sa to",
             "cyrillic": "ба бе бо да до га ка ла ле ло ма ми на ра са то"}
ENDINGS = {("latin", "male"): "rd n l r", ("latin", "female"): "lia na ra tta",
           ("latin", "other"): "n l s r", ("latin", "surname"): "son ley man ton",
           ("cyrillic", "male"): "н й р м", ("cyrillic", "female"): "лия на ра та",
           ("cyrillic", "other"): "н й р м", ("cyrillic", "surname male"): "нов рин лев ский",
           ("cyrillic", "surname female"): "нова рина лева ская", ("cyrillic", "surname other"): "нко ман чук дзе"}


def _one_of(words: str, number: Column) -> Column:
    options = words.split(" ")
    return F.element_at(F.array(*map(F.lit, options)), (number % len(options) + 1).cast("int"))


def _units(value: Column) -> Column:
    """The entities of one match as ``kind, entity, piece``; a null kind stays as it is."""
    def unit(kind, entity, piece):
        return F.struct(kind.cast("string").alias("kind"), entity.cast("string").alias("entity"), piece.alias("piece"))

    title = F.regexp_extract(value, f"^{_TITLES}", 0)
    gender = (F.when(title.rlike(rf"(?:^| )(?:{MALE_TITLES})[. ]"), "male")
              .when(title.rlike(rf"(?:^| )(?:{FEMALE_TITLES})[. ]"), "female").otherwise("other"))
    # Names, and the spaces and hyphens between them.
    words = F.split(F.substring(value, F.char_length(title) + 1, F.char_length(value)), "(?<=[ -])|(?=[ -])")
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    # Only Cyrillic surnames show gender.
    surname = F.when(script == "latin", "latin surname").otherwise(
        F.concat(F.lit("cyrillic surname "), gender))
    nothing = F.lit(None)
    last_space = F.array_position(F.reverse(words), " ")  # from the end; 0 without one
    first_of_surname = F.when(last_space > 0, F.size(words) - last_space).otherwise(0)

    def part(word: Column, i: Column) -> Column:
        kind = F.when(i >= first_of_surname, surname).otherwise(F.concat_ws(" ", script, gender))
        return unit(F.when(word.rlike(r"^\p{Lu}"), kind), F.initcap(word), word)

    name = F.concat(F.array(unit(nothing, nothing, title)), F.transform(words, part))
    secret = F.regexp_extract(value, f"{_SECRET}$", 0)
    before = F.substring(value, F.lit(1), F.char_length(value) - F.char_length(secret))
    dialled_first = F.regexp_extract(value, _DIALLED_FIRST, 0)
    number = F.substring(value, F.char_length(dialled_first) + 1, F.char_length(value))

    def digits(text: Column) -> Column:
        return F.regexp_replace(text, r"\D", "")

    result = F.when(value.rlike(f"^(?:{PATTERNS['name']})$"), name)
    for kind, units in (("email", [unit(F.lit("email"), F.lower(value), value)]),
                        ("ip", [unit(F.lit("ip"), value, value)]),
                        ("phone", [unit(nothing, nothing, dialled_first), unit(F.lit("phone"), digits(number), number)]),
                        ("card", [unit(F.lit("card"), digits(value), value)])):
        result = result.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), F.array(*units))
    return result.otherwise(F.array(unit(nothing, nothing, before), unit(F.lit("secret"), secret, secret)))


def _draw(key: str, attempt: int) -> Column:
    """The surrogate of ``kind, entity`` at one attempt; phone and card numbers as bare digits.

    Every fourth attempt adds a character, so that a format never runs out.
    """
    kind, entity, added = F.col("kind"), F.col("entity"), attempt // 4
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, F.lit(str(attempt))), 512)

    def number(i: Column | int, source: Column = digest) -> Column:
        return F.conv(F.substring(source, F.lit(i) % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")

    def alike(text: Column, keep: int = 0) -> Column:
        """Other characters of the same classes, after ``keep`` characters that stay."""
        text = F.concat(text, F.lit("0" * added))
        letters = F.when(text.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)  # hexadecimal stays so

        def others(known: Column) -> Column:
            def other(char: Column, i: Column) -> Column:
                n = number(i, known["digest"])
                return (F.when((i < keep) | ~char.rlike("[A-Za-z0-9]"), char)
                        .when(char.rlike("[0-9]"), (n % 10).cast("string"))
                        .when(char.rlike("[a-z]"), F.char(n % known["letters"] + 97))
                        .otherwise(F.char(n % known["letters"] + 65)))
            return F.array_join(F.transform(F.split(text, ""), other), "")

        # Bound here, digest and letters are worked out once for a text, not once for each character.
        known = F.struct(digest.alias("digest"), letters.alias("letters"))
        return F.element_at(F.transform(F.array(known), others), 1)

    # Growing numbers of syllables leave room for any number of names.
    def name(script: str, ending: str) -> Column:
        parts = [_one_of(SYLLABLES[script], number(i)) for i in range(2 + attempt)]
        return F.initcap(F.concat(*parts, _one_of(ENDINGS[script, ending], number(31))))

    body = alike(F.substring(entity, F.lit(1), F.char_length(entity) - 1), keep=1)
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    check_digit = F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, b: a + b), F.lit(10))
    result = (F.when(kind == "email", F.concat(alike(F.substring_index(entity, "@", 1)), F.lit("@example."),
                                               _one_of("com net org", number(31))))
              .when(kind == "ip", F.concat_ws(".", *((number(i) % (254 + 200 * added) + 1).cast("string") for i in range(4))))
              .when(kind == "phone", alike(entity, keep=1))
              .when(kind == "card", F.concat(body, check_digit.cast("string")))
              .when(entity.startswith("AKIA"), alike(entity, keep=4)))
    for script, ending in ENDINGS:
        result = result.when(kind == f"{script} {ending}", name(script, ending))
    return result.otherwise(alike(entity))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A different ``surrogate`` for every row of ``kind, entity``, none of them an entity itself.

    All kinds of names share one set of surrogates, and so do phone and card numbers.
    """
    kind = F.col("kind")
    family = F.when(kind.contains(" "), "name").when(kind.isin("phone", "card"), "number").otherwise(kind)
    waiting, done = stored(entities.select("kind", "entity", family.alias("family")).distinct()), []
    originals = waiting.select("family", F.col("entity").alias("surrogate"))
    for attempt in count():
        drawn = stored(waiting.withColumn("surrogate", _draw(key, attempt)))
        first = drawn.groupBy("family", "surrogate").agg(F.min(F.struct("kind", "entity")).alias("first"))
        for taken in [originals, *(d.select("family", "surrogate") for d in done)]:
            first = first.join(taken, ["family", "surrogate"], "left_anti")
        done.append(stored(first.select("first.*", "family", "surrogate")))
        waiting = stored(waiting.join(done[-1], ["kind", "entity"], "left_anti"))
        if waiting.isEmpty():
            return reduce(DataFrame.union, done).drop("family")


def _with_known_gender(entities: DataFrame) -> DataFrame:
    """Add ``drawn_as`` to ``kind, entity, n``: for names of no known gender, the kind that they mostly have elsewhere."""
    gendered = r"^(.*) (?:fe)?male$"
    known = (entities.where(F.col("kind").rlike(gendered))
             .groupBy(F.regexp_replace("kind", gendered, "$1 other").alias("kind"), "entity")
             .agg(F.max(F.struct("n", F.col("kind").alias("drawn_as"))).alias("most")))
    return entities.join(known, ["kind", "entity"], "left").select(
        "kind", "entity", F.coalesce("most.drawn_as", "kind").alias("drawn_as"))


def _formatted(kind: Column, surrogate: Column, piece: Column) -> Column:
    """The surrogate as ``piece`` writes it: digits in its grouping, capitals if it has only capitals and is no initial."""
    filled = F.aggregate(
        F.split(piece, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, char: F.when(char.rlike("[0-9]"), F.struct(
            F.concat(done["text"], F.substring(surrogate, done["next"], F.lit(1))).alias("text"),
            (done["next"] + 1).alias("next"))).otherwise(F.struct(
                F.concat(done["text"], char).alias("text"), done["next"].alias("next"))),
        lambda done: F.concat(done["text"], F.substring(surrogate, done["next"], F.char_length(surrogate))))
    return (F.when(kind.isNull(), piece).when(kind.isin("phone", "card"), filled)
            .when((kind != "secret") & (piece == F.upper(piece)) & ~piece.rlike(r"^(?:\p{Lu}|(?:\p{Lu}\.)+)$"), F.upper(surrogate)).otherwise(surrogate))


def replace_entities(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in its texts and ``n_replaced``, the number of matches replaced.

    Null and empty texts stay as they are.  Equal texts get equal results.  Other
    columns may have any name; an older ``n_replaced`` gives way to the new one.
    """
    text = F.col(text_column)
    hinted = reduce(Column.__or__, (text.contains(w) for w in _HINTS), text.rlike("[0-9]"))
    with_entities = hinted & text.rlike(_ANY)
    matches = stored(
        docs.where(with_entities).select(F.md5(text).alias("_text"), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)).alias("m"))
        .dropDuplicates(["_text"]).select("_text", F.posexplode("m").alias("match", "value"))
        .select("_text", "match", F.posexplode(_units(F.col("value"))).alias("part", "unit"))
        .select("_text", "match", "part", "unit.*"))
    entities = stored(_with_known_gender(stored(
        matches.where("kind is not null").groupBy("kind", "entity").agg(F.count("*").alias("n")))))
    surrogates = entities.join(
        assign_surrogates(entities.select(F.col("drawn_as").alias("kind"), "entity"), key)
        .withColumnRenamed("kind", "drawn_as"), ["drawn_as", "entity"]).drop("drawn_as")
    pieces = matches.join(stored(surrogates), ["kind", "entity"], "left").select(
        "_text", "match", F.struct("part", _formatted(F.col("kind"), F.col("surrogate"), F.col("piece")).alias("s")).alias("p"))
    spoken = F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda p: p["s"]), "")
    new = (pieces.groupBy("_text", "match").agg(spoken.alias("s")).groupBy("_text")
           .agg(F.array_sort(F.collect_list(F.struct("match", "s"))).alias("_new")))
    between = F.split("_old", _ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, F.transform("_new", lambda m: m["s"]),
                                      lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Numbered names cannot clash with those of the columns here.
    others = [c for c in docs.columns if c not in (text_column, "n_replaced")]
    numbered = [F.col(c).alias(f"_{i}") for i, c in enumerate(others)]
    changed = (docs.where(with_entities).select(*numbered, text.alias("_old"), F.md5(text).alias("_text"))
               .join(stored(new), "_text")
               .select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(others)), rebuilt.alias(text_column),
                       F.size("_new").alias("n_replaced")))
    unchanged = docs.where(~F.coalesce(with_entities, F.lit(False))).withColumn("n_replaced", F.lit(0))
    return unchanged.unionByName(changed)


def documents_with_surrogates(spark, root: str, key: str = "replace this key") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_entities(documents(spark, root), key).select("doc_id", "text", "n_replaced")
