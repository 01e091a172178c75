"""Personal data in texts, replaced by surrogates of the same kind and look.

Detected entities get replacements derived from a secret key: digits for
digits, letters for letters, names of the same gender and script. The same
entity gets the same surrogate in every text. Surrogates that would meet, or
equal a real entity, are drawn again. All work is done by built-in functions.

Not detected: given names outside ``given_names`` and surnames without a given
name or title before them, names in lower or upper case, names in scripts other
than Latin and Cyrillic, postal addresses, and phone numbers of under eight digits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.given_names import NAMES
from sensorlake.llm.storage import read_table, stored

def _any_of(words: Iterable[str]) -> str:
    """A pattern of the words that takes common beginnings once, so that long lists stay quick."""
    rest = defaultdict(list)
    for word in sorted(set(words)):
        rest[word[:1]].append(word[1:])
    ends = "" in rest
    branches = [first + _any_of(tails) for first, tails in rest.items() if first]
    return f"(?:{'|'.join(branches)}){'?' * ends}" if branches else ""


#: The code of a country, then the rest of a phone number.
_COUNTRY = r"\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONES = (
    r"(?:\+\d{1,3}[ .-]?\(?|\(|\b)\d{3}\)?[ .-]\d{3}[ .-]\d{4}\b",
    r"\+\d(?:[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d){7,14}\b",
    r"\b0\d{1,4}(?=(?:[ .-]?\d){7,10}\b)(?<gap>[ .-])\d{2,4}(?:\k<gap>\d{2,4}){1,3}\b",
    r"\b[2-9]\d{9}\b",
)
_GIVEN = _any_of(name for names in NAMES for name in names) + r"(?!\p{L})"
_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Madame|Monsieur|Sra?|Señora?|Господин|Госпожа)\.? "
_SURNAME = r"\p{Lu}[\p{IsLatin}\p{IsCyrillic}]{2,40}(?:['’-]\p{Lu}[\p{IsLatin}\p{IsCyrillic}]{1,40})?(?!\p{L})"

#: (kind, pattern), the first that fits counts. No entity spans two lines.
KINDS = (
    ("email", r"\b[A-Za-z0-9_][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"),
    ("secret", r"(?<![A-Za-z0-9])(?i:password|passwd|secret|token|api_?key) {0,2}[=:] {0,2}[\"']?[A-Za-z0-9_/+-]{6,128}"),
    ("access", r"\bAKIA[0-9A-Z]{16}\b"),
    ("hex", r"\b[0-9A-Fa-f]{32,128}\b"),
    ("ip", r"\b(?:\d{1,3}\.){3}\d{1,3}\b"),
    ("phone", "|".join(_PHONES)),
    ("social", r"\b\d{3}-\d{2}-\d{4}\b"),
    ("card", r"\b\d(?:[ -]?\d){12,18}\b"),
    ("name", r"(?=\p{Lu})(?<!\p{L})" + _GIVEN),
    # Known by what stands before it.
    ("surname", rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_TITLE}|{_any_of(name for names in NAMES for name in names)} )){_SURNAME}"),
)
ENTITY = "|".join(f"(?:{pattern})" for _, pattern in KINDS)
#: What a line with an entity must have: quick to find, it spares most lines the search.
HINT = rf"[0-9@=:]|{KINDS[-2][1]}|(?<!\p{{L}}){_TITLE}"
LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
#: Vowels and the other letters that surnames are made of.
LATIN_SOUNDS, CYRILLIC_SOUNDS = ("aeiou", "bdfgklmnprstv"), ("аеиоуя", "бвгдзклмнпрст")
#: After so many refused draws a surrogate gets longer by a letter each time, as all of its length may be taken.
SAME_LENGTH_DRAWS = 4
_SECRET = r"^\w+ *[=:] *[\"']?"


def entity_kind(entity: Column) -> Column:
    kind = F.lit("surname")
    for name, pattern in reversed(KINDS[:-1]):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def entity_identity(entity: Column) -> Column:
    """What two spellings of an entity share: letters in lower case, a phone number's digits within its country, a secret's value."""
    return _identity(entity, entity_kind(entity))


def _national(phone: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(phone, f"^{_COUNTRY}", ""), r"\D|^\D*0+", "")


def _identity(entity: Column, kind: Column) -> Column:
    phone = _national(entity)
    secret = F.regexp_replace(entity, _SECRET, "")
    return F.when(kind == "phone", phone).when(kind == "secret", secret).otherwise(F.lower(entity))


def line_entities(text: Column) -> Column:
    """The entities of each line of a text, in order."""
    find = lambda line: F.when(line.rlike(HINT), F.regexp_extract_all(line, F.lit(ENTITY), F.lit(0)))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.coalesce(find(line), F.array()))


def _other_names(key: str) -> Column:
    pairs = []
    for names in NAMES:
        drawn = sorted(names, key=lambda n: sha256(f"{key}\0{n}".encode()).digest())
        pairs += [F.lit(x) for pair in zip(drawn, drawn[1:] + drawn[:1]) for x in pair]
    return F.create_map(*pairs)


def surrogates(entities: Column, draw: Callable[[Column], Column], key: str) -> Column:
    """The replacements of an array of entities, each at its draw (0 unless others were refused).

    A surrogate keeps punctuation, case, a phone number's country code, an
    e-mail address's last label, the marker of an access key and what names a secret.
    """
    # Each step's results are fields of the next one's input, so they are computed once per entity.
    drawn = F.transform(entities, lambda e: F.struct(e.alias("entity"), entity_kind(e).alias("kind"), draw(e).alias("draw")))
    known = F.transform(drawn, lambda x: F.struct(_grown(x).alias("entity"), x.kind.alias("kind"), x.draw.cast("string").alias("draw")))
    seeded = F.transform(
        known,
        lambda x: F.struct(
            x.entity.alias("entity"),
            x.kind.alias("kind"),
            F.sha2(F.concat_ws("\0", F.lit(key), x.kind, _identity(x.entity, x.kind), x.draw), 512).alias("seed"),
            F.when(x.kind == "email", F.length(F.regexp_extract(x.entity, r"\.([^.]*)$", 1))).otherwise(0).alias("fixed_end"),
            F.when(x.kind == "phone", F.length(_national(x.entity)))
            .when(x.kind == "access", 16)
            .when(x.kind == "secret", F.length(F.regexp_replace(F.regexp_replace(x.entity, _SECRET, ""), "[^A-Za-z0-9]", "")))
            .otherwise(1000)
            .alias("fixed_start"),
            F.when(x.kind == "hex", 6).otherwise(26).alias("letters"),
        ),
    )
    return F.transform(
        seeded,
        lambda x: F.when(x.kind == "name", F.element_at(_other_names(key), x.entity))
        .when(x.kind == "ip", F.concat_ws(".", *[(_number(x.seed, F.lit(1 + 4 * i), 4) % 254 + 1).cast("string") for i in range(4)]))
        .otherwise(F.array_join(F.transform(F.split(x.entity, ""), lambda char, at: _swapped(x, char, at)), "")),
    )


def _grown(x: Column) -> Column:
    """The entity with room for more different surrogates, where draw after draw was refused."""
    more = F.repeat(F.lit("a"), F.greatest(F.lit(0), x.draw - SAME_LENGTH_DRAWS))
    return F.when(x.kind == "email", F.concat(more, x.entity)).when(x.kind.isin("surname", "secret"), F.concat(x.entity, more)).otherwise(x.entity)


def _number(seed: Column, at: Column, chars: int) -> Column:
    return F.conv(F.substring(seed, at, F.lit(chars)), 16, 10).cast("int")


def _swapped(x: Column, char: Column, at: Column) -> Column:
    """Another character of the same class, drawn from the entity's seed."""
    # Counted from the end, so a number is the same with and without a country code.
    place = F.length(F.regexp_replace(F.substring(x.entity, at + 2, F.lit(1000)), r"[^\p{L}0-9]", ""))
    drawn = _number(x.seed, place % 42 * 3 + 1, 3)
    return (
        F.when((place < x.fixed_end) | (place >= x.fixed_start), char)
        .when(x.kind == "surname", _sound(char, drawn))
        .when(char.rlike("[0-9]"), (drawn % 10).cast("string"))
        .when(char.rlike("[a-z]"), F.char(drawn % x.letters + 97))
        .when(char.rlike("[A-Z]"), F.char(drawn % x.letters + 65))
        .when(char.rlike(r"\p{IsCyrillic}"), _letter(char, CYRILLIC, drawn))
        .when(char.rlike(r"\p{L}"), _letter(char, LATIN, drawn))
        .otherwise(char)
    )


def _sound(char: Column, drawn: Column) -> Column:
    """A vowel for a vowel and a consonant for a consonant, so that a surname can be read."""
    latin, cyrillic = (
        F.when(F.lower(char).rlike(f"[{vowels}]"), _letter(char, vowels, drawn)).otherwise(_letter(char, consonants, drawn))
        for vowels, consonants in (LATIN_SOUNDS, CYRILLIC_SOUNDS)
    )
    return F.when(char.rlike(r"\p{IsCyrillic}"), cyrillic).when(char.rlike(r"\p{L}"), latin).otherwise(char)


def _letter(char: Column, alphabet: str, drawn: Column) -> Column:
    letter = F.substring(F.lit(alphabet), drawn % len(alphabet) + 1, F.lit(1))
    return F.when(char.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)


def _draws(entities: DataFrame, key: str) -> DataFrame:
    """Identities whose first surrogate was refused, with the draw that they get instead."""
    known = entities.where("kind != 'name'").groupBy("kind", "identity").agg(F.min("entity").alias("entity"))
    known = stored(known.withColumn("draw", F.lit(0)), "entities")
    while True:
        given = surrogates(F.array("entity"), lambda _: F.col("draw"), key)[0]
        given = stored(known.select("kind", "identity", _identity(given, F.col("kind")).alias("given")), "surrogates")
        shared = given.groupBy("kind", "given").agg(F.min("identity").alias("first"), F.count("*").alias("n")).where("n > 1")
        met = given.join(shared, ["kind", "given"]).where("identity != first").select("kind", "identity")
        real = known.select("kind", F.col("identity").alias("given"))
        refused = stored(met.union(given.join(real, ["kind", "given"], "left_semi").select("kind", "identity")).distinct(), "refused")
        if refused.isEmpty():
            return known.where("draw > 0").select("kind", "identity", "draw")
        again = refused.withColumn("again", F.lit(1))
        next_draw = (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw")
        known = stored(known.join(again, ["kind", "identity"], "left").select("kind", "identity", "entity", next_draw), "entities")


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for personal data in the texts, and n_replaced.

    Distinct entities keep distinct surrogates over the whole table, none of
    which is a real entity of it. Given names are the exception: they change places within
    a fixed list, so a name put in for one person can be another's own. All other columns and the rest of each text stay as
    they are; a null text stays null with n_replaced 0. Whoever has ``key`` can
    repeat the replacement, so keep it secret.
    """
    text = F.col(text_col)
    seen = docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.flatten(line_entities(text)))).alias("entity"))
    seen = stored(seen.select("id", "entity", entity_kind(F.col("entity")).alias("kind"), entity_identity(F.col("entity")).alias("identity")), "found-entities")
    # Few entities need another draw; only they are brought to their documents.
    draws = seen.join(_draws(seen, key), ["kind", "identity"]).groupBy(F.col("id").alias("__id"))
    draws = stored(draws.agg(F.map_from_entries(F.collect_set(F.struct("entity", "draw"))).alias("__draws")), "entity-draws")
    found = docs.withColumn("__found", line_entities(text)).join(draws, F.col(id_col).eqNullSafe(F.col("__id")), "left")
    draw = lambda entity: F.coalesce(F.element_at("__draws", entity), F.lit(0))

    def rewritten(line: Column, entities: Column) -> Column:
        pieces = F.zip_with(F.split(line, ENTITY, -1), surrogates(entities, draw, key), lambda kept, put: F.concat(kept, F.coalesce(put, F.lit(""))))
        return F.when(F.size(entities) == 0, line).otherwise(F.array_join(pieces, ""))

    number = F.aggregate("__found", F.lit(0), lambda n, entities: n + F.size(entities))
    replaced = F.array_join(F.zip_with(F.split(text, "\n"), "__found", rewritten), "\n")
    return found.withColumns({text_col: replaced, "n_replaced": number}).drop("__found", "__draws", "__id")


def private_documents(spark: SparkSession, folder: str, key: str = "sensorlake") -> DataFrame:
    """Every document's text without personal data. Pass a ``key`` of your own for data that leaves the team."""
    return replace_entities(read_table(spark, folder, "documents").select("doc_id", "text"), key)
