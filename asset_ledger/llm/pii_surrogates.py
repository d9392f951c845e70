"""Replace personal data in texts by made-up values of the same kind.

Found are e-mail addresses, phone numbers with a country code, an area code in brackets
or grouped digits, IPv4 addresses, card numbers, social security numbers and names after
a title; of these names, also every later or earlier bare mention in the same text.

A surrogate belongs to an entity, not to its spelling: an address in any letter case, a
number with any separators, a phone number with or without its country code, and each
word of a name.  So "Mr John Smith", "Mr. Smith" and "Smith" stay one person.  It is drawn by a secret
key and rendered in the format of each mention: separators, country code, letter case
and titles stay, a valid card number stays valid, and a name keeps its script and gender.
A surrogate that another entity has already, or that occurs as an original, is drawn
again, and addresses and names grow when short ones run out; so different entities stay
different and equal ones equal in all texts.  Everything is DataFrame expressions.

A null text stays null and has no entities.  Rows equal in identifier are treated each
for itself.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_ledger.llm.storage import store

MEN = "Mr|Herr|Herrn|Señor|Sr|Monsieur|Signor|Sir|г-н|господин"
WOMEN = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Signora|Lady|г-жа|госпожа"
TITLE = rf"(?:{MEN}|{WOMEN}|Dr|Doctor|Prof|Professor|доктор|профессор)\.?"
NAME_WORD = r"\p{Lu}\p{L}*+(?:['’-]\p{L}{2,}+)*+"
NAME = (rf"(?=[\p{{Lu}}гдп])(?<![\p{{L}}\p{{N}}])(?:{TITLE} )+{NAME_WORD}(?: {NAME_WORD}){{0,2}}")
EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+"
# With a country code, with an area code in brackets, with a leading zero, in groups of 3, 3 and 4.
PHONE = (r"(?<![\w.+(-])(?=[+(\d])(?:(?=\+(?:[ .()-]{0,2}\d){8,15}(?!\d))\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}"
         r"|\(\d{2,5}\)(?:[ .-]?\d{2,4}){2,4}"
         r"|(?=0(?:[ -]?\d){8,14}(?![\d:]))0\d{1,4}(?<gap>[ -])\d{2,8}(?:\k<gap>\d{2,8})*"
         r"|\d{3}(?<dot>[ .-])\d{3}\k<dot>\d{4})(?!\d)")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
CARD = r"(?<![\d.])\d{4}[ -]?(?:\d{4}[ -]?\d{4}[ -]?\d{1,7}|\d{6}[ -]?\d{5})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ENTITY = "|".join([NAME, EMAIL, CARD, PHONE, ADDRESS, SOCIAL])
# Texts with a titled name are searched for all capitalised words too, which may repeat it.
ENTITY_OR_WORD = rf"{ENTITY}|(?<![\p{{L}}\p{{N}}]){NAME_WORD}"

_SYLLABLES = {"latin": "ba da fe ga jo ka li lo ma me ni no pe ra ro sa se ta ti vo".split(),
              "cyrillic": "ба да фе га йо ка ли ло ма ме ни но пе ра ро са се та ти во".split()}
_ENDINGS = {("latin", "man"): "n r s l".split(), ("latin", "woman"): "na ra sa la".split(),
            ("cyrillic", "man"): "н р с л".split(), ("cyrillic", "woman"): "на ра са ла".split()}
MOST_DRAWS = 60
# Digits of a phone number that its surrogate changes, counted from the end; before them is the country code.
PHONE_DIGITS = 9


def _words(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _pick(draw: Column, at: Column, n: int) -> Column:
    """A number from 0 to n-1: four hexadecimal digits of the draw, from place ``at`` on."""
    digits = F.substr(draw, (at * 4) % 124 + 1, F.lit(4))
    return (F.conv(digits, 16, 10).cast("int") % n).cast("int")


def _same_format(value: Column, draw: Column) -> Column:
    """Other small letters and digits, each in the place of one."""
    def other(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), _pick(draw, i, 10).cast("string"))
                .when(c.rlike(r"\p{L}"), F.chr((_pick(draw, i, 26) + 97).cast("long"))).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _luhn_sum(digits: Column) -> Column:
    """Checksum of a string of digits; valid card numbers have a multiple of ten."""
    def add(total: Column, pair: Column) -> Column:
        doubled = pair["digit"] * (pair["place"] % 2 + 1)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    pairs = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(
        F.coalesce(d.try_cast("int"), F.lit(0)).alias("digit"), i.alias("place")))
    return F.aggregate(pairs, F.lit(0), add) % 10


def _card(entity: Column, new: Column) -> Column:
    """``new`` with the last digit that makes it valid, if the original is."""
    body = F.substr(new, F.lit(1), F.length(new) - 1)
    check = (10 - _luhn_sum(F.concat(body, F.lit("0")))) % 10
    return F.when(_luhn_sum(entity) == 0, F.concat(body, check.cast("string"))).otherwise(new)


def _name(entity: Column, woman: Column, draw: Column, growth: int) -> Column:
    """An invented name in the script of the original."""
    def invent(script: str) -> Column:
        parts = [F.get(_words(_SYLLABLES[script]), _pick(draw, F.lit(k), 20)) for k in range(2 + growth)]
        ends = [F.get(_words(_ENDINGS[script, who]), _pick(draw, F.lit(30), 4)) for who in ("woman", "man")]
        return F.concat(*parts, F.when(woman, ends[0]).otherwise(ends[1]))

    return F.when(entity.rlike(r"\p{IsCyrillic}"), invent("cyrillic")).otherwise(invent("latin"))


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social").when(value.rlike(f"^(?:{CARD})$"), "card")
            .when(value.rlike(r"^[+(\d]"), "phone").otherwise("name"))


def _parts(kind: Column, value: Column) -> Column:
    """The entities that a mention names: place among its words, entity, and whether it is a woman's name."""
    words = F.split(value, " ")
    named = F.filter(F.transform(words, lambda w, i: F.struct(
        i.alias("place"), F.lower(w).alias("entity"),
        (w.rlike("[aа]$") | (value.rlike(rf"^(?:{TITLE} )*(?:{WOMEN})\b") & (i < F.size(words) - 1))).alias("woman"),
        w.rlike(f"^{TITLE}$").alias("title"))), lambda p: ~p["title"])
    whole = (F.when(kind == "email", F.lower(value)).when(kind == "address", value)
             .when(kind == "phone", F.right(_digits(value), F.lit(PHONE_DIGITS))).otherwise(_digits(value)))
    return F.when(kind == "name", named).otherwise(F.array(F.struct(
        F.lit(0).alias("place"), whole.alias("entity"), F.lit(False).alias("woman"), F.lit(False).alias("title"))))


def _rendered(kind: Column, value: Column, parts: Column) -> Column:
    """A mention with its entities' surrogates, in its own format."""
    new = F.get(parts, F.lit(0))["surrogate"]

    def digit(c: Column, i: Column) -> Column:
        from_end = F.length(_digits(F.substr(value, i + 1)))
        return F.when(c.rlike("[0-9]") & (from_end <= F.length(new)),
                      F.substr(new, F.length(new) - from_end + 1, F.lit(1))).otherwise(c)

    def letter(c: Column, i: Column) -> Column:
        return F.when(F.substr(value, i + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)

    def word(w: Column, i: Column) -> Column:
        name = F.get(F.filter(parts, lambda p: p["place"] == i), F.lit(0))["surrogate"]
        return F.coalesce(F.when(w.rlike(r"^\p{Lu}{2,}$"), F.upper(name)).otherwise(F.initcap(name)), w)

    return (F.when(kind == "name", F.array_join(F.transform(F.split(value, " "), word), " "))
            .when(kind == "email", F.array_join(F.transform(F.split(new, ""), letter), ""))
            .when(kind == "address", new)
            .otherwise(F.array_join(F.transform(F.split(value, ""), digit), "")))


def draw_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add ``surrogate`` to rows of (kind, entity, woman)."""
    entity, kind, draw = F.col("entity"), F.col("kind"), F.col("_draw")
    growth = max(0, attempt - 2)
    octets = F.concat_ws(".", *[(_pick(draw, F.lit(k), 254) + 1).cast("string") for k in range(4)])
    email = F.concat(_same_format(F.concat(F.substring_index(entity, "@", 1), F.lit("x" * growth)), draw), F.lit("@"),
                     _same_format(F.regexp_extract(entity, "@([^.]+)", 1), F.reverse(draw)), F.lit(".example"))
    drawn = entities.withColumn("_draw", F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), kind, entity), 512))
    return drawn.withColumn("surrogate", F.when(kind == "email", email).when(kind == "address", octets)
                            .when(kind == "card", _card(entity, _same_format(entity, draw)))
                            .when(kind == "name", _name(entity, F.col("woman"), draw, growth))
                            .otherwise(_same_format(entity, draw))).drop("_draw")


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each row of (kind, entity, woman), none given twice and none an original."""
    originals = entities.select("kind", F.col("entity").alias("surrogate"))
    left, given = entities, None
    for attempt in range(MOST_DRAWS):
        drawn = draw_surrogates(left, key, attempt).join(originals, ["kind", "surrogate"], "left_anti")
        if given is not None:
            drawn = drawn.join(given, ["kind", "surrogate"], "left_anti")
        new = store(drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")), "surrogates")
        given = new if given is None else given.union(new)
        left = store(left.join(new, ["kind", "entity"], "left_anti"), "entities-left")
        if left.isEmpty():
            return given
    raise ValueError(f"after {MOST_DRAWS} draws, some values still have no surrogate of their own")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` for each distinct mention."""
    kind, value = F.col("kind"), F.col("value")
    mentions = store(values.select("value").distinct().withColumn("kind", _kind(value))
                     .select("kind", "value", F.explode(_parts(kind, value)).alias("part"))
                     .select("kind", "value", "part.place", "part.entity", "part.woman"), "mentioned-entities")
    entities = store(mentions.groupBy("kind", "entity").agg(F.max("woman").alias("woman")), "entities")
    # A mention has few parts: the words of one name.
    return (mentions.join(entity_surrogates(entities, key), ["kind", "entity"]).groupBy("kind", "value")
            .agg(F.collect_list(F.struct("place", "surrogate")).alias("parts"))
            .select("value", _rendered(kind, value, F.col("parts")).alias("surrogate")))


def _searched(docs: DataFrame, text: str) -> DataFrame:
    """Each row with its matches, what stands between them, and the distinct mentions to replace."""
    def find(pattern: str) -> Column:
        return F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1))

    def is_titled(m: Column) -> Column:
        return m.rlike(f"^{TITLE} ")

    row = F.struct(*[F.col(c) for c in docs.columns if c != text], F.lit(0).alias("_")).alias("row")
    first = docs.select(row, F.col(text).alias("text")).withColumn("found", find(ENTITY))
    named = F.coalesce(F.exists("found", is_titled), F.lit(False))
    names = F.flatten(F.transform(F.filter("found", is_titled), lambda m: F.filter(
        F.split(m, " "), lambda w: ~w.rlike(f"^{TITLE}$"))))
    return (first.withColumn("named", named)
            .withColumn("matches", F.when(F.col("named"), find(ENTITY_OR_WORD)).otherwise(F.col("found")))
            .select("row", F.sha2("text", 256).alias("sha"), "matches",
                    F.when(F.col("named"), F.split("text", f"(?:{ENTITY_OR_WORD})", -1))
                    .when(F.size("found") > 0, F.split("text", f"(?:{ENTITY})", -1))
                    .otherwise(F.array("text")).alias("between"),
                    F.when(F.col("named"), F.array_union("found", F.array_intersect("matches", names)))
                    .otherwise(F.array_distinct("found")).alias("mentions")))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text column, and ``n_entities`` (replaced if present)."""
    searched = store(_searched(docs, text), "searched-texts")
    holds = F.coalesce(F.size("mentions") > 0, F.lit(False))
    mentions = searched.where(holds).select("sha", F.explode("mentions").alias("value")).distinct()
    new = (mentions.join(assign_surrogates(mentions, key), "value").groupBy("sha")
           .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new")))
    rebuilt = F.concat(F.array_join(F.transform("matches", lambda m, i: F.concat(
        F.get("between", i), F.coalesce(F.try_element_at("new", m), m))), ""), F.element_at("between", -1))
    n_entities = F.size(F.filter("matches", lambda m: F.try_element_at("new", m).isNotNull()))

    def rows(found: DataFrame, new_text: Column, n: Column) -> DataFrame:
        return found.select(*[(new_text if c == text else F.col("row")[c]).alias(c)
                              for c in docs.columns if c != "n_entities"], n.alias("n_entities"))

    return rows(searched.where(~holds), F.get("between", F.lit(0)), F.lit(0)).unionByName(
        rows(searched.where(holds).join(new, "sha"), rebuilt, n_entities))
