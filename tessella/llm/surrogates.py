"""Replacing personal data by consistent surrogates.

Every entity found in the texts gets one surrogate of its own kind and format: a
phone number keeps its punctuation, a card number its checksum property, a
name its gender and script. Surrogates come from a keyed hash, so runs agree and
the original can't be computed back without the key.

The same entity gets the same surrogate in all documents, whatever its letter case,
so references stay connected. Different entities stay different: candidates that
collide with each other or with an entity that occurs in the texts are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import bind
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

# Tried once per word and without going back, which keeps the scan of long texts linear.
EMAIL = r"(?<![\p{L}0-9._%+\-])[\p{L}0-9._%+\-]++@[\p{L}0-9\-]+(?:\.[\p{L}0-9\-]+)++"
IPV4 = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
# National digits of countries with numbers of one length; they end a number whatever follows it.
PHONE_LENGTHS = {"1|7": "10", "33|34|48|351": "9", "45|47": "8", "44|91": "10", "86": "11"}
_ENDS = r"(?![0-9]|\.[0-9])"
_INTERNATIONAL = "|".join(
    [rf"(?:{codes})(?:[ .\-]?\(0\))?(?:[ .\-()/]{{0,2}}[0-9]){{{n}}}{_ENDS}" for codes, n in PHONE_LENGTHS.items()]
    # Elsewhere the grouping tells where a number ends: pairs, or one or two longer groups behind the area.
    + [
        r"[0-9]{1,3}[ .\-]?(?:\(0\) ?)?\(?[0-9]{1,5}\)?(?:"
        r"[ .\-/][0-9]{3}(?:[ .\-][0-9]{2}){2}|(?:[ .\-/][0-9]{2}){3,4}|(?:[ .\-/][0-9]{3,5}){2}|[ .\-/]?[0-9]{5,9}" + rf"){_ENDS}",
        r"[0-9]{1,3}[ \-]?\(?[0-9]{2,4}\)?(?:[ \-]?[0-9]{2,4}){2,3}" + _ENDS,
    ]
)
_NATIONAL = "|".join([
    r"(?:1[ .\-])?(?:\([0-9]{3}\)[ \-]?[0-9]{3}[ .\-]|[2-9][0-9]{2}(?:-[2-9][0-9]{2}-|\.[2-9][0-9]{2}\.| [2-9][0-9]{2} ))[0-9]{4}",
    r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})",
    r"\(?0[1-9][0-9]{0,4}\)?[ /\-](?:[0-9]{5,9}|[0-9]{3}(?: [0-9]{2}){2}|(?:[0-9]{2} ){2,3}[0-9]{2}|[0-9]{3,4}[ \-][0-9]{3,4})",
])
PHONE = rf"(?:(?:\+|(?<![0-9.,\-])00)(?:{_INTERNATIONAL})|(?<![0-9.,/+\-])(?=[(0-9])(?:{_NATIONAL})(?![0-9]|[.,/\-][0-9]))"
SOCIAL_SECURITY = r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])"
CARD = r"(?<![0-9.\-])(?:[0-9]{4}(?:[ \-]?[0-9]{4}){2}[ \-]?[0-9]{1,7}|3[0-9]{3}[ \-][0-9]{6}[ \-][0-9]{4,5})(?![0-9])"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
# Titles by the gender that they tell; the last ones tell none.
TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа", "m": "Mr|Herr|Monsieur|Señor|господин",
    "n": "Dr|Prof|Professor|Doctor|Doktor|Docteur|доктор|профессор",
}
TITLE = "(?:" + "|".join(TITLES.values()) + r")\b\.?"
# One name with its inner capitals, as in McDonald, O'Brien or Smith-Jones. A group that repeats without
# going back takes no stack, so a name may be as long as a text.
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:['’\-]?\p{Lu}\p{Ll}+)*+"
PARTICLE = "(?:von|van|zu|de|del|der|den|la|du|di|da|dos)"
NAME = rf"\b(?=[\p{{Lu}}гдп]){TITLE}(?: {TITLE})* (?:(?:{NAME_WORD}|\p{{Lu}}\.) ){{0,2}}(?:{PARTICLE} ){{0,3}}{NAME_WORD}"
# Nothing starts with a letter inside a word, which rules out most places of a text at once.
PERSONAL = r"(?:(?<!\p{L})|(?=[0-9+(]))(?:" + "|".join([EMAIL, SECRET, IPV4, PHONE, SOCIAL_SECURITY, CARD, NAME]) + ")"

GIVEN_NAMES = {
    "f_latin": "Anna Clara Elena Emma Julia Laura Lena Maria Nora Sara".split(),
    "n_latin": "Alex Charlie Chris Jamie Kim Luca Mika Noa Robin Sam".split(),
    "m_latin": "Adam David Felix Jonas Lucas Martin Oscar Paul Simon Tomas".split(),
    "f_cyrillic": "Анна Вера Елена Ирина Лидия Мария Нина Ольга София Юлия".split(),
    "n_cyrillic": "Валя Женя Паша Саша Слава Тоня Шура Витя Никита Миша".split(),
    "m_cyrillic": "Антон Борис Виктор Егор Иван Лев Максим Олег Павел Юрий".split(),
}
SYLLABLES = {
    "latin": "bel dor fen gar hol kel lan mor nis per ral sen tor ver wen zan".split(),
    "cyrillic": "бел вер гор дан зим кор лан мор нов пет рам сол тур фед чер яр".split(),
}
# Draws until every entity has a surrogate of its own; each later draw meets far fewer.
MAX_DRAWS = 50


def _mention_kind(mention: Column) -> Column:
    """What a found string is."""
    rules = {
        "name": rf"^{NAME}$", "email": "@", "ip": rf"^{IPV4}$", "phone": rf"^{PHONE}$", "social": rf"^{SOCIAL_SECURITY}$",
        "secret": rf"^{SECRET}$",
    }
    kind = F.lit("card")
    for name, pattern in reversed(rules.items()):
        kind = F.when(mention.rlike(pattern), F.lit(name)).otherwise(kind)
    return kind


def _without_trunk(phone: Column) -> Column:
    """A phone number with letters for the zeros that are dialled but not part of it."""
    return F.regexp_replace(F.regexp_replace(phone, r"\(0\)", "(o)"), "^00", "oo")


def _is_name(word: Column) -> Column:
    """Whether a word behind a title is a name, not another title, an initial or a particle."""
    return word.rlike(f"^{NAME_WORD}$") & ~word.rlike(f"^{TITLE}$")


def _entities(mention: Column) -> Column:
    """The entities in a mention, as ``(kind, canonical)``: for names one for each word, null where it is no name."""
    kind = _mention_kind(mention)
    digits = F.regexp_replace(F.when(kind == "phone", _without_trunk(mention)).otherwise(mention), "[^0-9]", "")
    # Ten digits without a trunk zero are a North American number without its country code.
    digits = F.when((kind == "phone") & mention.rlike(r"^[(1-9]") & digits.rlike("^[1-9][0-9]{9}$"), F.concat(F.lit("1"), digits)).otherwise(digits)
    canonical = F.when(kind.isin("phone", "social", "card"), digits).otherwise(F.lower(mention))
    gender = F.lit("n")
    for known in "mf":
        gender = F.when(mention.rlike(rf"^(?:{TITLE} )*(?:{TITLES[known]})\b"), F.lit(known)).otherwise(gender)
    script = F.when(mention.rlike(r"\p{IsCyrillic}+$"), F.lit("cyrillic")).otherwise(F.lit("latin"))

    def named(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, k: F.when(_is_name(w), k)), lambda k: k.isNotNull())

        def entity(word: Column, at: Column, places: Column) -> Column:
            given = (at == F.get(places, F.lit(0))) & (F.size(places) > 1)
            of = F.when(given, F.concat(F.lit("given_"), gender, F.lit("_"), script)).otherwise(F.concat(F.lit("surname_"), script))
            return F.when(_is_name(word), F.struct(of.alias("kind"), F.lower(word).alias("canonical")))

        return bind(places, lambda places: F.transform(words, lambda w, k: entity(w, k, places)))

    one = F.array(F.struct(kind.alias("kind"), canonical.alias("canonical")))
    return F.when(kind == "name", bind(F.split(mention, " "), named)).otherwise(one)


def _draw(key: str, attempt: int) -> Column:
    """64 hexadecimal digits for an entity and an attempt."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), "kind", "canonical"), 256)


def _number(draw: Column, at: Column | int, limit: int) -> Column:
    """A number below ``limit`` from four digits of the draw; positions wrap around."""
    place = (F.lit(at) if isinstance(at, int) else at) * 4 % 60 + 1
    return F.conv(F.substring(draw, place, F.lit(4)), 16, 10).cast("int") % limit


def _like(text: Column, draw: Column) -> Column:
    """Text of the same shape: digits for digits, a-z for letters, everything else as it is."""

    def other(char: Column, at: Column) -> Column:
        letter = F.char(_number(F.sha2(F.concat(draw, at), 256), 0, 26) + 97)
        digit = (_number(F.sha2(F.concat(draw, at), 256), 0, 10)).cast("string")
        return F.when(char.rlike("[0-9]"), digit).when(char.rlike(r"\p{L}"), letter).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10."""

    def value(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * F.when(at % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10


def _candidate(key: str, attempt: int) -> Column:
    """A surrogate of the entity's kind, in canonical form."""
    draw, kind, text = _draw(key, attempt), F.col("kind"), F.col("canonical")
    octets = F.concat_ws(".", *[(_number(draw, k, 254) + 1).cast("string") for k in range(4)])
    # Short names and numbers run out, so later draws of an address add letters.
    email = F.concat(_like(F.substring_index(text, "@", 1), draw), F.lit("x" * attempt), F.lit("@mail.example.org"))
    phone = F.concat(F.left(text, F.lit(1)), _like(F.substring(text, F.lit(2), F.length(text)), draw))
    card = bind(
        _like(F.left(text, F.length(text) - 1), draw),
        lambda head: F.concat(head, F.pmod(_luhn(text) - _luhn(F.concat(head, F.lit("0"))), F.lit(10)).cast("string")),
    )
    hexadecimal = F.left(F.concat(F.sha2(draw, 256), draw), F.length(text))
    surrogate = (
        F.when(kind == "ip", octets).when(kind == "email", email).when(kind == "card", card)
        .when(kind == "phone", phone).when(kind == "secret", hexadecimal).otherwise(_like(text, draw))
    )
    for script, syllables in SYLLABLES.items():
        known = F.array(*map(F.lit, syllables))
        # Later draws make longer names, so there are always enough.
        made = F.concat(*[F.get(known, _number(draw, k, len(syllables))) for k in range(min(3 + attempt, 15))])
        surrogate = F.when(kind == f"surname_{script}", made).otherwise(surrogate)
        for gender in TITLES:
            names = GIVEN_NAMES[f"{gender}_{script}"]
            name = F.lower(F.get(F.array(*map(F.lit, names)), _number(draw, 14, len(names))))
            more = [F.get(known, _number(draw, k, len(syllables))) for k in range(min(attempt, 12))]
            name = F.concat(name, F.lit("-"), *more) if more else name
            surrogate = F.when(kind == f"given_{gender}_{script}", name).otherwise(surrogate)
    return surrogate


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, canonical, surrogate)`` for distinct entities, no surrogate twice in a kind.

    A candidate that equals an entity of the texts or an earlier surrogate is
    drawn again; of several entities with one candidate, the first keeps it.
    """
    spark = entities.sparkSession
    taken = entities.select("kind", F.col("canonical").alias("surrogate"))
    left, done = entities.select("kind", "canonical"), []
    for attempt in range(MAX_DRAWS):
        drawn = left.withColumn("surrogate", _candidate(key, attempt))
        firsts = drawn.groupBy("kind", "surrogate").agg(F.min("canonical").alias("canonical"))
        won = stage(firsts.join(taken, ["kind", "surrogate"], "left_anti"), fresh_folder(spark, "surrogates"))
        done.append(won.select("kind", "canonical", "surrogate"))
        taken = taken.unionByName(won.select("kind", "surrogate"))
        left = stage(left.join(won, ["kind", "canonical"], "left_anti"), fresh_folder(spark, "unassigned"))
        if left.isEmpty():
            break
    else:
        raise ValueError(f"no free surrogates after {MAX_DRAWS} draws")
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0]


def _surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Surrogates of all entities; a given name behind a neutral title is the one known from Mrs or Mr, if any."""
    neutral = F.regexp_replace("kind", "^given_[fm]_", "given_n_")
    known = entities.where(F.col("kind").rlike("^given_[fm]_")).groupBy(neutral.alias("kind"), "canonical").agg(F.min("kind").alias("known"))
    linked = stage(entities.join(known, ["kind", "canonical"], "left"), fresh_folder(entities.sparkSession, "linked-names"))
    own = assign_surrogates(linked.where("known is null").select("kind", "canonical"), key)
    same = linked.where("known is not null").join(own.withColumnRenamed("kind", "known"), ["known", "canonical"])
    return own.unionByName(same.select("kind", "canonical", "surrogate"))


def _written_like(mention: Column, parts: Column) -> Column:
    """A mention with its surrogates, by place, in its own form: punctuation, titles and letter case."""
    kind, first = _mention_kind(mention), F.try_element_at(parts, F.lit(0))["surrogate"]

    def fill(form: Column, digits: Column) -> Column:
        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
        return F.aggregate(F.split(form, ""), start, lambda done, char: F.when(
            char.rlike("[0-9]"), F.struct(F.concat(done["text"], F.substring(digits, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["at"].alias("at"))), lambda done: done["text"])

    form = _without_trunk(mention)
    # A number written without its country code takes the digits behind it.
    local = F.right(first, F.length(F.regexp_replace(form, "[^0-9]", "")))
    phone = F.translate(bind(local, lambda digits: fill(form, digits)), "o", "0")
    named = F.array_join(F.transform(
        F.split(mention, " "), lambda w, k: F.coalesce(F.initcap(F.try_element_at(parts, k)["surrogate"]), w)
    ), " ")
    written = (
        F.when(kind == "name", named).when(kind == "phone", phone)
        .when(kind.isin("social", "card"), bind(first, lambda digits: fill(mention, digits))).otherwise(first)
    )
    shouted = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return F.when(shouted, F.upper(written)).otherwise(written)


def _replacements(mention: Column, parts: Column) -> Column:
    """``(found, given, written, bare)`` for a mention and for each of its names alone, also in capitals."""

    def entry(found: Column, given: Column, written: Column, bare: bool) -> Column:
        return F.struct(found.alias("found"), given.alias("given"), written.alias("written"), F.lit(bare).alias("bare"))

    def alone(word: Column, at: Column) -> Column:
        part = F.try_element_at(parts, at)
        given, name = part["kind"].startswith("given"), part["surrogate"]
        return F.when(name.isNotNull(), F.array(
            entry(word, given, F.initcap(name), True), entry(F.upper(word), given, F.upper(name), True)
        )).otherwise(F.array().cast("array<struct<found:string,given:boolean,written:string,bare:boolean>>"))

    whole = F.array(entry(mention, F.lit(False), _written_like(mention, parts), False))
    names = F.flatten(F.transform(F.split(mention, " "), alone))
    return F.when(_mention_kind(mention) == "name", F.concat(whole, names)).otherwise(whole)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for all personal data in ``text``; other columns and rows stay.

    Covers e-mail and IPv4 addresses, phone numbers with a country code or grouped
    as in their country, card and social security numbers, hexadecimal secrets and
    names behind a title, which are also replaced where they stand alone in the same
    text. Texts without any, null and empty ones come back unchanged. Rows that share
    an id may hold different texts. Texts and what is found in them may be of any length.
    """
    spark = docs.sparkSession
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
    # Only texts that hold personal data are moved; they are searched for once and kept.
    private = stage(
        docs.where(F.col("text").rlike(PERSONAL)).withColumn("_text_hash", F.xxhash64("text")), fresh_folder(spark, "private-texts")
    )
    others = docs.where(~F.coalesce(F.col("text").rlike(PERSONAL), F.lit(False)))
    mentions = stage(
        private.select("_text_hash", F.explode(found).alias("mention")).distinct(), fresh_folder(spark, "mentions")
    )
    parts = stage(
        mentions.select("mention").distinct().select("mention", F.posexplode(_entities(F.col("mention"))).alias("at", "entity"))
        .where("entity is not null").select("mention", "at", "entity.*"),
        fresh_folder(spark, "entities"),
    )
    surrogates = _surrogates(parts.select("kind", "canonical").distinct(), key)
    written = (
        parts.join(surrogates, ["kind", "canonical"]).groupBy("mention")
        .agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("kind", "surrogate")))).alias("_parts"))
        .select("mention", _replacements(F.col("mention"), F.col("_parts")).alias("entries"))
    )

    def firsts(entries: Column) -> Column:
        # In reverse order longer names come before those that they begin with; a surname wins over a given name.
        return F.filter(entries, lambda e, k: ~e["found"].eqNullSafe(F.get(entries, k + 1)["found"]))

    # One list for each text; it holds little more than the text itself.
    lists = mentions.join(written, "mention").groupBy("_text_hash").agg(F.flatten(F.collect_list("entries")).alias("_entries"))
    lists = lists.select("_text_hash", bind(F.sort_array("_entries", asc=False), firsts).alias("_entries"))
    names = F.array_join(F.transform(F.filter("_entries", lambda e: e["bare"]), lambda e: e["found"]), "|")
    alone = F.when(names != "", F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?:"), names, F.lit(r")(?![\p{L}\p{N}])"))).otherwise("")
    lists = lists.select(
        "_text_hash", F.concat(F.lit(PERSONAL), alone).alias("_pattern"),
        F.map_from_entries(F.transform("_entries", lambda e: F.struct(e["found"], e["written"]))).alias("_written"),
    )

    def rebuilt(written: Column) -> Column:
        between = F.split("text", F.col("_pattern"), -1)
        replaced = F.transform(F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)), lambda m: F.element_at(written, m))
        return F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    text = bind(F.col("_written"), rebuilt).alias("text")
    changed = private.join(lists, "_text_hash").select(*[text if c == "text" else F.col(c) for c in docs.columns])
    return others.unionByName(changed)
