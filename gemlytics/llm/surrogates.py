"""Personal data replaced by surrogates: keyed, of the same kind and shape, and consistent.

The same person, number or address gets the same surrogate wherever it occurs,
different ones never share one, and no surrogate is something that stands in
the corpus itself.  Everything runs in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.llm.staging import staged
from gemlytics.sources.tables import read_table

# Titles that tell a person's gender, with the script of the name that follows.
MALE_TITLES = "Mr|Mister|Herr|Monsieur|Señor|Sr|Господин|г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа"
NEUTRAL_TITLES = "Dr|Prof|Doktor|Professor|Доктор|Профессор"
DEGREES = r"(?:(?:Dr|Prof|Doktor|Professor)\b\.?[\s\xA0]+)*+"
SECRET_NAMES = "password|passwd|secret|token|api[_-]?key"

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
# Calling codes of one, two and three digits.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
LOCAL_PHONE = r"(?<![\p{L}\p{N}+.-])(?<!\d[ )])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![.-]?[\p{L}\p{N}])"
PERSON_NUMBER = r"(?<![\p{L}\p{N}.-])\d{3}-\d{2}-\d{4}(?![.-]?[\p{L}\p{N}])"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}"
ADDRESS = r"(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d)"
# Groups of up to four hexadecimal digits with a digit among them; :: stands for groups left out.
ADDRESS_6 = (
    r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|"
    r"(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])")
# Only old card numbers have 13 digits, and they begin with 4; book numbers and times in milliseconds do not.
CARD = r"(?<![\p{L}\p{N}])(?:4(?:[ -]?\d){12}|\d(?:[ -]?\d){13,18})(?![\p{L}\p{N}])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:[A-Z0-9]{4}\d{7}[A-Z0-9]{0,19}|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: \d{1,3})?)(?![\p{L}\p{N}])"
ACCESS_KEY = r"\bA[KS]IA[A-Z0-9]{16}\b"
# A secret ends at its closing quote or, without one, at the next white space; punctuation at its end stays anyway.
QUOTED = r"""(?:"(?:[^"\\\n]|\\.){8,}+(?=")|'(?:[^'\\\n]|\\.){8,}+(?='))"""
UNQUOTED = r"""(?!"[^"\n]*"|'[^'\n]*')["']?(?=\S{8})\S*[^\s.,;:!?)\]}>"']"""
SECRET_OPENS = rf"(?i:{SECRET_NAMES})[\"']?\s?[=:]\s?"
SECRET = rf"(?<![\p{{L}}\p{{N}}]){SECRET_OPENS}(?:{QUOTED}|{UNQUOTED})"
# A name word may have inner capitals and an apostrophe (McDonald, N'dour), but 's and 'll are no part of it.
# The O' of O'Brien and words such as "van der" stay, like the spaces and hyphens between name words.
NAME = r"(?<![\p{L}\p{M}])(?!\p{L}['’]\p{Lu})\p{Lu}[\p{L}\p{M}]*+(?:['’](?!(?:ll|re|ve)(?!\p{L}))\p{Ll}{2,}+)?+"
TITLE = rf"(?<![\p{{L}}\p{{N}}])(?:{MALE_TITLES}|{FEMALE_TITLES}|{NEUTRAL_TITLES})(?![\p{{L}}\p{{N}}])\.?[\s\xA0]+{DEGREES}"
PARTICLES = (
    r"(?:(?:v[ao]n|vom|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ben|ter|ten|y)[ \xA0]+(?:(?:und zu|de[nmr]?|la|las|los)[ \xA0]+)?+)?+"
    r"(?:(?:\p{Lu}|\p{Ll}{1,4})['’](?=\p{Lu}))?+")
BETWEEN_NAMES = r"(?:[ \xA0]+|[-‐‑'’]|(?<=[^\p{L}](?:\p{Lu}|St))\.[ \xA0]*)"
PERSON = rf"{TITLE}{PARTICLES}{NAME}(?:{BETWEEN_NAMES}(?!{TITLE}){PARTICLES}{NAME})*+"
ENTITY = "|".join((EMAIL, PHONE, LOCAL_PHONE, PERSON_NUMBER, ADDRESS, ADDRESS_6, ACCOUNT, CARD, ACCESS_KEY, SECRET, PERSON))
# Kinds of which one entity may be written with different separators.
SPACED = ["phone", "card", "account", "number"]
ENTITY_OR_NAME = f"{ENTITY}|{NAME}"

LATIN = ["Bal", "Cor", "Dam", "Fen", "Gar", "Hol", "Jas", "Kel", "Lam", "Mor", "Nev", "Pel", "Ros", "Tam", "Vel", "Wes"]
CYRILLIC = ["Бал", "Вор", "Дам", "Фен", "Гар", "Хол", "Яс", "Кел", "Лам", "Мор", "Нев", "Пел", "Рос", "Там", "Вел", "Зим"]
NAME_ENDS = {
    ("latin", "m"): "en", ("latin", "f"): "ina", ("latin", "n"): "ley", ("cyrillic", "m"): "ов", ("cyrillic", "f"): "ова", ("cyrillic", "n"): "енко"}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` for every row of ``docs(doc_id, text)``.

    Found are e-mail, IPv4 and IPv6 addresses, phone numbers (international, or North American ones
    such as ``555-010-1234``), card, bank account and social security numbers, access keys, secrets
    behind a name such as ``password=``, and persons' names behind a title, with every other mention
    of such a name in the same text.  Digits become digits and letters letters, in the same case and
    between the same separators; a name keeps its script and gender, a phone or account number its
    country.  ``key`` decides the surrogates: without it they cannot be traced back.

    A null text stays null, an empty table gives an empty one, and all other characters stay as they
    are.  A null or repeated doc_id is a row like any other: each row keeps its own text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    affected = staged(docs.withColumn("found", found).where("size(found) > 0"), "affected")
    # In a text that names a person, any capitalised word may be that name again.
    affected = affected.withColumn("named", F.exists("found", lambda v: v.rlike(rf"^(?:{PERSON})$")))
    found = F.when(F.col("named"), F.regexp_extract_all("text", F.lit(ENTITY_OR_NAME), F.lit(0))).otherwise(F.col("found"))
    # Rows alike in id and text are one here, so they meet their surrogates once.
    mentions = affected.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.posexplode(found).alias("at", "value"))
    is_word = F.col("value").rlike(f"^(?:{NAME})$")
    entities, words = mentions.where(~is_word), mentions.where(is_word).withColumn("entity", F.lower("value"))
    values = staged(_described(entities.select("value").distinct()), "values")
    surrogates = _distinct_surrogates(values.select("kind", "entity").distinct(), key)
    written = values.join(surrogates, ["kind", "entity"]).groupBy("value").agg(
        F.array_sort(F.collect_list(F.struct("place", _in_shape().alias("part")))).alias("parts")).select(
        "value", F.array_join("parts.part", "").alias("replacement"))
    # A name without a title belongs to the first person of that name in the text.
    persons = entities.join(values.where("kind like 'person%' and length(entity) > 1").select("value", "kind", "entity"), "value").groupBy(
        "doc_id", "text_key", "entity").agg(F.min_by("kind", "at").alias("kind")).join(surrogates, ["kind", "entity"])
    same_name = _same_text("w", "p") & (F.col("w.entity") == F.col("p.entity"))
    again = words.alias("w").join(persons.alias("p"), same_name, "left").select(
        "w.doc_id", "w.text_key", "at", F.coalesce(_name_like("value"), "value").alias("replacement"), F.col("surrogate").isNotNull().alias("is_new"))
    replaced = entities.join(written, "value").select("doc_id", "text_key", "at", "replacement", F.lit(True).alias("is_new")).union(again).groupBy(
        "doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("at", "replacement"))).alias("replaced"), F.count_if("is_new").alias("n_replaced"))
    between = F.when(F.col("named"), F.split("text", ENTITY_OR_NAME, -1)).otherwise(F.split("text", ENTITY, -1))
    rebuilt = F.concat(
        F.get("between", F.lit(0)),
        F.array_join(F.zip_with("replaced", F.slice("between", 2, F.size("replaced")), lambda r, rest: F.concat(r["replacement"], rest)), ""))
    changed = affected.select("doc_id", "text_key", between.alias("between")).alias("a").join(replaced.alias("r"), _same_text("a", "r")).select(
        "a.doc_id", rebuilt.alias("text"), "n_replaced")
    clean = docs.where(~F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))).select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced"))
    return clean.union(changed)


def _same_text(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def _described(values: DataFrame) -> DataFrame:
    """What each found string is: its kind, a part that stays, the part to replace, and the entity it names.

    Two spellings of one entity, such as a phone number with and without brackets, name the same entity.
    A person's name has one row for each of its words, by ``place``.
    """
    value = F.col("value")
    kind = (
        F.when(value.rlike(rf"^(?:{PERSON})$"), "person").when(value.rlike(f"^{SECRET_OPENS}"), "secret")
        .when(value.contains("@"), "email").when(value.rlike(rf"^(?:\+.*|{LOCAL_PHONE})$"), "phone").when(value.rlike(rf"^(?:{ADDRESS})$"), "address")
        .when(value.rlike(rf"^(?:{PERSON_NUMBER})$"), "number").when(value.rlike(rf"^(?:{ADDRESS_6})$"), "address 6")
        .when(value.rlike(rf"^(?:{ACCOUNT})$"), "account").when(value.rlike(r"^\d"), "card").otherwise("access key")
    )
    kept = (
        F.when(F.col("kind") == "phone", F.regexp_extract("value", COUNTRY, 0)).when(F.col("kind") == "access key", F.substring("value", 1, 4))
        .when(F.col("kind") == "account", F.substring("value", 1, 2))
        .when(F.col("kind") == "secret", F.regexp_extract("value", rf"^{SECRET_OPENS}[\"']?", 0))
        .when(F.col("kind") == "person", F.regexp_extract("value", f"^{TITLE}", 0)).otherwise("")
    )
    open_ = F.substring(F.col("value"), F.length("kept") + 1, F.length("value"))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("kept"), F.col("open")))
    words = F.transform(F.regexp_extract_all("open", F.lit(NAME), F.lit(0)), lambda word, i: F.struct(
        i.alias("place"), F.concat(F.when(i == 0, F.col("kept")).otherwise(""), F.get(F.split("open", NAME, -1), i)).alias("kept"), word.alias("open")))
    script = F.when(F.col("open").rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    gender = F.when(value.rlike(rf"^(?:{MALE_TITLES})(?!\p{{L}})"), "m").when(
        value.rlike(rf"^(?:{FEMALE_TITLES})(?!\p{{L}})"), "f").otherwise("n")
    # A number without a calling code is a North American one, so it may also occur with +1.
    country = F.when((F.col("kind") == "phone") & (F.col("kept") == ""), "+1").otherwise(F.col("kept"))
    entity = F.when(F.col("kind").isin("email", "address 6") | F.col("kind").startswith("person "), F.lower("open")).when(
        F.col("kind").isin(SPACED), F.concat(country, F.regexp_replace("open", "[^A-Z0-9]", ""))).otherwise(F.col("open"))
    parts = values.withColumn("kind", kind).withColumn("kept", kept).withColumn("open", open_).select(
        "value", "kind", F.inline(F.when(F.col("kind") == "person", words).otherwise(whole)))
    return parts.withColumn("kind", F.when(F.col("kind") == "person", F.concat_ws(" ", "kind", script, gender)).otherwise(F.col("kind"))).withColumn(
        "entity", entity)


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate): draws again for whoever shares a surrogate or hits a real entity."""
    settled, open_, attempt = None, entities, 0
    while True:
        drawn = open_.withColumn("surrogate", _draw(F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", F.lit(attempt)), 512), attempt))
        taken = entities.select("kind", F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(taken, ["kind", "surrogate"], "left_anti")
        accepted = first.select("kind", "entity", "surrogate")
        settled = staged(accepted if settled is None else settled.union(accepted), "surrogates")
        open_ = staged(open_.join(settled, ["kind", "entity"], "left_anti"), "open")
        if open_.isEmpty():
            return settled
        attempt += 1


def _draw(digest: Column, attempt: int) -> Column:
    """An entity of the same kind, from 128 hexadecimal digits.

    Names get a syllable more with each attempt, so there are enough for any number of them.
    """
    number = lambda start, length: F.conv(F.substring(digest, start, length), 16, 10).cast("long")
    digits = F.translate(digest, "abcdef", "258147")
    letters = F.translate(digest, "0123456789abcdef", "bcdfghjklmnprstv")
    # One digit and one letter for each place; which is used depends on what stands there.
    shape = F.transform(F.split("entity", ""), lambda c, i: _like(c, i, digits, letters))
    if attempt:  # secrets of little more than signs, such as ********, have too few others of their shape
        shape = F.when(F.col("kind") == "secret", F.transform(F.split("entity", ""), lambda c, i: F.substr(letters, i % 128 + 1, F.lit(1)))).otherwise(shape)
    part = lambda names, start: F.element_at(F.array(*map(F.lit, names)), (number(start, 4) % len(names) + 1).cast("int"))
    drawn = F.when(
        F.col("kind") == "address",  # 240 and above are reserved and belong to nobody
        F.concat_ws(".", *[(low + number(start, 4) % size).cast("string") for start, low, size in ((1, 240, 16), (5, 0, 256), (9, 0, 256), (13, 0, 256))]))
    for (script, gender), end in NAME_ENDS.items():
        names = CYRILLIC if script == "cyrillic" else LATIN
        syllables = [part(names, start) for start in range(1, min(128, 4 * (4 + attempt)), 4)]
        drawn = drawn.when(F.col("kind") == f"person {script} {gender}", F.lower(F.concat(*syllables, F.lit(end))))
    mail = F.concat(F.substring_index(F.array_join(shape, ""), "@", 1), F.lit("@"), F.substring(letters, 100, 8), F.lit(".example"))
    country = F.when(F.col("kind") == "phone", F.regexp_extract("entity", COUNTRY, 0)).otherwise(F.substring("entity", 1, 2))
    abroad = F.concat(country, F.substr(F.array_join(shape, ""), F.length(country) + 1))
    groups = F.array_join(F.transform(F.split("entity", ""), lambda c, i: _like(c, i, digits, F.translate(letters, "ghjklmnprstv", "abcdefabcdef"))), "")
    return drawn.when(F.col("kind") == "email", mail).when(F.col("kind").isin("phone", "account"), abroad).when(F.col("kind") == "address 6", groups).otherwise(F.array_join(shape, ""))


def _like(c: Column, place: Column, digits: Column, letters: Column) -> Column:
    at = place % 128 + 1
    letter = F.substr(letters, at, F.lit(1))
    return (
        F.when(c.rlike(r"\p{N}"), F.substr(digits, at, F.lit(1))).when(c.rlike(r"\p{Lu}"), F.upper(letter))
        .when(c.rlike(r"\p{L}"), letter).otherwise(c)
    )


def _name_like(word: str) -> Column:
    """The surrogate of a name in the case of ``word``; an initial stays an initial."""
    one = F.length(word) == 1
    return F.when(one, F.upper(F.substring("surrogate", 1, 1))).when(F.col(word) == F.upper(word), F.upper("surrogate")).otherwise(F.initcap("surrogate"))


def _in_shape() -> Column:
    """The surrogate written the way the found string was: same separators, same case of an e-mail address."""
    number = F.right("surrogate", F.length(F.regexp_replace("open", "[^A-Z0-9]", "")))
    before = lambda i: F.length(F.regexp_replace(F.substr(F.col("open"), F.lit(1), i + 1), "[^A-Z0-9]", ""))
    spaced = F.array_join(F.transform(F.split("open", ""), lambda c, i: F.when(
        c.rlike("[A-Z0-9]"), F.substr(number, before(i), F.lit(1))).otherwise(c)), "")
    email = F.when(F.col("open") == F.upper("open"), F.upper("surrogate")).otherwise(F.col("surrogate"))
    return F.concat("kept", F.when(F.col("kind").isin(SPACED), spaced).when(F.col("kind").isin("email", "address 6"), email).when(
        F.col("kind").startswith("person"), _name_like("open")).otherwise(F.col("surrogate")))


def private_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.  Production runs pass a secret key of their own."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key="documents")
