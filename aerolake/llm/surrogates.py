"""Replacing private data by surrogates of the same kind.

E-mail addresses, telephone, card, bank-account and social-security numbers, IP addresses and names
after a form of address or an introduction are found in whole texts, and with them every other mention
of those names in the same text. Each distinct value gets one surrogate, however it is written, derived
from a secret key, that has its type, format, script and (for names) gender. Surrogates that clash with each
other or with a real value are drawn again, so different people stay different
and every mention of one person stays the same person, across all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.text import let, staged, text_key

#: Forms of address by gender, in English, German, French, Spanish and Russian.
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Госпожа")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
NEUTRAL = ("Dr", "Prof")
ADDRESS = "(?:" + "|".join(FEMALE + MALE + NEUTRAL) + ")"
#: What people say before their own name.
INTRODUCTION = "(?:[Mm]y name is|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут)"
#: One word of a name: no form of address, and without a possessive ending.
NAME_WORD = rf"(?!{ADDRESS}(?!\p{{L}}))\p{{Lu}}(?:\p{{L}}|['’-](?=\p{{L}})(?!s(?!\p{{L}})))+"
ABROAD = r"(?:\+|00(?=[1-9]))\d{1,3}[ .-]?(?:\(0\)[ .-]?)?"
#: How telephone numbers are grouped. The first that fits ends the number, so digits after it stay.
PHONES = (
    rf"(?:{ABROAD})?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}(?!\w)",  # +1 (555) 010-2030
    rf"{ABROAD}\d\d(?:[ .-]\d\d){{3,4}}(?!\w|[.-]\d)",  # +45 00 01 02 03
    rf"(?<!\d[.-])(?:{ABROAD}|0)[1-9](?:[ .-]\d\d){{4}}(?!\w|[.-]\d)",  # 06 00 01 02 03
    rf"(?:{ABROAD}|(?=\(?0)|8[ -]?(?=\())(?:\(\d{{2,5}}\)[ .-]?|\d{{1,3}}[ .-])\d{{3}}(?:[ .-]\d\d){{2}}(?!\w|[.-]\d)",  # +7 495 000-01-02
    rf"{ABROAD}(?:\(\d{{2,5}}\)[ /-]?|\d{{1,5}}[ /-])\d{{4,8}}(?!\w|[.-]\d)",  # +49 30 01020304
    r"(?:\(0[1-9]\d{1,3}\)[ /-]?|0[1-9]\d{1,3}[ /-])\d{5,8}(?!\w|[.-]\d)",  # 030/01020304
    r"\+\d{8,15}(?!\w)",  # +15550102030
)
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "address6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)\d{4}(?:[ -]?\d{4}){3}(?!\w)",
    "phone": r"(?=[+(\d])(?<![\w+])(?:" + "|".join(PHONES) + ")",
    "name": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{ADDRESS}\.?|{INTRODUCTION})\x20){NAME_WORD}(?:\x20{NAME_WORD}){{0,2}}",
}
ANY = "|".join(KINDS.values())
LONE_WORD = r"(?<!\p{L})" + NAME_WORD
CONSONANTS = {"latin": "bdfgklmnprstvz", "cyrillic": "бвгдклмнпрстфз"}
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}
#: Kinds that may be written with different separators and letter case; their letters and digits decide.
GROUPED = ("phone", "card", "social", "account")
ENDINGS = {"latin": {"f": "a", "m": "o", "n": "en"}, "cyrillic": {"f": "а", "m": "ор", "n": "ин"}}


def _kind(value: Column) -> Column:
    found = F.lit("name")
    for kind in reversed([k for k in KINDS if k != "name"]):
        found = F.when(F.regexp_like(value, F.lit(f"^(?:{KINDS[kind]})$")), F.lit(kind)).otherwise(found)
    return found


def mentions(docs: DataFrame) -> DataFrame:
    """Private values per document: (doc_id, text_key, found), only where there are any.

    ``found`` lists value, kind and gender in text order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def described(values: Column) -> Column:
        gaps = F.split(text, ANY, -1)

        def one(value: Column, i: Column, before: Column) -> Column:
            kind = _kind(value)
            title = F.regexp_extract(F.right(F.get(before, i), F.lit(12)), r"(\p{L}+)\.?\x20$", 1)
            gender = F.when(kind != "name", "").when(title.isin(*FEMALE), "f").when(title.isin(*MALE), "m").otherwise("n")
            return F.struct(value.alias("value"), kind.alias("kind"), gender.alias("gender"))

        return let(gaps, lambda before: F.transform(values, lambda value, i: one(value, i, before)))

    found = let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: F.when(F.size(v) > 0, described(v)))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), found.alias("found")).filter("found is not null")


def _plain(kind: Column, value: Column) -> Column:
    """The form in which values of a kind are compared."""
    return F.when(kind.isin(*GROUPED), F.lower(F.regexp_replace(value, r"[^\p{Alnum}]", ""))).otherwise(F.lower(value))


def _grouped_like(written: Column, surrogate: Column) -> Column:
    """The letters and digits of ``surrogate`` in the place of those of ``written``."""
    def place(i: Column) -> Column:
        return F.length(F.regexp_replace(F.left(written, i + 1), r"[^\p{Alnum}]", ""))

    return F.array_join(
        F.transform(
            F.split(written, ""), lambda c, i: F.when(F.regexp_like(c, F.lit(r"^\p{Alnum}$")), F.substring(surrogate, place(i), F.lit(1))).otherwise(c)
        ),
        "",
    )


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of (kind, gender, value); later attempts give others, and longer names."""
    value, kind, gender = F.lower("value"), F.col("kind"), F.col("gender")
    code = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), kind, value), 256)
    digits = F.translate(code, "abcdef", "314159")
    letters = F.translate(code, "0123456789", "ghkmnprstu")

    def same_format(text: Column) -> Column:
        return F.array_join(
            F.transform(
                F.split(text, ""),
                lambda c, i: F.when(F.regexp_like(c, F.lit("[0-9]")), F.substring(digits, i % 64 + 1, F.lit(1)))
                .when(F.regexp_like(c, F.lit("[A-Za-z]")), F.substring(letters, i % 64 + 1, F.lit(1))).otherwise(c),
            ),
            "",
        )

    def number(at: int) -> Column:
        return F.conv(F.substring(code, 4 * at + 1, 4), 16, 10).cast("int")

    def name(script: str) -> Column:
        syllables = [
            F.substring(F.lit(chars), number(2 * i + j) % len(chars) + 1, F.lit(1))
            for i in range(min(3 + attempt, 8)) for j, chars in enumerate((CONSONANTS[script], VOWELS[script]))
        ]
        ending = F.element_at(F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair]), gender)
        return F.initcap(F.concat(*syllables[:-1], ending))

    return (
        F.when(kind == "email", F.concat(same_format(F.substring_index(value, "@", 1)), F.lit("@"), F.left(letters, F.lit(6)), F.lit(".example.org")))
        # A private network at first; other addresses where a corpus has too many for it.
        .when(kind == "address", F.concat_ws(
            ".", (number(3) % 223 + 1 if attempt else F.lit(10)).cast("string"), *[(number(i) % 254 + 1).cast("string") for i in range(3)]
        ))
        .when(kind == "address6", F.concat(F.lit("fd00"), *[F.concat(F.lit(":"), F.substring(code, 4 * i + 1, 4)) for i in range(7)]))
        .when(kind != "name", same_format(value))
        .when(F.regexp_like("value", F.lit(r"\p{IsCyrillic}")), name("cyrillic")).otherwise(name("latin"))
    )


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One surrogate per distinct (kind, gender, value), all different and none a real value."""
    real = values.select("kind", F.lower("value").alias("taken")).distinct()
    done, pending, attempt = None, values, 0
    while True:
        drawn = staged(pending.withColumn("surrogate", _surrogate(key, attempt)).withColumn("taken", F.lower("surrogate")), "surrogates")
        first = drawn.groupBy("kind", "taken").agg(F.min(F.struct("value", "gender")).alias("first"))
        taken = real if done is None else real.union(done.select("kind", "taken"))
        free = first.join(taken, ["kind", "taken"], "left_anti")
        good = staged(
            drawn.join(free, ["kind", "taken"]).filter(F.col("first") == F.struct("value", "gender")).drop("first"), "surrogates"
        )
        done = good if done is None else done.unionByName(good)
        pending = drawn.join(good, ["kind", "gender", "value"], "left_anti").select("kind", "gender", "value")
        if pending.isEmpty():
            return done.select("kind", "gender", "value", "surrogate")
        attempt += 1


def _one_gender(found: DataFrame) -> DataFrame:
    """Gives every mention of a full name the gender that its forms of address tell anywhere;
    names without one, or with both, are neutral."""
    named = F.col("kind") == "name"
    told = (
        found.filter(named & (F.col("gender") != "n")).groupBy(F.lower("value").alias("full_name"))
        .agg(F.min("gender").alias("told"), F.max("gender").alias("other")).filter("told = other").drop("other")
    )
    return found.join(told, named & (F.lower("value") == F.col("full_name")), "left").withColumn(
        "gender", F.when(named, F.coalesce("told", F.lit("n"))).otherwise(F.col("gender"))
    )


def _as_written(word: Column, surrogate: Column) -> Column:
    """The surrogate of a name's word, in capitals where the word is."""
    return F.when(F.upper(word) == word, F.upper(surrogate)).otherwise(surrogate)


def _with_lone_names(text: Column, names: Column) -> Column:
    """``text`` with each word that is in ``names`` (lower-case word to surrogate) replaced."""

    def swapped(word: Column) -> Column:
        return _as_written(word, F.try_element_at(names, F.lower(word)))

    def parts(word: Column) -> Column:
        return F.array_join(F.transform(F.split(word, "-"), lambda x: F.coalesce(swapped(x), x)), "-")

    return F.array_join(
        F.zip_with(
            F.split(text, LONE_WORD, -1), F.regexp_extract_all(text, F.lit(LONE_WORD), F.lit(0)),
            lambda before, word: F.concat(before, F.coalesce(swapped(word), parts(word), F.lit(""))),
        ),
        "",
    )


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """All input columns with private data in ``text`` replaced, and ``n_replaced``.

    A null text stays null. Names are replaced word by word, so that a surname alone and
    with a given name stay the same person, also where no form of address stands before them;
    ``n_replaced`` does not count those. The same key gives the same surrogates.
    """
    found = staged(mentions(docs), "private-data")
    named = F.col("kind") == "name"
    same_word = Window.partitionBy("doc_id", "text_key", "kind", "value")
    words = (
        _one_gender(found.select("doc_id", "text_key", F.posexplode("found").alias("i", "m")).select("doc_id", "text_key", "i", "m.*"))
        .withColumn("words", F.when(named, F.split("value", " ")).otherwise(F.array("value")))
        .select("doc_id", "text_key", "i", "kind", "gender", F.size("words").alias("n"), F.posexplode("words").alias("j", "word"))
        .withColumn("value", _plain(F.col("kind"), F.col("word")))
        # A surname does not tell a gender; a word alone is one, unless the text has it as a given name.
        .withColumn("gender", F.when(named & (F.col("j") == F.col("n") - 1), "n").otherwise(F.col("gender")))
        .withColumn("gender", F.when(F.col("n") == 1, F.min("gender").over(same_word)).otherwise(F.col("gender")))
    )
    known = distinct_surrogates(words.select("kind", "gender", "value").distinct(), key)
    part = F.struct(
        "j", F.when(F.col("kind").isin(*GROUPED), _grouped_like(F.col("word"), _as_written(F.col("word"), F.col("surrogate"))))
        .when(named, _as_written(F.col("word"), F.col("surrogate"))).otherwise(F.col("surrogate")).alias("by"),
        F.when(named, F.struct("value", "gender", "surrogate")).alias("name"),
    )
    whole = (
        words.join(known, ["kind", "gender", "value"]).groupBy("doc_id", "text_key", "i")
        .agg(F.array_sort(F.collect_set(part)).alias("parts"))
        .select(
            "doc_id", "text_key",
            F.struct("i", F.array_join(F.col("parts.by"), " ").alias("by"), F.array_compact("parts.name").alias("names")).alias("swap"),
        )
    )

    def by_word(names: Column) -> Column:
        firsts = F.filter(names, lambda x, i: (i == 0) | (F.get(names, i - 1)["value"] != x["value"]))
        return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["value"], x["surrogate"])))

    swaps = whole.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list("swap")).alias("swaps")).select(
        "doc_id", "text_key", F.col("swaps.by").alias("swaps"),
        let(F.array_sort(F.array_distinct(F.flatten("swaps.names"))), by_word).alias("names"),
    )

    def rebuilt(gaps: Column) -> Column:
        def one(gap: Column, i: Column) -> Column:
            kept = F.when(F.size("s.names") > 0, _with_lone_names(gap, F.col("s.names"))).otherwise(gap)
            return F.concat(kept, F.coalesce(F.get(F.col("s.swaps"), i), F.lit("")))

        return F.array_join(F.transform(gaps, one), "")

    text = F.when(F.col("s.swaps").isNull(), F.col("d.text")).otherwise(let(F.split("d.text", ANY, -1), rebuilt))
    columns = [c for c in docs.columns if c != "n_replaced"]
    return docs.alias("d").join(
        staged(swaps, "swaps").alias("s").hint("merge"),
        F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (text_key(F.col("d.text")) == F.col("s.text_key")),
        "left",
    ).select(
        *[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in columns],
        F.coalesce(F.size("s.swaps"), F.lit(0)).cast("long").alias("n_replaced"),
    )
