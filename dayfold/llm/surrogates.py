"""Replace personal data in texts by keyed surrogates of the same type and format.

Every mention of one value gets the same surrogate, whatever its punctuation or
case, and different values get different ones. Everything is built from SQL
functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.lookup import broadcast_if_small
from dayfold.session import checkpoint_dir

# What is detected, in order of preference where patterns overlap. Words are tried
# at their start only, and numbers where a digit, plus sign or bracket stands. Groups
# that may repeat without end never give back what they took (++), so a match needs no
# stack however long the text is.
WORD_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "cloud_key": r"AKIA[0-9A-Z]{16}",
    "secret": r"(?<=[=:]\s{0,2}[\"']?)(?<=(?i:password|passwd|token|secret|api[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?)"
              r"[A-Za-z0-9_+/-]{8,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
}
NUMBER_PATTERNS = {
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,4}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\d-])",
    # No area code starts with 1, unlike many other numbers in groups.
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\)|(?<![\d-])[02-9]\d{1,3})[ .-]?\d{3,4}[ .-]\d{3,4}(?![\d-])"
             r"|\+\d{8,15}(?!\d)",
}
_ANY = (rf"(?<![\p{{L}}\p{{N}}._%+-])(?=[\p{{L}}\p{{N}}])(?:{'|'.join(WORD_PATTERNS.values())})"
        rf"|(?=[\d+(])(?:{'|'.join(NUMBER_PATTERNS.values())})")
_NUMBERS = ("social", "card", "phone")

# People are found by their titles. Each part of a name is a value of its own, which is
# then looked for in the whole document; particles between the parts stay.
_TITLE = (r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Sir|Herr|Frau|Fräulein|Monsieur|Madame|Mme|Mlle|Professeur"
          r"|Señor|Señora|Señorita|Sra|Srta|Dra|Profesor|Profesora|г-н|г-жа)")
_PARTICLE = r"(?:von|van|vom|zu|zum|zur|den|der|ten|ter|de|del|della|di|da|das|dos|du|des|la|las|le|los|y|e|bin|ibn|al|el|af|av)"
_NAME_PART = rf"(?!{_TITLE}(?!\p{{L}}))\p{{Lu}}(?=[\p{{Ll}}'’-])(?:['’-]?(?!(?<=['’])s(?!\p{{L}}))\p{{L}})++"
_TITLED_NAME = rf"(?=[DFHMPSг])(?<!\p{{L}})(?:{_TITLE}\.?\s)++((?:{_PARTICLE}\s){{0,3}}{_NAME_PART}(?:\s(?:{_PARTICLE}\s){{0,3}}{_NAME_PART})*+)"

# A letter is replaced by one from the row of the first class it is in: rows keep codes
# hexadecimal, names pronounceable and common scripts their own. Every letter and digit
# is in some class.
_SCRIPT_ROWS = {
    r"\p{IsCyrillic}": "бвгдзклмнпрст", r"\p{IsGreek}": "βγδζθκλμνπρστ", r"\p{IsHan}": "安白成东方高光海和华江金林明平清山石文小新星雪永玉云",
    r"\p{IsHiragana}": "かきくけこさしすせそたちつてとなにの", r"\p{IsKatakana}": "カキクケコサシスセソタチツテトナニノ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하", r"\p{IsArabic}": "بتجحدرسعفقكلمنهوي", r"\p{IsHebrew}": "אבגדהזחטילמנספקרשת",
    r"\p{IsDevanagari}": "कखगघचजतदनपबमरलवसह", r"\p{IsArmenian}": "բգդզլկհմնպստր", r"\p{IsGeorgian}": "ბგდვზთკლმნპრსტ",
}
_CODE_ROWS = {r"\p{N}": "0123456789", "[a-f]": "abcdef", r"[аеёиоуыэюя]": "аеиоу", **_SCRIPT_ROWS, r"\p{L}": "ghijklmnopqrstuvwxyz"}
_NAME_ROWS = {"[aeiouyà-æè-ïò-öø-ýÿāăąēĕėęěĩīĭįıōŏőœũūŭůűų]": "aeiou", r"[аеёиоуыэюяіїє]": "аеиоу", "[αεηιουωάέήίόύώ]": "αεηιου",
              **_SCRIPT_ROWS, r"\p{L}": "bcdfghjklmnprstvz"}

# A surrogate that is taken is drawn again, and grows by a step every so many draws, so
# that there is always another one. Addresses of machines, identity and card numbers have
# a fixed length; if all of those are taken, the run stops.
DRAWS_PER_LENGTH = 3
MOST_DRAWS = 200


def _draw(seed: Column, place: Column, among: int) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(among)).cast("int")


def _kind(value: Column) -> Column:
    """The type whose pattern fits the value; context has been checked when it was found."""
    kind = F.when(value.contains("@"), "email").when(value.rlike("^AKIA[0-9A-Z]{16}$"), "cloud_key")
    for name in ("ip", "social"):
        kind = kind.when(value.rlike(f"^(?:{NUMBER_PATTERNS[name]})$"), name)
    return (kind.when(value.rlike(r"^\d(?:[ -]?\d){12,18}$"), "card").when(value.rlike(r"^[+(\d][\d ().-]*$"), "phone")
            .when(value.rlike(r"^[A-Z]{2}\d{2}[A-Z0-9 ]+$"), "iban")
            .when(value.rlike(r"^\p{Lu}(?:['’-]?\p{L})++$"), "name").otherwise("secret"))


def _name_parts(text: Column) -> Column:
    """The name parts of the people that a text mentions by title, as alternatives of a pattern."""
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TITLED_NAME), F.lit(1)), lambda x: F.split(x, r"\s")))
    names = F.filter(names, lambda part: part.rlike(r"^\p{Lu}"))
    # In descending order a longer part comes before its own beginning.
    return F.coalesce(F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|"), F.lit(""))


def _pattern(parts: Column, whole: bool = False) -> Column:
    """What to replace: any personal data and the given name parts, each alone or as ``whole`` names."""
    part = F.concat(F.lit(r"(?=\p{Lu})(?iu:"), parts, F.lit(r")(?!\p{L})"))
    name = F.concat(part, F.lit(r"(?:\s"), part, F.lit(")*+")) if whole else part
    return F.when(parts != "", F.concat(F.lit(_ANY + r"|(?=\p{Lu})(?<![\p{L}\p{N}])"), name)).otherwise(_ANY)


def _with(items: Column, name: str, made) -> Column:
    """Add a field to every struct of an array, computed once per struct."""
    return F.transform(items, lambda x: x.withField(name, made(x)))


def _identified(values: Column) -> Column:
    """Detected values with their ``kind`` and ``identity``, which all mentions of one value share.

    The identity is the digits of a number, and otherwise the text in lower case.
    """
    items = F.transform(values, lambda v: F.struct(v.alias("value"), _kind(v).alias("kind")))
    return _with(items, "identity", lambda x: F.when(
        x["kind"].isin(*_NUMBERS), F.regexp_replace(x["value"], r"\D", "")).otherwise(F.lower(x["value"])))


def _digits(x: Column) -> Column:
    """New digits of a number, keeping its country code or card issuer and a valid card checksum."""
    old, card = F.regexp_replace(x["value"], r"\D", ""), x["kind"] == "card"
    length = F.length(old)
    kept = F.when(card, 1).otherwise(F.greatest(length - 10, F.lit(0)))
    new = F.transform(F.sequence(F.lit(1), length - F.when(card, 1).otherwise(0)), lambda i: F.when(
        i <= kept, F.substr(old, i, F.lit(1)).cast("int")).when(
        i == kept + 1, 1 + _draw(x["seed"], i, 9)).otherwise(_draw(x["seed"], i, 10)))
    return F.when(x["kind"].isin(*_NUMBERS), new)


def _checked(x: Column) -> Column:
    """The digits of a card with the check digit that makes them valid."""
    doubled = F.transform(F.reverse(x["digits"]), lambda d, i: F.when(
        i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    check = F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10))
    return F.when(x["kind"] == "card", F.concat(x["digits"], F.array(check))).otherwise(x["digits"])


def _number(x: Column) -> Column:
    """Put new digits in the places of the old ones."""
    return F.array_join(F.transform(F.split(x["value"], ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.element_at(x["digits"], F.length(F.regexp_replace(
            F.substr(x["value"], F.lit(1), i + 1), r"\D", ""))).cast("string")).otherwise(c)), "")


def _letters(x: Column, rows: dict[str, str], first: int = 0, last: Column | int = 0) -> Column:
    """Redraw letters and digits from their rows, keeping case and the ``first`` and ``last`` characters."""
    end = F.length(x["value"]) - last

    def redraw(c: Column, i: Column) -> Column:
        row = F.coalesce(*[F.when(F.lower(c).rlike(letters), row) for letters, row in rows.items()])
        new = F.substr(row, F.pmod(F.xxhash64(x["seed"], i), F.length(row)).cast("int") + 1, F.lit(1))
        new = F.when(c != F.lower(c), F.upper(new)).otherwise(new)
        return F.when((c == "") | (i < first) | (i >= end), c).otherwise(F.coalesce(new, c))

    return F.array_join(F.transform(F.split(x["value"], ""), redraw), "")


def _grown(x: Column) -> Column:
    """The value with more characters to redraw, the more often it has been drawn.

    Names grow by syllables like their first one, phone numbers by digits at the end.
    """
    value, steps = x["value"], F.floor(x["draw"] / DRAWS_PER_LENGTH).cast("int")
    first, second = F.substr(value, F.lit(1), F.lit(1)), F.substr(value, F.lit(2), F.lit(1))
    name = F.concat(first, F.repeat(F.concat(second, F.when(second == F.upper(second), first).otherwise(F.lower(first))), steps),
                    F.substr(value, F.lit(2)))
    return (F.when((steps == 0) | x["kind"].isin("ip", "social", "card", "cloud_key"), value)
            .when(x["kind"] == "name", name).when(x["kind"] == "phone", F.concat(value, F.repeat(F.lit("0"), steps)))
            .otherwise(F.concat(F.repeat(first, steps), value)))


def surrogates(identified: Column, key: str, draw) -> Column:
    """Surrogates of an array of identified values; ``draw`` numbers the attempt for an identity.

    Addresses keep their top-level domain, account and cloud keys their prefix,
    and names their last letter, which carries their gender.
    """
    items = _with(identified, "draw", lambda x: draw(x["identity"]))
    items = _with(items, "seed", lambda x: F.sha2(F.concat_ws("\n", F.lit(key), x["draw"].cast("string"), x["identity"]), 256))
    items = _with(items, "value", _grown)
    items = _with(_with(items, "digits", _digits), "digits", _checked)

    def replaced(x: Column) -> Column:
        kind = x["kind"]
        address = F.concat_ws(".", *[(_draw(x["seed"], F.lit(i), 254 if i else 223) + 1).cast("string") for i in range(4)])
        return (F.when(kind == "ip", address).when(kind.isin(*_NUMBERS), _number(x))
                .when(kind == "name", _letters(x, _NAME_ROWS, last=1))
                .when(kind == "email", _letters(x, _CODE_ROWS, last=F.length(F.substring_index(x["value"], ".", -1))))
                .when(kind == "cloud_key", _letters(x, _CODE_ROWS, first=4))
                .otherwise(_letters(x, _CODE_ROWS)))

    return F.transform(items, replaced)


def _redrawn(values: DataFrame, key: str) -> DataFrame:
    """Identities whose first surrogate is taken, with the draw that gives them one of their own.

    ``values`` has one ``value`` for each ``identity``. A surrogate is taken if it is
    a value found in the texts, its own included, or the surrogate of another one.
    """
    real = values.select(F.col("identity").alias("new"))
    left, owned = values, None
    for draw in range(MOST_DRAWS):
        new = surrogates(_identified(F.array("value")), key, lambda _, draw=draw: F.lit(draw))
        drawn = left.select("identity", "value", _identified(new)[0]["identity"].alias("new")).checkpoint()
        free = drawn.join(real, "new", "left_anti")
        if owned is not None:
            free = free.join(owned, "new", "left_anti")
        settled = free.groupBy("new").agg(F.min("identity").alias("identity")).withColumn("draw", F.lit(draw))
        owned = (settled if owned is None else owned.unionByName(settled)).checkpoint()
        left = drawn.join(owned.select("identity"), "identity", "left_anti").select("identity", "value").checkpoint()
        if left.isEmpty():
            return owned.where("draw > 0").select("identity", "draw")
    raise ValueError(f"No free surrogate for {left.count()} values after {MOST_DRAWS} draws")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of replacements.

    ``docs`` needs ``doc_id`` and ``text`` and keeps its other columns; a column
    called ``n_replaced`` is replaced. ``key`` is a secret: the same key gives
    the same surrogates in every run over the same texts. Null texts stay null
    with no replacements, repeated rows are treated alike, and values may be of any
    length. People mentioned with a title are also replaced where the text has only a part of their name; parts that
    stand together count as one replacement.
    """
    checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select("doc_id", "text", F.struct(*columns).alias("_row"))
    docs = docs.withColumn("_parts", _name_parts(F.col("text"))).withColumn("_pattern", _pattern(F.col("_parts")))
    docs = docs.withColumn("_found", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
    found = _identified(F.col("_found"))
    mentions = (docs.select("doc_id", "_found").where(F.size("_found") > 0).select("doc_id", F.explode(found).alias("x"))
                .groupBy("doc_id", "x.identity").agg(F.min("x.value").alias("value")).checkpoint())
    redrawn = _redrawn(mentions.groupBy("identity").agg(F.min("value").alias("value")).checkpoint(), key)
    draws = (mentions.join(broadcast_if_small(redrawn), "identity").groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.map_from_entries(F.collect_list(F.struct("identity", "draw"))).alias("_draws")))
    docs = docs.join(broadcast_if_small(draws), F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    between = F.split("text", F.col("_pattern"), -1)
    new = surrogates(found, key, lambda identity: F.coalesce(F.element_at("_draws", identity), F.lit(0)))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.when(F.size("_found") > 0, joined).otherwise(F.col("text"))
    count = F.when(F.col("_parts") != "", F.regexp_count("text", _pattern(F.col("_parts"), whole=True))).otherwise(F.size("_found"))
    count = F.greatest(F.coalesce(count, F.lit(0)), F.lit(0))
    return docs.select(*[changed.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in columns], count.alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "dayfold") -> DataFrame:
    """Every document with its personal data replaced. Pass a secret ``key`` for texts that leave the house."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(docs, key).select("doc_id", "text", "n_replaced")
