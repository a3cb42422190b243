"""Personal data replaced by keyed surrogates of the same kind and format."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.llm.storage import apart, documents, saved

# What counts as personal data, in the order in which the kinds are tried.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\w.])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]\d{1,3})?|[3-6]\d{3}[ -]\d{6}[ -]\d{4,5}|[3-6]\d{12,18})(?!\w)",
    "phone": r"(?<![\w.+])(?:\+\d{1,3}[ -]?)?\(\d{2,4}\) ?\d{3,4}[ -]?\d{3,4}(?!\w)|(?<![\w.])\+\d{1,3}(?:[ -]?\d{2,4}){2,5}(?!\w)"
    r"|(?<![\w./-])(?:(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-](?:\d{6,8}|\d{3,4}[ -]\d{3,4}))(?!\w|[./-]\d)",
    "person": r"(?<!\p{L})(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?(?!\p{L})",
}
# An address is tried once per word (\G: or right after the last match), numbers
# only at a digit, bracket or plus sign, so a scan takes time in line with the text.
_ANY = r"{email}|(?=[\d(+])(?:{ip}|{card}|{phone})|(?=[MHFSГ]){person}".format(**PATTERNS)
NUMBER_DRAWS = 6
_IP = r"^\d+(?:\.\d+){3}$"
_FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа)\b"
# Syllables from which names are made, and name endings by gender, in Latin and Cyrillic script.
_SYLLABLES = {"latin": "ba be bo da del do fa fi ga ka ko la le li lo ma mi mo na no ra re ri ro sa so ta te ti to va vi".split(),
              "cyrillic": "ба бе бо да де до фа фи га ка ко ла ле ли ло ма ми мо на но ра ре ри ро са со та те ти то ва ви".split()}
_ENDINGS = {"latin": {"female": "na", "male": "n", "surname": "ster"}, "cyrillic": {"female": "на", "male": "н", "surname": "тер"}}


def _number(digest: Column, at: int, digits: int = 4) -> Column:
    return F.conv(F.substring(digest, at, digits), 16, 10).cast("int")


def _luhn_digit(first: Column) -> Column:
    """The check digit that completes a card's other digits."""
    def worth(d, i):
        twice = d.cast("int") * F.when((F.length(first) - i) % 2 == 1, 2).otherwise(1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(first, ""), worth), F.lit(0), lambda a, x: a + x)
    return ((10 - total % 10) % 10).cast("string")


def _name(digest: Column, script: str, kind: str, attempt: int) -> Column:
    syllables = F.array(*[F.lit(s) for s in _SYLLABLES[script]])
    parts = [F.element_at(syllables, _number(digest, 1 + 4 * i) % len(_SYLLABLES[script]) + 1) for i in range(2 + attempt // 2 + (kind == "surname"))]
    return F.initcap(F.concat(*parts, F.lit(_ENDINGS[script][kind])))


def _draw(key: str, attempt: int) -> Column:
    """Surrogate for columns ``kind`` and ``value``, drawn from the key, the entity and the attempt.

    Words grow with the attempts, so that there is always room for more.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "value", F.lit(str(attempt))), 256)
    local = F.translate(F.substring(digest, 1, 8 + attempt), "0123456789", "ghijklmnop")
    cyrillic = F.col("value").rlike(r"\p{IsCyrillic}")
    drawn = F.when(F.col("kind") == "email", F.concat(local, F.lit("@example."), F.element_at(F.split("value", r"\."), -1)))
    for kind in ("female", "male", "surname"):
        drawn = drawn.when(F.col("kind") == kind, F.when(cyrillic, _name(digest, "cyrillic", kind, attempt)).otherwise(_name(digest, "latin", kind, attempt)))
    return drawn.otherwise(_reordered(f"{key}\u0001{attempt}", F.col("value")))


def _reorder(key: str, tweak: Column, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Where the pair (left, right) goes in a keyed reordering of all pairs below (lefts, rights).

    Each step adds to one half a number drawn from the other, which can be
    undone, so that no two pairs end up alike.
    """
    def drawn(step, other):
        digest = F.sha2(F.concat_ws("\u0001", F.lit(key), tweak, step.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def turn(state, step):
        moved = (state["left"] + drawn(step, state["right"])) % lefts
        return F.struct(moved.alias("left"), ((state["right"] + drawn(-step, moved)) % rights).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(1, 5)]), start, turn)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _reordered(key: str, value: Column) -> Column:
    """Where number ``value``, of column ``kind``, goes in a keyed reordering of all numbers of its format.

    The first digit, or the first part of an address, stays.  A card that
    passes the Luhn check gets one that does.
    """
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    address = _reorder(key, F.concat(F.lit("ip"), octets[0].cast("string")), octets[1], octets[2] * 256 + octets[3], F.lit(256), F.lit(65536))
    address = _with(address, lambda a: F.concat_ws(".", octets[0].cast("string"), a["left"].cast("string"), F.floor(a["right"] / 256).cast("string"), (a["right"] % 256).cast("string")))

    card = F.col("kind") == "card"
    size = F.length(value) - F.when(card, 2).otherwise(1)
    half = F.floor(size / 2).cast("int")
    body = F.substr(value, F.lit(2), size)
    tweak = F.concat("kind", F.left(value, F.lit(1)), size.cast("string"))
    places = [F.pow(F.lit(10), n).cast("long") for n in (half, size - half)]
    moved = _reorder(key, tweak, F.left(F.concat(F.lit("0"), body), half + 1), F.right(body, size - half), *places)
    number = _with(moved, lambda m: F.concat(F.left(value, F.lit(1)), F.right(F.lpad(m["left"].cast("string"), 20, "0"), half), F.right(F.lpad(m["right"].cast("string"), 20, "0"), size - half)))
    off = F.right(value, F.lit(1)).cast("int") + 10 - _luhn_digit(F.left(value, F.length(value) - 1)).cast("int")
    checked = _with(number, lambda x: F.concat(x, F.when(card, ((_luhn_digit(x).cast("int") + off) % 10).cast("string")).otherwise("")))
    return F.when(F.col("kind") == "ip", address).otherwise(checked)


def _entities(found: Column) -> Column:
    """(kind, value) parts of one found string, such that equal values mean the same entity.

    Phone and card numbers are their digits, emails lower case; a person is a
    given name with a gender and a surname, so "Mrs Ann Lee" and "Mrs Lee" agree.
    A number after a card of 16 digits is part of it only if the Luhn check says
    so; other long numbers that fail the check are no entities.
    """
    def part(kind, value):
        return F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"), value.alias("value"))

    digits, names = F.regexp_replace(found, r"\D", ""), F.split(found, " ")
    valid = _luhn_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))
    given = F.when(found.rlike(_FEMALE), "female").otherwise("male")
    return (
        F.when(found.contains("@"), F.array(part("email", F.lower(found))))
        .when(found.rlike(_IP), F.array(part("ip", found)))
        .when(found.rlike(r"^\d") & (F.length(digits) >= 13) & (valid | (F.length(digits) == 16)), F.array(part("card", digits)))
        .when(found.rlike(r"^\d{4}(?:[ -]?\d{4}){3}[ -]"), F.array(part("card", F.left(digits, F.lit(16)))))
        .when(found.rlike(r"^\d") & (F.length(digits) >= 13), F.array().cast("array<struct<kind:string,value:string>>"))
        .when(found.rlike(r"^[+(\d]"), F.array(part("phone", digits)))
        .when(F.size(names) == 3, F.array(part(given, F.element_at(names, 2)), part("surname", F.element_at(names, 3))))
        .otherwise(F.array(part("surname", F.element_at(names, -1))))
    )


def _render(found: Column, names: Column) -> Column:
    """The found string with its entities' surrogates in place: digits by digits, words by words."""
    def put(state, c):
        digit = c.rlike(r"\d")
        return F.struct(
            F.concat(state["out"], F.when(digit & (state["at"] <= F.length(names[0])), F.substr(names[0], state["at"], F.lit(1))).otherwise(c)).alias("out"),
            (state["at"] + digit.cast("int")).alias("at"),
        )

    numbers = F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])
    return (
        F.when(found.contains("@") | found.rlike(_IP), names[0])
        .when(found.rlike(r"^[+(\d]"), numbers)
        .otherwise(F.concat_ws(" ", F.element_at(F.split(found, " "), 1), F.array_join(names, " ")))
    )


def choose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value) rows, no two of a kind alike.

    Every entity draws a surrogate from the key.  One that equals a real value,
    or that another entity holds, is drawn again, until none collides.  The
    draws are the same for the same entities and key.

    Words have room without end, but real numbers may fill most of their
    format.  Each draw of numbers is a reordering of the whole format, so what
    still collides after ``NUMBER_DRAWS`` takes its first draw: another real
    number (rarely its own), which is nobody else's surrogate.
    """
    real = saved(entities.distinct(), "entities")
    taken = real.select("kind", F.col("value").alias("surrogate"))
    numeric = F.col("kind").isin("ip", "card", "phone")
    done, pending = taken.limit(0).select("kind", F.col("surrogate").alias("value"), "surrogate"), real
    for attempt in count():
        if attempt == NUMBER_DRAWS:
            done = done.unionByName(saved(pending.where(numeric).withColumn("surrogate", _draw(key, 0)), "surrogates"))
            pending = pending.where(~numeric)
        drawn = pending.withColumn("surrogate", _draw(key, attempt))
        free = drawn.join(taken.unionByName(done.select("kind", "surrogate")), ["kind", "surrogate"], "left_anti")
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value"))
        won = saved(free.withColumn("_at", first).where("_at = 1").select("kind", "value", "surrogate"), "surrogates")
        done = done.unionByName(won)
        pending = saved(pending.join(won, ["kind", "value"], "left_anti"), "entities-left")
        if pending.isEmpty():
            return done


def _later_mentions(gap: Column, people: Column) -> Column:
    """``gap`` with the names of ``people`` replaced where they stand as words of their own."""
    def put(text, name):
        return F.regexp_replace(text, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), name["value"], F.lit(r"(?![\p{L}\p{N}])")), name["surrogate"])

    return F.when(F.size(people) > 0, F.aggregate(people, gap, put)).otherwise(gap)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with each email, IP address, card and phone number and titled name replaced.

    The same entity gets the same surrogate everywhere, different entities get
    different ones, and kind, gender, script and number format stay.  Cards have
    16 digits, or 13 to 19 that pass the Luhn check; their surrogates pass it.
    Phone numbers have a plus sign, a bracketed area code or national grouping.
    A name found with its title is also replaced where the text gives it alone.
    All other characters, and texts without personal data, stay as they are;
    null stays null.  Who lacks the key cannot link surrogates to entities.

    Only texts with personal data are shuffled.  They are keyed by their digest,
    so that copies share the work and null or repeated ids do no harm.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"({_ANY})"), F.lit(1))
    given, docs = docs.columns, apart(docs, "_found", "_key", "_new", "_people")
    clean = docs.where(F.col(text).isNull() | ~F.col(text).rlike(_ANY))
    private = docs.where(F.col(text).rlike(_ANY)).withColumns({"_found": found, "_key": F.sha2(text, 256)})
    in_texts = saved(private.select("_key", F.explode(F.array_distinct("_found")).alias("found")).distinct(), "personal-strings")
    strings = in_texts.select("found").distinct()
    parts = strings.select("found", F.posexplode(_entities(F.col("found"))).alias("at", "entity")).select("found", "at", "entity.*")
    names = choose_surrogates(parts.select("kind", "value"), key)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"])
    person = F.when(F.col("kind").isin("female", "male", "surname"), F.struct("value", "surrogate"))
    rendered = parts.join(names, ["kind", "value"]).groupBy("found").agg(ordered.alias("names"), F.collect_list(person).alias("people"))
    rendered = rendered.select("found", _render(F.col("found"), F.col("names")).alias("new"), "people")
    rendered = saved(rendered, "personal-replacements")
    by_text = in_texts.join(rendered, "found").groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("_new"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("people")))).alias("_people"),
    )
    by_text = saved(by_text, "personal-texts")
    between = F.transform(F.split(text, _ANY, -1), lambda gap: _later_mentions(gap, F.col("_people")))
    changed = F.array_join(F.zip_with(between, F.transform("_found", lambda x: F.coalesce(F.element_at("_new", x), x)), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return clean.unionByName(private.join(by_text, "_key", "left").withColumn(text, changed).select(*docs.columns)).toDF(*given)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    They are drawn from the secret ``revspark.surrogate.key``.  Without one,
    each run draws its own key and forgets it: surrogates then agree within
    the run only.
    """
    key = spark.conf.get("revspark.surrogate.key", None) or secrets.token_hex(32)
    return replace_personal_data(documents(spark, data_dir), key)
