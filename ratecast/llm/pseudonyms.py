"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A Feistel network permutes the digits and letters of a value under a key. Different values
get different pseudonyms and equal values get equal ones in every document, so records
stay linked, and whoever holds the key can undo it. What makes a value valid is kept: card
numbers keep a right check digit, IPv4 addresses and dates stay real ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days that dates are permuted within: blocks of 270 * 270 days, about 200 years, from 1900 on.
DATE_SIDE = 270
FIRST_DAY = "1900-01-01"

#: What may be a personal value. Only valid ones are replaced. Repeated groups have a greatest
#: number, as each repetition takes up stack; a domain name has no more than 127 labels.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,126}[\p{L}]{2,63}+",
    "ipv4": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![./-]?\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!-?\d)",
}
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{2}\.": "dd.MM.yyyy", r"^\d{2}/": "MM/dd/yyyy"}
DAY_FIRST = "dd/MM/yyyy"
#: Moves after which practically every value has met one of its own sort; that takes two or three on average.
MOST_MOVES = 60


def _any_value() -> str:
    """One pattern for all kinds, with the groups numbered through."""
    found, groups = [], 0
    for pattern in PATTERNS.values():
        for number in (2, 1):
            pattern = pattern.replace(f"\\{number}", f"\\{number + groups}")
        found.append(f"(?:{pattern})")
        groups += pattern.count("([")
    return "|".join(found)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def feistel(symbols: Column, bases: Column, key: str, kind: str) -> Column:
    """Permute an array of numbers, each below its base, under ``key``.

    In turns, one half is moved by a keyed hash of the other half, so every round, and the
    whole, can be undone.
    """
    half = F.floor(F.size(symbols) / 2).cast("int")

    def step(now: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        other = F.when(first, F.slice(now, half + 1, F.size(now))).otherwise(F.slice(now, F.lit(1), half))
        hashed = F.sha2(F.concat_ws(",", F.lit(key), F.lit(kind), F.size(now), turn, F.array_join(other.cast("array<string>"), ".")), 256)

        def moved(digest: Column) -> Column:
            def move(value: Column, at: Column) -> Column:
                shift = F.conv(F.substring(digest, at % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
                return F.when((at < half) == first, (value + shift) % F.get(bases, at)).otherwise(value)

            return F.transform(now, move)

        return _let(hashed, moved)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, step)


def _permuted_characters(value: Column, key: str, kind: str) -> Column:
    """Permute the ASCII digits and letters of a text; all else, and cases, stay in place."""
    characters = F.regexp_extract_all(value, F.lit("[0-9A-Za-z]"), F.lit(0))
    symbols = F.transform(characters, lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(F.lower(c)) - 97))
    bases = F.transform(characters, lambda c: F.when(c <= "9", F.lit(10)).otherwise(F.lit(26)))

    def rebuilt(new: Column) -> Column:
        def put(done: Column, old: Column) -> Column:
            number = F.get(new, done["used"])
            letter = F.char(number + F.when(old <= "Z", F.lit(65)).otherwise(F.lit(97)))
            sign = F.when(old.rlike("^[0-9]$"), number.cast("string")).otherwise(letter)
            changes = old.rlike("^[0-9A-Za-z]$")
            return F.struct(
                F.concat(done["text"], F.when(changes, sign).otherwise(old)).alias("text"),
                (done["used"] + changes.cast("int")).alias("used"),
            )

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
        return F.aggregate(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), start, put, lambda done: done["text"])

    return _let(feistel(symbols, bases, key, kind), rebuilt)


def luhn_sum(number: Column) -> Column:
    """Sum of a number's digits by Luhn's rule, in which every second one from the right is doubled."""
    digits = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0))
    worth = F.transform(digits, lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d)


def _card(value: Column, key: str) -> Column:
    """Card numbers with a right check digit get a pseudonym that has one too."""
    length = F.length(value)
    body = _permuted_characters(F.substring(value, F.lit(1), length - 1), key, "card")
    renewed = _let(body, lambda new: F.concat(new, ((10 - luhn_sum(F.concat(new, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(value) % 10 == 0, renewed)


def _ipv4(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    new = feistel(parts, F.array(*[F.lit(256)] * 4), key, "ipv4")
    return F.when(F.forall(parts, lambda part: part < 256), F.array_join(new.cast("array<string>"), "."))


def _moved_date(date: Column, key: str) -> Column:
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    place = F.pmod(day, F.lit(DATE_SIDE**2))
    halves = F.array(F.floor(place / DATE_SIDE).cast("int"), place % DATE_SIDE)
    moved = feistel(halves, F.array(F.lit(DATE_SIDE), F.lit(DATE_SIDE)), key, "date")
    back = _let(moved, lambda x: F.element_at(x, 1) * DATE_SIDE + F.element_at(x, 2))
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day - place + back)


def _walked(value: Column, move: Callable[[Column], Column], fits: Callable[[Column], Column]) -> Column:
    """Move a value until it ``fits``. Among fitting values this is a permutation again."""

    def move_on(now: Column, turn: Column) -> Column:
        return F.when((turn > 0) & fits(now), now).otherwise(move(now))

    return F.aggregate(F.sequence(F.lit(0), F.lit(MOST_MOVES)), value, move_on)


def _date(value: Column, key: str) -> Column:
    """Dates with slashes are read month first, and day first where that is no date.

    A date after the 12th gets a pseudonym after the 12th, and others one up to the 12th. So
    each spelling can be read back in its own way, and all spellings of a date stay linked.
    """
    new = F.lit(None).cast("string")
    for start, form in ((r"^\d{2}/", DAY_FIRST), *DATE_FORMATS.items()):
        date = F.try_to_date(value, form)
        late = F.dayofmonth(date) > 12
        walked = _walked(date, lambda x: _moved_date(x, key), lambda x: (F.dayofmonth(x) > 12) == late)
        new = F.when(value.rlike(start) & date.isNotNull(), F.date_format(walked, form)).otherwise(new)
    return new


def _social(value: Column, key: str) -> Column:
    return _walked(value, lambda x: _permuted_characters(x, key, "social"), lambda x: x.rlike(f"^{PATTERNS['social']}$"))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _permuted_characters(rest, key, "phone"))


def _email(value: Column, key: str) -> Column:
    """All of an address but its top-level domain."""
    top = F.regexp_extract(value, r"\.[^.]*$", 0)
    return F.concat(_permuted_characters(F.substring(value, F.lit(1), F.length(value) - F.length(top)), key, "email"), top)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or null if it isn't valid."""
    kinds = {
        "email": _email(value, key),
        "ipv4": _ipv4(value, key),
        "date": _date(value, key),
        "card": _card(value, key),
        "phone": _phone(value, key),
        "social": _social(value, key),
    }
    choices = [(value.rlike(f"^(?:{PATTERNS[kind]})$"), new) for kind, new in kinds.items()]
    return reduce(lambda rest, choice: F.when(*choice).otherwise(rest), reversed(choices), F.lit(None).cast("string"))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The rows of ``documents`` as struct ``row``, with the new ``text`` and how many values were ``replaced``.

    Whole texts are searched. A null text stays null; nulls and repeats elsewhere don't
    matter. The same key gives the same pseudonyms in every run.
    """
    text, pattern = F.col("row.text"), _any_value()
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    new = F.transform("found", lambda value: pseudonym(value, key))
    between = F.split(text, pattern, -1)
    joined = F.array_join(
        F.transform(between, lambda part, at: F.concat(part, F.coalesce(F.get("new", at), F.get("found", at), F.lit("")))), ""
    )
    return (
        documents.select(F.struct("*").alias("row"))
        .withColumn("found", found)
        .withColumn("new", F.when(F.size("found") > 0, new))
        .select(
            "row",
            F.when(F.col("new").isNull(), text).otherwise(joined).alias("text"),
            F.coalesce(F.size(F.array_compact("new")), F.lit(0)).cast("long").alias("replaced"),
        )
    )
