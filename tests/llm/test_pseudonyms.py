"""Pseudonyms keep formats, validity and links. All personal values are made up for the tests."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from odd_rows import documents, words
from ratecast.llm.pseudonyms import feistel, pseudonymise


def luhn(number: str) -> bool:
    digits = [int(x) for x in re.sub("[^0-9]", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(0, 70).select(F.array((F.col("id") / 10).cast("int"), (F.col("id") % 10).cast("int")).alias("x"))
    moved = pairs.select(feistel(F.col("x"), F.array(F.lit(7), F.lit(10)), "key", "kind").alias("y")).collect()
    assert sorted(tuple(r["y"]) for r in moved) == [(a, b) for a in range(7) for b in range(10)]


def test_formats_and_links(spark):
    shapes = {
        "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
        "378282246310005": r"\d{15}",
        "+1 (212) 555-0123": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "123-45-6789": r"\d{3}-\d{2}-\d{4}",
        "192.168.10.254": r"\d+\.\d+\.\d+\.\d+",
        "1984-02-29": r"\d{4}-\d{2}-\d{2}",
        "31.12.1999": r"\d{2}\.\d{2}\.\d{4}",
        "Anna.b7@Mail3.example.com": r"[A-Z][a-z]{3}\.[a-z]\d@[A-Z][a-z]{3}\d\.[a-z]{7}\.com",
    }
    texts = [f"Älso {value}, then" for value in shapes] + [f"({value}) again {value}" for value in shapes]
    rows = {r["row"]["doc_id"]: r for r in pseudonymise(documents(spark, texts), "key").collect()}
    for at, (value, shape) in enumerate(shapes.items()):
        new = re.fullmatch(f"Älso ({shape}), then", rows[at]["text"])[1]
        assert new != value
        assert rows[at + len(shapes)]["text"] == f"({new}) again {new}"
        assert (rows[at]["replaced"], rows[at + len(shapes)]["replaced"]) == (1, 2)
        if at < 2:
            assert luhn(new)
        if value == "192.168.10.254":
            assert all(int(x) < 256 for x in new.split("."))
        if value == "1984-02-29":
            date.fromisoformat(new)
    other = pseudonymise(documents(spark, texts[:1]), "other key").first()["text"]
    assert other != rows[0]["text"]


def test_dates_with_the_day_first(spark):
    values = [f"{day}/{month:02}/1980" for day in range(13, 29) for month in range(1, 13)]
    rows = pseudonymise(documents(spark, [f"le {value}." for value in values] + ["31/02/1980"]), "key").collect()
    new = {r["row"]["doc_id"]: r["text"] for r in rows}
    assert new.pop(len(values)) == "31/02/1980"
    assert len(set(new.values())) == len(values)
    for at, text in new.items():
        day, month, year = map(int, re.fullmatch(r"le (\d\d)/(\d\d)/(\d{4})\.", text).groups())
        assert date(year, month, day) and day > 12 and text != f"le {values[at]}."


def test_all_spellings_of_a_date_stay_linked(spark):
    days = [date(1980 + n % 30, 1 + n % 12, 1 + n % 28) for n in range(120)]
    forms = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    texts = [" ".join([day.strftime(form) for form in forms] + [day.strftime("%d/%m/%Y")] * (day.day > 12)) for day in days]
    rows = {r["row"]["doc_id"]: r["text"].split() for r in pseudonymise(documents(spark, texts), "key").collect()}
    new = []
    for at, day in enumerate(days):
        new.append(date.fromisoformat(rows[at][0]))
        assert rows[at] == [new[-1].strftime(form) for form in forms] + [new[-1].strftime("%d/%m/%Y")] * (day.day > 12)
    assert len(set(new)) == len(set(days)) and (new[0].day > 12) == (days[0].day > 12)


def test_social_security_numbers_stay_valid(spark):
    values = [f"{100 + 7 * n % 799:03}-{1 + n % 99:02}-{1 + n * 37 % 9999:04}" for n in range(1500)]
    values = [x for x in values if not x.startswith("666")]
    new = pseudonymise(documents(spark, [" ".join(values)]), "key").first()["text"].split(" ")
    assert len(set(new)) == len(set(values)) and not set(new) & {"000-00-0000"}
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new)


def test_very_long_addresses(spark):
    texts = ["a@" + "b." * 50_000, "a@" + "bb." * 50_000, "a@b.example.com" * 20_000, "a@b@" * 50_000, "1.1." * 50_000]
    assert pseudonymise(documents(spark, texts), "key").count() == len(texts)
    assert pseudonymise(documents(spark, [texts[0]]), "key").first()["text"] == texts[0]


def test_other_text_stays(spark):
    texts = [None, "", words(50_000), "4111 1111 1111 1112 version 4.0. 300.1.1.1 on 2023-02-30 in 1999, 12345", "a@b", "\n@ 7 $1 \\1", (4, "a@b")]
    rows = pseudonymise(documents(spark, texts), "key").collect()
    assert all(r["text"] == r["row"]["text"] and r["replaced"] == 0 for r in rows)
    assert pseudonymise(documents(spark, []), "key").count() == 0
