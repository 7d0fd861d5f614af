"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from odd_rows import documents
from ratecast.llm import spellings


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter lies between two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(counts: dict, times: int) -> dict:
    forms, found = {}, {}
    for word, n in counts.items():
        others = [(-counts[x], x) for x in counts if near(word, x)]
        best = min(others, default=None)
        if best and -best[0] >= times * n:
            forms[word] = best[1]
        found[word] = (forms.get(word), n, len(others), counts.get(forms.get(word)))
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        found[word] = (found[word][0], root, *found[word][1:])
    return found


@pytest.mark.parametrize("blocks", [1 << 22, 60])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, blocks):
    """Also with a filter far too small for the words: it only lets more through."""
    monkeypatch.setattr(spellings, "MOST_BLOCKS", blocks)
    rng = random.Random(5)
    counts: dict = {"aaaaaaa": 5000, "aaaaaa": 400, "aaaaa": 30, "aaaa": 2, "b": 3, "bc": 40, "é" * 60: 9, "é" * 59: 99, "x" * 5000: 2}
    for _ in range(250):
        word = "".join(rng.choice("abcdéÿ×") for _ in range(rng.randint(5, 9)))
        counts[word] = rng.choice([2, 3, 40, 40, 900])
        for _ in range(3):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "a", "ÿ" + word[at]]) + word[at + 1 :]] = rng.choice([2, 2, 4, 400])
    frame = spark.createDataFrame([(*x, "x") for x in counts.items()], "word string, n long, form string").repartition(4)
    rows = spellings.spelling_variants(frame, 10).collect()
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    expected = brute_force(counts, 10)
    assert len(rows) == len(expected)
    assert got == expected
    assert got["aaaa"][:2] == ("aaaaa", "aaaaaaa")


def test_words_of_odd_texts(spark):
    texts = [None, "", "Harbor HARBOR harbor's éÉ", "x" * 100_000, "x" * 100_000, "12 harbor-bell", "lantern"]
    words = documents(spark, texts).select(F.explode(spellings.letter_runs(F.col("text"))).alias("word"))
    counted = {r["word"]: r["n"] for r in spellings.word_counts(words, 2, 1).collect()}
    assert counted == {"harbor": 4, "éÉ": 1, "x" * 100_000: 2, "bell": 1, "lantern": 1}
    assert {r["word"] for r in spellings.word_counts(words).collect()} == {"x" * 100_000}
    empty = spark.createDataFrame([(None, 3), ("", 4)], "word string, n long")
    assert spellings.spelling_variants(empty).count() == 0
