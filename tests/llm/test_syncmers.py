"""Syncmers against a plain reading of their definition, and likeness of edited texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_rows import documents, words
from ratecast.llm import syncmers as S


def test_chosen_substrings_have_their_smallest_part_at_an_edge():
    text = words(200)
    _, chosen = S.syncmers(text)

    def part_hash(at: int) -> int:
        value = 0
        for letter in text[at : at + S.S]:
            value = (value * int(S._STEP) + ord(letter)) % (1 << 64)
        return int(S._mixed(np.array([value], np.uint64))[0])

    hashes = [part_hash(at) for at in range(len(text) - S.S + 1)]
    inner = S.K - S.S
    expected = [at for at in range(len(text) - S.K + 1) if min(hashes[at : at + inner + 1]) in (hashes[at], hashes[at + inner])]
    assert chosen.tolist() == expected
    moved = S.syncmers("xyz" + text)[1]
    assert [at - 3 for at in moved.tolist() if at >= 3] == expected


def test_long_texts_are_read_whole(monkeypatch):
    text = words(4000)
    whole = S.fingerprint_text(text)
    monkeypatch.setattr(S, "BLOCK", 1000)
    assert S.fingerprint_text(text) == whole


def test_likeness_falls_with_edits():
    text, other = words(600), words(600, 5)
    mark = S.fingerprint_text(text)
    cuts = [int(len(text) * share) for share in (1, 0.9, 0.6, 0.2, 0)]
    near = [S.likeness(mark, S.fingerprint_text((text[:cut] + other[cut:])[: len(text)])) for cut in cuts]
    assert near[0] == 1 and near == sorted(near, reverse=True)
    assert near[1] == pytest.approx(0.9 / 1.1, abs=0.15)


def test_columns_and_odd_texts(spark):
    docs = documents(spark, [None, "", "a", "ab", "ab", "ß" * 40])
    marks = docs.select("doc_id", S.fingerprint(F.col("text")).alias("mark"))
    rows = {r["doc_id"]: r["mark"] for r in marks.collect()}
    assert rows[0] == rows[1] == "" and rows[3] == rows[4] != rows[2]
    same = marks.select(S.fingerprint_likeness(F.col("mark"), F.col("mark")).alias("x"), S.fingerprint_likeness(F.col("mark"), F.lit(None).cast("string")).alias("y"))
    assert {(r["x"], r["y"]) for r in same.collect()} == {(1.0, 1.0), (1.0, 0.0)}
