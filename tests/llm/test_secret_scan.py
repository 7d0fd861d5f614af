"""Secrets in text. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from odd_rows import documents, words
from ratecast.llm.secret_scan import NEVER, TagModel, fit_secret_tags, pattern_spans, secret_spans


def found(text: str) -> list[tuple[str, int]]:
    return [(text[start:end], kind) for start, end, kind in pattern_spans(text)]


def test_patterns():
    assert found("Password: 'abc123' x") == [("Password: 'abc123", 0)]
    assert found("api_key=short api-key=longenough") == []
    assert found("secret=token: abcdefgh") == []  # the first match takes the second keyword
    assert found("ſecret=abcdefgh é token = \"0123abcd\"") == [('token = "0123abcd', 0)]
    assert found("xAKIA" + "A1" * 8 + "b AKIA" + "Z" * 15) == [("AKIA" + "A1" * 8, 1)]
    assert found("g" + "0a" * 12 + "g " + "f" * 23) == [("0a" * 12, 2)]
    key = "ab12" * 8
    assert found(f"token={key}") == [(f"token={key}", 0), (key, 2)]


def samples(spark):
    rng = random.Random(4)
    texts = []
    for at in range(300):
        value = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP0123456789") for _ in range(36))
        number = rng.randint(10**15, 10**16)
        middle = [f'token = "{value}"', f"call {number} or 10.20.30.{at}", "nothing"][at % 3]
        texts.append(f"{words(30, at)} {middle} {words(20, at)}")
    return documents(spark, texts)


def test_learnt_tags_find_secrets_without_a_keyword(spark):
    model = fit_secret_tags(samples(spark))
    secret = "ghp_" + "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG"
    text = f"quiet harbor key {secret} stone 1234567890123456 at 10.20.30.40"
    assert [text[a:b] for a, b, _ in model.spans(text)] == [secret]
    rows = documents(spark, [text, f"token={secret}", None, "", words(40_000), words(50)])
    spans = {r["doc_id"]: r["s"] for r in rows.select("doc_id", secret_spans(F.col("text"), model).alias("s")).collect()}
    assert [(x["start"], x["end"], x["kind"]) for x in spans[0]] == [(text.index(secret), text.index(secret) + len(secret), "tagged")]
    assert [x["kind"] for x in spans[1]] == ["assign"]
    assert all(spans[at] == [] for at in (2, 3, 4, 5))


def test_rare_secrets_are_learnt_from(spark):
    texts = [words(20, at) for at in range(200)]
    for at in (70, 140):
        texts[at] += " token=aB3dE5gH7jK9mN1pQ3sT5"
    assert fit_secret_tags(documents(spark, texts), most=3) is not None


def test_every_token_can_be_a_secret(spark):
    model = fit_secret_tags(samples(spark))
    for secret in ("kQzWvXbTnMpLrJhGfDsYcRtPqZxKwVbN", "aB3$dE5#gH7!jK9mN1&pQ3sT5vW7yZ9bC1dE"):
        text = f'quiet harbor "{secret}" stone winter'
        assert [text[a:b] for a, b, _ in model.spans(text)] == [secret]


def test_skipping_keeps_the_likeliest_tags():
    rng = np.random.default_rng(3)
    skipped = 0
    for _ in range(300):
        model = TagModel(np.zeros((1, 3)), rng.normal(size=(3, 3)) + NEVER)
        emitted = rng.normal(size=(40, 3)) * 4
        skipped += model.surely_outside(emitted).sum()
        assert model.decode(emitted).tolist() == model.best_tags(emitted)
    assert skipped > 500


def test_nothing_to_learn_from(spark):
    assert fit_secret_tags(documents(spark, ["quiet harbor 12345678", None, (None, "token=abcdefgh1")])) is None
    assert fit_secret_tags(documents(spark, [])) is None


def test_decoding_part_by_part_equals_the_whole(spark):
    model = fit_secret_tags(samples(spark))
    parts = ["a1b2c3d4e5", "plain", '"f6g7h8i9j0"', "k1l2m3n4o5", "word"] * 30
    whole = " ".join(parts)
    tokens = {m.span() for m in re.finditer("[a-z0-9]{10}", whole)}
    assert {(a, b) for a, b, _ in model.spans(whole)} <= {(a, d) for a, _ in tokens for _, d in tokens if a < d}
