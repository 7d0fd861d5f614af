"""Fingerprint documents by closed syncmers, and compare fingerprints by matching anchors.

Of all substrings of ``K`` characters those are chosen whose smallest inner substring of
``S`` characters lies at their start or end. The choice looks at nothing outside the
substring, so an edit only changes anchors that it touches. A fingerprint keeps the
anchors with the smallest hashes in the order in which they stand in the text; anchors of
two documents only match in the same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of an anchor and of its inner substrings.
K, S = 10, 4
#: Anchors that a fingerprint keeps, and hexadecimal digits of each.
ANCHORS, DIGITS = 128, 6
BLOCK = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _wider(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of substrings, each made of one in ``left`` and the one in ``right`` behind it."""
    return left[: len(right)] * np.uint64(pow(int(_STEP), width, 1 << 64)) + right


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers in a text of at least K characters."""
    one = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    two = _wider(one, one[1:], 1)
    four = _wider(two, two[2:], 2)
    eight = _wider(four, four[4:], 4)
    whole = _wider(eight, two[8:], 2)
    inner = _mixed(four)
    window = K - S + 1
    pairs = np.minimum(inner[:-1], inner[1:])
    fours = np.minimum(pairs[:-2], pairs[2:])
    smallest = np.minimum(fours[: len(whole)], fours[window - 4 : window - 4 + len(whole)])
    chosen = np.flatnonzero((inner[: len(whole)] == smallest) | (inner[window - 1 :] == smallest))
    return _mixed(whole[chosen]) >> np.uint64(64 - 4 * DIGITS), chosen


def fingerprint_text(text: str | None) -> str:
    """The fingerprint of a whole text, in hexadecimal digits.

    A text that has no anchor, as it is too short, is one anchor itself; the fingerprint of
    a null or empty text is empty.
    """
    if not text:
        return ""
    hashes, places = np.empty(0, np.uint64), np.empty(0, np.int64)
    for at in range(0, max(1, len(text) - K + 1), BLOCK):
        part = text[at : at + BLOCK + K - 1]
        if len(part) < K:
            part = part.ljust(K, "\0")
        found, position = syncmers(part)
        hashes, first = np.unique(np.concatenate([hashes, found]), return_index=True)
        places = np.concatenate([places, position + at])[first][:ANCHORS]
        hashes = hashes[:ANCHORS]
    if not len(hashes):
        padded = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        powers = np.cumprod(np.full(len(padded), _STEP))
        hashes, places = _mixed((padded * powers).sum(keepdims=True)) >> np.uint64(64 - 4 * DIGITS), np.zeros(1, int)
    return "".join([f"{x:0{DIGITS}x}" for x in hashes[np.argsort(places, kind="stable")].tolist()])


def likeness(a: str, b: str) -> float:
    """Share of the anchors of two documents that both have, in the same order: 0 to 1.

    Only the smallest hashes of both together are compared, as a fingerprint says nothing
    about larger ones.
    """
    if a == b:
        return 1.0
    first = {a[at : at + DIGITS]: at for at in range(0, len(a), DIGITS)}
    second = {b[at : at + DIGITS]: at for at in range(0, len(b), DIGITS)}
    known = sorted(first.keys() | second.keys())[:ANCHORS]
    matches = sorted((first[x], second[x]) for x in known if x in first and x in second)
    ends: list[int] = []  # the smallest end of a chain of each length
    for _, place in matches:
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends) / len(known)


def fingerprint(text: Column) -> Column:
    """``fingerprint_text`` of a text column."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint_text, na_action=None), "string")(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """``likeness`` of two fingerprint columns; a null one counts as empty."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x or "", y or "") for x, y in zip(left, right)], dtype="float64")

    return compared(a, b)
