"""Find secrets in text: fixed patterns, and a conditional random field that adds to them.

The patterns catch assignments, access keys and long hexadecimal strings. What they mark in
a bounded sample of documents, half of it chosen among those with a match, teaches a linear-chain conditional random field, which tags
every token of every document as begin, inside or outside of a secret by its shape, the
words beside it and traits of the whole document. It also finds secrets that have no
fixed form. Spans of the patterns always stay; decoded spans that touch none are added.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that the random field is fitted on, at most: so many with a match of the patterns, and so many of all.
SAMPLE_DOCUMENTS = 10_000
#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "tagged")

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Signs that part words. Runs of them are tokens too, so that every character but white space is in one.
SIGNS = r"\"'`()<>\[\]{},;:=|"
TOKEN = re.compile(rf"[^\s{SIGNS}]+(?:=+(?![^\s{SIGNS}]))?|[{SIGNS}]+")
SIGN = re.compile(f"[{SIGNS}]")
DIGIT = re.compile(r"[0-9]")

BEGIN, INSIDE, OUTSIDE = range(3)
WEIGHTS = 1 << 12
#: Tokens in a piece of text that the random field is fitted on.
PIECE = 12
#: Tokens whose scores a task remembers, at most.
REMEMBERED = 1 << 18


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every match of the fixed patterns, leftmost and apart within a kind."""
    spans = []
    data = text.encode().lower()
    if any(word in data for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], span[2]))


def hashed(*names: str) -> list[int]:
    return [crc32(name.encode(errors="replace")) % WEIGHTS for name in names]


def document_traits(text: str) -> list[int]:
    marks = text.count("=") + text.count("{") + text.count(";")
    return hashed(f"marks{min(3, int(math.log10(1 + marks * 1000 / (1 + len(text)))))}", f"key block{'-----BEGIN' in text}")


#: n * log2(n) for small n.
TIMES_LOG = [0.0, *(n * math.log2(n) for n in range(1, 256))]


def shape(token: str) -> tuple:
    """Length, turns between kinds of characters, entropy, digits, signs and cases of a token; many tokens share one."""
    length = len(token)
    counts = map(token.count, set(token))
    repeated = sum(map(TIMES_LOG.__getitem__, counts)) if length < len(TIMES_LOG) else sum(n * math.log2(n) for n in counts)
    entropy = int(2 * (math.log2(length) - repeated / length)) if length else 0
    if token.isalpha() and token.islower() and token.isascii():
        return min(12, length // 4), 0, entropy, False, False, "", False, True
    kinds = re.sub(r"[A-Z]+", "A", re.sub(r"[a-z]+", "a", re.sub(r"[0-9]+", "9", token)))
    turns = len(re.sub(r"[^Aa9]", "", kinds)) // 3
    signs = "".join(sorted(set(re.sub("[Aa9]", "", kinds)))) if token.isascii() else "other"
    return min(12, length // 4), min(6, turns), entropy, "9" in kinds, token.isdigit(), signs, "A" in kinds, "a" in kinds


@lru_cache(1 << 14)
def shape_traits(length: int, turns: int, entropy: int, digits: bool, number: bool, signs: str, upper: bool, lower: bool) -> list[int]:
    return hashed(
        "any", f"length{length}", f"turns{turns}", f"entropy{entropy}", f"digits{digits}{number}", f"signs{signs}", f"cases{upper}{lower}"
    )


def neighbour_traits(token: str) -> tuple[int, int, int]:
    """What a token is to the word before it, to the word behind it and to the next token."""
    word = token.rstrip("=").lower().encode(errors="replace")
    sign = token[-1:].encode() if SIGN.match(token) else b"-"
    return crc32(b"word behind " + word) % WEIGHTS, crc32(b"word before " + word) % WEIGHTS, crc32(b"sign before " + sign) % WEIGHTS


def neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the next word, the last word and the last token, for each token but the closing one.

    ``words`` tells words from signs. The closing token stands for both ends of the text.
    """
    places, end = np.arange(len(words)), len(words) - 1
    behind = np.minimum.accumulate(np.where(words, places, end)[::-1])[::-1][1:]
    before = np.maximum.accumulate(np.where(words, places, -1))[:-1]
    return behind, np.concatenate(([-1], before[:-1])), places[:-1] - 1


@dataclass(frozen=True)
class TagModel:
    """Weights of traits for each tag, and of each tag after another."""

    traits: np.ndarray
    after: np.ndarray

    def best_tags(self, emitted: np.ndarray, goes_on: bool = False) -> list[int]:
        """The likeliest tags of a chain that follows an outside token, by Viterbi's algorithm.

        ``goes_on`` tells that an outside token follows it, too.
        """
        best, back = emitted[0] + self.after[OUTSIDE], []
        for scores in emitted[1:]:
            ways = best[:, None] + self.after
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + scores
        tags = [int((best + self.after[:, OUTSIDE] * goes_on).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def surely_outside(self, emitted: np.ndarray) -> np.ndarray:
        """Tokens that are outside in the likeliest tags of the chain, whatever tags their neighbours have.

        There, another tag loses more by the token itself than it can gain by the tags before
        and behind it. If an inside tag follows, it would have to become a beginning.
        """
        after, sure = self.after, np.ones(len(emitted), bool)
        turned = np.append(emitted[1:, INSIDE] - emitted[1:, BEGIN], -np.inf) + (after[INSIDE] - after[BEGIN]).max()
        for tag in (BEGIN, INSIDE):
            gain_before = (after[:, tag] - after[:, OUTSIDE]).max()
            gain_behind = max(0.0, *(after[tag] - after[OUTSIDE])[[BEGIN, OUTSIDE]])
            gain_behind = np.maximum(gain_behind, turned + after[tag, INSIDE] - after[OUTSIDE, BEGIN])
            sure &= emitted[:, OUTSIDE] - emitted[:, tag] > gain_before + gain_behind + 1e-6
        return sure

    def decode(self, emitted: np.ndarray) -> np.ndarray:
        """The likeliest tags of a whole text; only stretches between sure tokens are searched."""
        tags = np.full(len(emitted), OUTSIDE)
        open_ends = np.diff(np.concatenate(([False], ~self.surely_outside(emitted), [False])).astype(np.int8))
        for start, end in zip(np.flatnonzero(open_ends == 1).tolist(), np.flatnonzero(open_ends == -1).tolist()):
            tags[start:end] = self.best_tags(emitted[start:end], goes_on=end < len(emitted))
        return tags

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, kind) of decoded secrets."""
        return Tagger(self).spans(text)


class Tagger(dict):
    """Decodes texts with a model. Maps the tokens seen so far to their places in ``seen``."""

    def __init__(self, model: TagModel):
        super().__init__()
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.shapes: dict[tuple, int] = {}
        self.shape_scores = np.zeros((0, 3))
        self.seen = array("i")  # for each token its shape, three traits for neighbours, and whether it is a word

    def __missing__(self, token: str) -> int:
        number = self[token] = len(self)
        form = shape(token)
        if form not in self.shapes:
            self.shapes[form] = len(self.shapes)
            self.shape_scores = np.vstack([self.shape_scores, self.model.traits[shape_traits(*form)].sum(axis=0)])
        self.seen.extend((self.shapes[form], *neighbour_traits(token), not SIGN.match(token)))
        return number

    def emitted(self, text: str) -> np.ndarray:
        """Score of each tag for each token of a text."""
        tokens = [*TOKEN.findall(text), ""]
        if len(self) > REMEMBERED:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        seen = np.frombuffer(self.seen, np.int32).reshape(-1, 5).take(numbers, axis=0)
        scores = self.shape_scores.take(seen[:-1, 0], axis=0)
        scores += self.model.traits[document_traits(text)].sum(axis=0)
        for kind, places in enumerate(neighbours(seen[:, 4] == 1), 1):
            scores += self.model.traits.take(seen[:, kind].take(places, mode="wrap"), axis=0)
        return scores

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, kind) of decoded secrets."""
        tags = self.model.decode(self.emitted(text))
        found: list[tuple[int, int, int]] = []
        if (tags == OUTSIDE).all():
            return found
        for token, tag in zip(TOKEN.finditer(text), tags.tolist()):
            if tag == BEGIN:
                found.append((*token.span(), 3))
            elif tag == INSIDE:
                found[-1] = (found[-1][0], token.end(), 3)
        return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


#: An inside tag can't follow an outside one.
NEVER = np.array([[0.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, -1e4, 0.0]])


def fit_tags(chains: list[tuple[np.ndarray, np.ndarray]], steps: int = 80, rate: float = 0.3, penalty: float = 1.0) -> TagModel:
    """Fit on (traits, tags) of chains by the gradient of the likelihood, with adaptive steps.

    The penalty counts once for all chains, so a few secrets among many chains are learnt, too.
    """
    traits, after = np.zeros((WEIGHTS, 3)), np.zeros((3, 3))
    seen_traits, seen_after = np.full_like(traits, 1e-8), np.full_like(after, 1e-8)
    by_length: dict[int, list] = {}
    for rows, tags in chains:
        by_length.setdefault(len(tags), []).append((rows, tags))
    groups = [(np.array([r for r, _ in group]), np.array([t for _, t in group])) for group in by_length.values()]
    total = max(1, len(chains))
    for _ in range(steps):
        slope, slope_after = -penalty / total * traits, -penalty / total * after
        links = after + NEVER
        for rows, tags in groups:
            emitted = traits[rows].sum(axis=2)
            length = tags.shape[1]
            ahead = [emitted[:, 0] + links[OUTSIDE]]
            for at in range(1, length):
                ahead.append(_log_sum(ahead[-1][:, :, None] + links, 1) + emitted[:, at])
            behind = [np.zeros_like(ahead[0])]
            for at in range(length - 1, 0, -1):
                behind.append(_log_sum(links + (emitted[:, at] + behind[-1])[:, None, :], 2))
            behind.reverse()
            whole = _log_sum(ahead[-1], 1)
            for at in range(length):
                wrong = np.eye(3)[tags[:, at]] - np.exp(ahead[at] + behind[at] - whole[:, None])
                for tag in range(3):
                    shares = np.repeat(wrong[:, tag] / total, rows.shape[2])
                    slope[:, tag] += np.bincount(rows[:, at].ravel(), shares, WEIGHTS)
                if at:
                    both = ahead[at - 1][:, :, None] + links + (emitted[:, at] + behind[at])[:, None, :]
                    expected = np.exp(both - whole[:, None, None]).sum(axis=0)
                    np.add.at(expected, (tags[:, at - 1], tags[:, at]), -1.0)
                    slope_after -= expected / total
                else:
                    slope_after[OUTSIDE] += wrong.sum(axis=0) / total
        seen_traits += slope**2
        seen_after += slope_after**2
        traits += rate * slope / np.sqrt(seen_traits)
        after += rate * slope_after / np.sqrt(seen_after)
    return TagModel(traits, after + NEVER)


def marked_tags(text: str) -> list[int]:
    """The tag of each token by the fixed patterns; of an assignment, only the value is secret."""
    marked: list[tuple[int, int]] = []
    for start, end, kind in pattern_spans(text):
        marked.append(ASSIGN.match(text, start).span(2) if kind == 0 else (start, end))
    marked.sort(reverse=True)
    tags, last = [], None
    for token in TOKEN.finditer(text):
        while marked and marked[-1][1] <= token.start():
            marked.pop()
        inside = bool(marked) and marked[-1][0] < token.end()
        tags.append(OUTSIDE if not inside else INSIDE if marked[-1] == last else BEGIN)
        last = marked[-1] if inside else None
    return tags


def labelled_pieces(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Traits and tags of some pieces of a text: two with secrets, one with other digits and one without, at most."""
    tokens = [*TOKEN.findall(text), ""]
    tags = np.array(marked_tags(text), np.int16)
    places = neighbours(np.array([not SIGN.match(token) for token in tokens]))
    shared, left, found = document_traits(text), {"secret": 2, "digit": 1, "plain": 1}, []
    for start in np.random.default_rng(len(text)).permutation(np.arange(0, len(tags), PIECE)).tolist():
        part = slice(start, min(start + PIECE, len(tags)))
        digits = any(map(DIGIT.search, tokens[part]))
        kind = "secret" if (tags[part] != OUTSIDE).any() else "digit" if digits else "plain"
        if not left[kind]:
            continue
        left[kind] -= 1
        rows = [
            shape_traits(*shape(tokens[at])) + [neighbour_traits(tokens[other[at]])[nth] for nth, other in enumerate(places)] + shared
            for at in range(part.start, part.stop)
        ]
        labels = tags[part].copy()
        labels[0] = BEGIN if labels[0] == INSIDE else labels[0]
        found.append((np.array(rows, np.int16), labels))
    return found


def sampled_texts(documents: DataFrame, most: int) -> DataFrame:
    """Texts to learn from: ``most`` documents with a pattern match and ``most`` of all, at most.

    The patterns run over every document, so rare secrets are found wherever they are. A
    hash of id and text chooses among the documents; repeated rows count once, and documents
    without doc_id are left out.
    """
    documents = documents.where("doc_id is not null")
    mark = F.xxhash64("doc_id", "text").alias("mark")
    matches = F.pandas_udf(lambda texts: texts.map(lambda text: bool(pattern_spans(text or ""))), "boolean")

    def first(rows: DataFrame) -> DataFrame:
        return rows.select(mark).distinct().orderBy("mark").limit(most)

    chosen = first(documents.where(matches("text"))).union(first(documents)).distinct()
    return documents.select(mark, "text").join(F.broadcast(chosen), "mark").dropDuplicates(["mark"]).select("text")


def fit_secret_tags(documents: DataFrame, most: int = SAMPLE_DOCUMENTS) -> TagModel | None:
    """A model from the ``sampled_texts`` of the documents.

    None if the patterns find no secret in any document: then there is nothing to learn from.
    """

    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"traits": rows.tobytes(), "tags": tags.tobytes()} for rows, tags in labelled_pieces(text or "")] for text in texts],
            dtype=object,
        )

    learnt = F.pandas_udf(pieces, "array<struct<traits: binary, tags: binary>>")
    found = []
    for row in sampled_texts(documents, most).select(F.explode(learnt("text")).alias("piece")).select("piece.*").collect():
        tags = np.frombuffer(row["tags"], np.int16)
        found.append((np.frombuffer(row["traits"], np.int16).reshape(len(tags), -1), tags))
    if all((tags == OUTSIDE).all() for _, tags in found):
        return None
    return fit_tags(found)


def secret_spans(text: Column, model: TagModel | None) -> Column:
    """All spans in a text column, by start and kind: array of (start, end, kind).

    Positions count code points and ends are exclusive. The whole text is searched; null
    counts as empty.
    """

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(model) if model else None
        for texts in batches:
            found = []
            for text in texts:
                spans = pattern_spans(text or "")
                added = tagger.spans(text) if tagger is not None and text else []
                fixed = list(spans)
                spans += [x for x in added if not any(x[0] < y[1] and y[0] < x[1] for y in fixed)]
                spans.sort(key=lambda span: (span[0], span[2]))
                found.append([{"start": start, "end": end, "kind": KINDS[kind]} for start, end, kind in spans])
            yield pd.Series(found, dtype=object)

    return F.pandas_udf(search, "array<struct<start: long, end: long, kind: string>>")(text)
