"""Groups of spelling variants: rare words attached to the frequent word they are close to.

Words are near when one inserted, deleted or replaced letter turns one into the other. The
near words of the whole vocabulary are found without comparing words with each other:

1. Every word generates its neighbourhood: the word without one letter, and the word with
   one letter replaced by an earlier one of the alphabet. The other directions follow, as
   being near is mutual.
2. Each generated word is looked up in a Bloom filter of the vocabulary that every task
   holds. The filter has a shard for each length of word, so a lookup only meets words of
   the right length, and a word sets all its bits in one 64-bit block. The hash of a changed
   word follows from that of the word, so most of them are never spelled out.
3. Only hits become text and are joined to the vocabulary, which drops the filter's errors.

The filter never takes more than ``MOST_BLOCKS`` blocks. A vocabulary that outgrows it makes
more hits, not other results.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.workspace import known_rows, materialize

#: Latin letters with and without marks, in one run.
LETTERS = r"[A-Za-zÀ-ÿ]+"
WORDS_PER_BLOCK = 5
BITS_PER_WORD = 5
#: 32 MB, which the driver gathers once and every task reads.
MOST_BLOCKS = 1 << 22
#: Longer words share a shard of the filter.
LAST_SHARD = 48
#: Changed words that are looked up at a time.
AT_ONCE = 1 << 21

#: Odd, so it has an inverse modulo 2**64, which a deleted letter needs.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The vocabulary (word, n) of a column ``word``: long enough words that occur often enough."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """All runs of at least so many letters in a text, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(LETTERS.replace("+", f"{{{min_length},}}")), F.lit(0))


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(length - 1, BASE))), dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the sums of letters times powers over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class Shards:
    """Where the words of each length lie in the filter, and the bits they set."""

    def __init__(self, words_by_shard: dict[int, int]):
        total = max(1, sum(words_by_shard.values()))
        blocks = min(MOST_BLOCKS - LAST_SHARD - 1, -(-total // WORDS_PER_BLOCK))
        self.sizes = np.array([words_by_shard.get(x, 0) * blocks // total + 1 for x in range(LAST_SHARD + 1)], np.uint64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))[:-1].astype(np.uint64)
        self.blocks = int(self.sizes.sum())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits in it of words of one length, from their letter sums."""
        shard, mixed = min(length, LAST_SHARD), _mixed(hashes)
        block = self.starts[shard] + (mixed >> np.uint64(32)) % self.sizes[shard]
        bits = np.zeros_like(mixed)
        for turn in range(BITS_PER_WORD):
            bits |= np.uint64(1) << ((mixed >> np.uint64(6 * turn)) & np.uint64(63))
        return block.astype(np.int64), bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length together: the length, their row numbers and their letters."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, _letters(words.iloc[rows].tolist(), length)


def _bloom_filter(vocabulary: DataFrame) -> tuple[Shards, np.ndarray]:
    """The filter of all words: its shards and one number for each block."""
    shard = F.least(F.char_length("word"), F.lit(LAST_SHARD))
    shards = Shards({r["shard"]: r["count"] for r in vocabulary.groupBy(shard.alias("shard")).count().collect()})

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, _, letters in _by_length(frame["word"]):
                block, bits = shards.place((letters * _powers(length)).sum(axis=1, dtype=np.uint64), length)
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    filled = vocabulary.select("word").mapInPandas(places, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    filled = filled.toArrow()  # at most one row for each block
    bits = np.zeros(shards.blocks, np.uint64)
    bits[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return shards, bits


def _shorter(letters: np.ndarray, powers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter sums of words without one letter: sums, word numbers and places of the letter.

    Of a letter that repeats itself only the last is taken out, as the results are equal.
    """
    terms = letters * powers
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    sums = upto - terms + (upto[:, -1:] - upto) * INVERSE
    apart = np.ones(letters.shape, bool)
    apart[:, :-1] = letters[:, 1:] != letters[:, :-1]
    word, place = np.nonzero(apart)
    return sums[apart], word, place


def _neighbours(spark: SparkSession, vocabulary: DataFrame, alphabet: np.ndarray) -> DataFrame:
    """Rows (word, n, changed): generated words that the filter knows."""
    filter_of_words = spark.sparkContext.broadcast(_bloom_filter(vocabulary))

    def hits(sums: np.ndarray, length: int) -> np.ndarray:
        shards, blocks = filter_of_words.value
        block, bits = shards.place(sums, length)
        return (blocks[block] & bits) == bits

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words, counts = frame["word"].tolist(), frame["n"].to_numpy()
            rows: list[int] = []
            changed: list[str] = []
            for length, at, letters in _by_length(frame["word"]):
                powers = _powers(length)
                if length > 1:
                    sums, word, place = _shorter(letters, powers)
                    for hit in np.flatnonzero(hits(sums, length - 1)).tolist():
                        row, cut = int(at[word[hit]]), int(place[hit])
                        rows.append(row)
                        changed.append(words[row][:cut] + words[row][cut + 1 :])
                whole = (letters * powers).sum(axis=1, dtype=np.uint64)
                step = max(1, AT_ONCE // len(at))
                for place in range(length):
                    old = letters[:, place]
                    for low in range(0, len(alphabet), step):
                        new = alphabet[low : low + step]
                        sums = whole[:, None] + (new[None, :] - old[:, None]) * powers[place]
                        earlier = new[None, :] < old[:, None]
                        word, letter = np.nonzero(earlier)
                        for hit in np.flatnonzero(hits(sums[earlier], length)).tolist():
                            row = int(at[word[hit]])
                            rows.append(row)
                            changed.append(words[row][:place] + chr(int(new[letter[hit]])) + words[row][place + 1 :])
            yield pd.DataFrame({"word": [words[x] for x in rows], "n": counts[rows], "changed": changed})

    return vocabulary.mapInPandas(run, "word string, n long, changed string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Rows (word, near, near_n) for every ordered pair of near words in (word, n)."""
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.collect() if r["letter"]), np.uint64)
    changed = _neighbours(vocabulary.sparkSession, vocabulary, alphabet)
    known = vocabulary.select(F.col("word").alias("changed"), F.col("n").alias("changed_n"))
    pairs = changed.join(known, "changed")
    both = F.array(
        F.struct("word", F.col("changed").alias("near"), F.col("changed_n").alias("near_n")),
        F.struct(F.col("changed").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for (word, form): the end of the chain of forms.

    Each round doubles the steps that a row has taken. A form is much more frequent than its
    word, so chains are short.
    """
    links = materialize(forms.toDF("word", "root"), columnar=True)
    open_ends = known_rows(links)
    while open_ends:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = materialize(moved, columnar=True)
        open_ends = moved.where("moved").limit(1).count()
        links = moved.drop("moved")
    return links


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """One row per word of (word, n): word, form, root, n, n_near and form_n.

    A word's form is its most frequent near word (ties: the first in code-point order), if
    that occurs at least ``times`` as often as the word; else null. root is where following
    forms ends, the word itself if it has none. n_near counts the near words, form_n is the
    form's n. ``vocabulary`` holds each word once, see ``word_counts``; rows with a null or
    empty word are dropped, other columns ignored.
    """
    if times < 2:
        raise ValueError("a form has to be more frequent than its word")
    vocabulary = materialize(vocabulary.where(F.col("word") != "").select("word", "n"), columnar=True)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = vocabulary.join(near, "word", "left")
    close = -F.col("best.rank") >= times * F.col("n")
    words = materialize(
        joined.select(
            "word",
            F.when(close, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(close, -F.col("best.rank")).alias("form_n"),
        ),
        columnar=True,
    )
    roots = _roots(words.where(F.col("form").isNotNull()).select("word", "form"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
