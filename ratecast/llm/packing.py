"""Pack tokenised documents into sequences of a fixed length, with hardly any padding.

Only the lengths of the pieces decide how they fit together, and there are no more
different lengths than a sequence has tokens. So Spark counts the pieces of each length,
the plan is made on those counts (``plan_sequences``), and Spark then gives every piece
its place: the r-th piece of a length takes the r-th place planned for that length.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W
from tokenizers import Tokenizer

from ratecast.workspace import materialize

#: Ids of this many different words are remembered by each Python worker.
REMEMBERED_WORDS = 500_000
#: Bytes of text that are tokenised together.
TOGETHER = 4 << 20
#: Marks that often stand right behind a word.
MARKS = ".,;:!?)*#$%&"
#: Letters below this one are Latin; each has one form, and one way to lower-case it.
LATIN_END = "\u0180"
#: Pieces of one length that are ranked together.
RANKED_TOGETHER = 200_000


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + number) for number, byte in enumerate(others)}


class WordwiseTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Where the tokenizer drops white space, words are tokenised apart from each other, so
    the ids of each word are remembered. Where it also lower-cases words and parts them
    from the marks behind them, a new word of Latin letters goes straight to its
    vocabulary. Both are tried out on the tokenizer first; others see every text whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._byte_letters = _byte_letters()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._drops_space = self._whole("Ab") + self._whole("cd") == self._whole("Ab cd")
        apart = self._vocabulary("abcdéšß") + self._whole(MARKS)
        self._parts_marks = self._drops_space and apart == self._whole("aBcDÉŠß" + MARKS)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _vocabulary(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._byte_letters)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def _learn(self, word: str) -> bytes:
        """The ids of a word that isn't among those seen lately."""
        ids = self._older.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            lower = letters.lower()
            if not (self._parts_marks and lower.isalpha() and max(lower) < LATIN_END):
                ids = self._whole(word)
            elif word == lower:
                ids = self._vocabulary(lower)
            else:
                ids = self._word(lower)
                if len(letters) < len(word):
                    ids += self._word(word[len(letters) :])
        self._known[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        return self._known.get(word) or self._learn(word)

    def ids(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text, in order. Every different word is looked up once for all texts."""
        if not self._drops_space:
            yield from map(self._whole, texts.to_pylist())
            return
        if len(self._known) > REMEMBERED_WORDS // 2:
            self._older, self._known = self._known, {}
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = [self._word(word) for word in coded.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        word = coded.indices.to_numpy()
        ends = np.cumsum(lengths[word])
        first = ends - lengths[word]
        tokens = np.frombuffer(b"".join(ids), "<u4")[
            np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[word] - first, lengths[word])
        ]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield tokens[start:end].tobytes()


@cache
def tokenizer_of_worker(path: str) -> WordwiseTokenizer:
    """One for each Python worker, so that later tasks know the words of earlier ones."""
    return WordwiseTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The documents' token ids, cut into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids
    (binary, little-endian unsigned 32-bit). Every document ends with ``end_id``, so a
    null or empty text is one piece of one token. Other columns are ignored; rows that
    repeat a document are documents of their own. ``tokenizer_file`` must exist on every
    node.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of_worker(tokenizer_file)
        end, width = np.array([end_id], "<u4").tobytes(), capacity * 4
        for batch in batches:
            for part in text_groups(batch):
                rows, piece, start, parts = [], [], [], []
                for row, ids in enumerate(tokenizer.ids(part["text"].fill_null(""))):
                    ids += end
                    for number, at in enumerate(range(0, len(ids), width)):
                        rows.append(row)
                        piece.append(number)
                        start.append(at // 4)
                        parts.append(ids[at : at + width])
                length = pa.array([len(ids) // 4 for ids in parts], pa.int64())
                columns = [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(start, pa.int64()), length, pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType(
        [
            documents.select("doc_id").schema[0],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def text_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``TOGETHER`` bytes of text, so that long texts don't add up."""
    size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.searchsorted(size, np.arange(TOGETHER, size[-1] if len(size) else 0, TOGETHER)) + 1
    cuts = np.unique([0, *cuts, batch.num_rows]).tolist()
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


class _Lengths:
    """How many pieces of each length are left, and which lengths add up to a gap.

    ``pairs`` remembers one pair for each sum. Pieces only ever become fewer, so a sum that
    no pair makes any more is never looked up again.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        self.pairs = np.full(len(counts), -1)

    def available(self, upto: int) -> np.ndarray:
        return np.flatnonzero(self.left[: upto + 1])

    def single(self, gap: int) -> tuple[int, ...]:
        return (gap,) if self.left[gap] else ()

    def pair(self, gap: int) -> tuple[int, ...]:
        larger = self.pairs[gap]
        if larger == 0:
            return ()
        if larger < 0 or not self._has(larger, gap - larger):
            half = np.arange((gap + 1) // 2, gap)
            fits = half[(self.left[half] > 0) & (self.left[gap - half] > (half * 2 == gap))]
            self.pairs[gap] = larger = fits[-1] if len(fits) else 0
        return (int(larger), int(gap - larger)) if larger else ()

    def _has(self, a: int, b: int) -> bool:
        return self.left[a] > (a == b) and self.left[b] > 0

    def triple(self, gap: int) -> tuple[int, ...]:
        for longest in self.available(gap - 2)[::-1].tolist():
            if longest * 3 < gap:
                break
            self.left[longest] -= 1
            # the piece is set aside, so this looks at the pairs without remembering them
            rest = gap - longest
            half = np.arange((rest + 1) // 2, rest) if self.pairs[rest] else np.empty(0, int)
            fits = half[(self.left[half] > 0) & (self.left[rest - half] > (half * 2 == rest))]
            self.left[longest] += 1
            if len(fits):
                return longest, int(fits[-1]), int(rest - fits[-1])
        return ()


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences, as (number of sequences, [(length, pieces of it), ...]).

    ``counts[n]`` is the number of pieces of length n. Each plan starts from the longest
    piece that is left. One piece, else two, else three that fill the gap exactly close
    the sequence; if there are none, the longest piece that fits goes in and the gap left
    is tried again. A plan is used for as many sequences as there are pieces for.
    """
    lengths = _Lengths(np.asarray(counts, np.int64))
    plans = []
    longest = capacity
    while True:
        while longest and not lengths.left[longest]:
            longest -= 1
        if not longest:
            return plans
        chosen, gap = Counter(), capacity
        fill: tuple[int, ...] = (longest,)
        while fill:
            for length in fill:
                lengths.left[length] -= 1
                chosen[length] += 1
                gap -= length
            fill = () if gap == 0 else lengths.single(gap) or lengths.pair(gap) or lengths.triple(gap)
            if gap and not fill:
                fitting = lengths.available(gap)
                fill = (int(fitting[-1]),) if len(fitting) else ()
        more = min(int(lengths.left[length]) // pieces for length, pieces in chosen.items())
        for length, pieces in chosen.items():
            lengths.left[length] -= more * pieces
        plans.append((more + 1, sorted(chosen.items(), reverse=True)))


def _places(plans: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """For each length and plan: the first rank, pieces a sequence, first sequence, offset."""
    rows, used, sequence = [], Counter(), 0
    for sequences, chosen in plans:
        offset = 0
        for length, pieces in chosen:
            rows.append((length, used[length], pieces, sequence, offset))
            used[length] += sequences * pieces
            offset += length * pieces
        sequence += sequences
    places = pd.DataFrame(rows, columns=["length", "rank", "pieces", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "rank"], ignore_index=True)


def _ranked(pieces: DataFrame, most: int) -> DataFrame:
    """``pieces`` with ``rank``, from 0 within each length.

    A length is spread over parts by hash; ranks are counted within a part and moved by
    the sizes of the parts before it, so no task gets a whole length.
    """
    parts = max(1, -(-most // RANKED_TOGETHER))
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "part").count()
    moved = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return (
        spread.withColumn("within", within)
        .join(moved, ["length", "part"])
        .withColumn("rank", F.col("within") + F.col("before"))
        .drop("part", "within", "before")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies.

    Needs columns doc_id, piece and length (1 to ``capacity``); others are carried along,
    token ids too if they are wanted in the result. The plan has at most a few thousand
    entries whatever the number of pieces, so it is sent to every task.
    """
    pieces = materialize(pieces, columnar=True)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = places.value
        keys = table["length"].to_numpy() << 48 | table["rank"].to_numpy()
        found = table.iloc[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - found["rank"].to_numpy()
        each = found["pieces"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": found["sequence"].to_numpy() + nth // each,
                "offset": found["offset"].to_numpy() + nth % each * length.to_numpy(),
            }
        )

    placed = _ranked(pieces, int(counts.max())).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document and its place, with ids_crc32 instead of the ids."""
    pieces = token_pieces(documents, tokenizer_file, capacity, end_id)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
