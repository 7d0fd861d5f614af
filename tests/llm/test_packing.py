"""Token pieces and their places in sequences."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from odd_rows import documents, words
from ratecast.llm.packing import WordwiseTokenizer, pack, packed_documents, plan_sequences, token_pieces

CAPACITY = 64


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_own_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        "", " ", "Harbor, harbor. HARBOR!! don't it's", "a\tb\x1cc\nd e  f", "ÉTÉ été été İstanbul ΟΔΟΣ ß ſ ŉ",
        "x.y ?. ... a1b2 <|endoftext|> <|ENDOFTEXT|>", "日本語 テスト, ok", words(300),
    ]
    expected = [np.array(tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    for _ in range(2):
        assert list(WordwiseTokenizer(path).ids(pa.array(texts))) == expected


def test_plan_fills_sequences_exactly_where_it_can():
    counts = np.zeros(11, int)
    counts[[10, 7, 3, 6, 2, 1, 5]] = [2, 3, 3, 1, 1, 2, 4]
    plans = plan_sequences(counts, 10)
    used = Counter()
    for sequences, chosen in plans:
        assert sum(length * pieces for length, pieces in chosen) <= 10
        for length, pieces in chosen:
            used[length] += sequences * pieces
    assert used == {length: count for length, count in enumerate(counts.tolist()) if count}
    assert sum(sequences for sequences, _ in plans) == -(-int((counts * np.arange(11)).sum()) // 10)


def test_plan_takes_few_sequences_for_random_lengths():
    rng = np.random.default_rng(3)
    lengths = np.minimum(4096, rng.lognormal(6, 1, 20_000).astype(int) + 1)
    plans = plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert sum(sequences for sequences, _ in plans) <= -(-lengths.sum() // 4096) + 1


def test_pieces_lie_side_by_side_and_keep_every_token(spark, vocabulary):
    texts = [None, "", words(500), words(10), words(10), words(31), (3, words(10)), (None, "stone"), *[words(n) for n in range(40)]]
    docs = documents(spark, texts)
    pieces = token_pieces(docs, vocabulary, CAPACITY, end_id=1)
    rows = pack(pieces, CAPACITY).collect()
    assert len(rows) == pieces.count()
    by_sequence: dict[int, list] = {}
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"]
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY
    total = sum(row["length"] for row in rows)
    assert len(by_sequence) <= -(-total // CAPACITY) + 1
    tokenizer = Tokenizer.from_file(vocabulary)
    whole = sorted((r for r in rows if r["doc_id"] == 2), key=lambda r: r["piece"])
    assert [r["start"] for r in whole] == [CAPACITY * n for n in range(len(whole))]
    ids = np.frombuffer(b"".join(r["ids"] for r in whole), "<u4").tolist()
    assert ids == [*tokenizer.encode(words(500), add_special_tokens=False).ids, 1]


def test_one_length_is_ranked_in_parts(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("ratecast.llm.packing.RANKED_TOGETHER", 7)
    rows = packed_documents(documents(spark, ["river"] * 200), vocabulary, 64).collect()
    places = {(r["sequence_id"], r["offset"]) for r in rows}
    assert len(places) == 200 and len({s for s, _ in places}) == -(-sum(r["length"] for r in rows) // 64)


def test_empty_table(spark, vocabulary):
    assert packed_documents(documents(spark, []), vocabulary).count() == 0
