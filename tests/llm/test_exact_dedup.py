"""Equal texts across calls, sessions and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from odd_rows import documents, words
from ratecast.llm.exact_dedup import Deduplicator


def stored(docs, path):
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def test_longest_original_then_smallest_id_stays(spark, scratch):
    long = words(30_000)
    texts = [
        (0, "a b"), (1, "ab"), (7, " a\tb "), (4, " a b\n"), (None, "ab"),
        (10, None), (11, ""), (12, " \x0b"),
        (20, long), (21, long),
        (30, "a\u00a0b"), (None, "only"),
    ]
    docs = stored(documents(spark, texts), f"{scratch}/docs")
    store = Deduplicator(spark, f"{scratch}/state")
    store.add(docs)
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in store.decisions().collect()}
    assert rows == {
        (0, 4, 5, False), (1, 4, 5, False), (7, 4, 5, False), (4, 4, 5, True), (None, 4, 5, False),
        (10, 12, 3, False), (11, 12, 3, False), (12, 12, 3, True),
        (20, 20, 2, True), (21, 20, 2, False),
        (30, 30, 1, True), (None, None, 1, True),
    }
    kept = store.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(["4", "12", "20", "30", "None"])


def test_one_of_repeated_rows_stays(spark, scratch):
    docs = stored(documents(spark, [(5, "same")] * 9), f"{scratch}/docs")
    store = Deduplicator(spark, f"{scratch}/state")
    store.add(docs)
    assert store.keep_first(docs).count() == 1


def test_state_lasts_for_later_arrivals(spark, scratch):
    first = stored(documents(spark, [(3, "a b"), (4, "c")]), f"{scratch}/first")
    Deduplicator(spark, f"{scratch}/state").add(first)
    later = stored(documents(spark, [(1, "ab"), (2, "d")]), f"{scratch}/later")
    store = Deduplicator(spark, f"{scratch}/state")
    store.add(later)
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in store.decisions().collect()}
    assert rows == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}
    assert [r["doc_id"] for r in store.keep_first(later).collect()] == [2]


class FirstLetter(Deduplicator):
    """Different texts often share this digest."""

    digest = staticmethod(lambda text: F.substring(text, 1, 1).cast("binary"))


def test_texts_that_only_share_a_digest_are_not_copies(spark, scratch):
    docs = stored(documents(spark, ["harbor", "house"]), f"{scratch}/docs")
    store = FirstLetter(spark, f"{scratch}/state")
    with pytest.raises(ValueError, match="share a digest"):
        store.add(docs)
    store.add(docs.where("text = 'house'"))  # the failed call left nothing behind
    assert [tuple(r)[:4] for r in store.decisions().collect()] == [(1, 1, 1, True)]


def test_texts_of_earlier_calls_are_compared_too(spark, scratch):
    store = FirstLetter(spark, f"{scratch}/state")
    store.add(stored(documents(spark, ["harbor", "lantern"]), f"{scratch}/a first one"))
    store.add(stored(documents(spark, ["har bor"], first_id=7), f"{scratch}/copy"))
    with pytest.raises(ValueError, match="share a digest"):
        store.add(stored(documents(spark, ["house"], first_id=8), f"{scratch}/other"))
    assert {r["doc_id"]: r["kept"] for r in store.decisions().collect()} == {0: False, 1: True, 7: True}


def test_a_repeated_call_counts_nothing_twice(spark, scratch):
    docs = stored(documents(spark, ["a", "a", "b"]), f"{scratch}/docs")
    store = Deduplicator(spark, f"{scratch}/state")
    store.add(docs)
    store.add(docs)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in store.decisions().collect()} == {0: (0, 2), 1: (0, 2), 2: (2, 1)}


def test_empty_table(spark, scratch):
    docs = stored(documents(spark, []), f"{scratch}/docs")
    store = Deduplicator(spark, f"{scratch}/state")
    store.add(docs)
    assert store.decisions().count() == 0 and store.keep_first(docs).count() == 0
