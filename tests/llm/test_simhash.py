"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from odd_rows import documents, words
from ratecast.llm.components import connected_components
from ratecast.llm.simhash import drop_near_duplicates, near_duplicate_components, simhash, similar_fingerprints


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The quick\tBROWN fox\njumps the quick brown fox  jumps ÉÈ"
    parts = "the quick brown fox jumps the quick brown fox jumps ÉÈ".split(" ")
    hashes = [xxh64_intdigest(" ".join(parts[at : at + 4]).encode(), 42) for at in range(len(parts) - 3)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash(text, 4) == expected
    assert simhash("Two words", 4) == xxh64_intdigest(b"two words", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0
    assert simhash(words(70_000), 4) == simhash(words(70_000).upper(), 4)


@pytest.mark.parametrize(("max_bits", "key_segments"), [(4, 3), (4, 1), (4, 4), (3, 3), (1, 2)])
def test_every_similar_pair_is_found_once(spark, max_bits, key_segments):
    rng = random.Random(max_bits)
    marks = {0, (1 << 64) - 1, 15, 31}
    for _ in range(60):
        mark = rng.getrandbits(64)
        marks.add(mark)
        for _ in range(8):
            near = mark
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << bit
            marks.add(near)
    bits = np.array(sorted(marks), np.uint64)
    nodes = spark.createDataFrame([(int(x),) for x in bits.view(np.int64)], T.StructType([T.StructField("bits", T.LongType())]))
    found = [(r["a"], r["b"]) for r in similar_fingerprints(nodes, max_bits, key_segments).collect()]
    signed = bits.view(np.int64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits)
    expected = {(int(signed[i]), int(signed[j])) for i, j in zip(a, b) if signed[i] < signed[j]}
    assert len(found) == len(set(found)) and set(found) == expected


def test_keys_of_few_fingerprints_are_not_broadcast(spark):
    nodes = spark.range(1000).select(F.xxhash64("id").alias("bits"))
    plan = similar_fingerprints(nodes, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_labels_of_few_fingerprints_are_not_broadcast(spark):
    texts = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up text "), F.col("id")).alias("text"))
    plan = near_duplicate_components(texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(60)] + [(1000, n) for n in range(1001, 1200)] + [(5, 5), (9, 8), (8, 9)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(61)} | {n: 1000 for n in range(1000, 1200)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_odd_documents(spark):
    base = words(400)
    texts = [(9, base), (4, base), (6, base.replace("harbor0", "changed", 1)), (5, words(400, 5)), (8, None), (7, ""), (None, base), (3, "one"), (3, "one")]
    rows = near_duplicate_components(documents(spark, texts), 4, 4).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in rows) == [
        (-1, 4), (3, 3), (3, 3), (4, 4), (5, 5), (6, 4), (7, 7), (8, 7), (9, 4)
    ]
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 3, 4, 5, 7]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rows_that_share_an_id_are_decided_by_their_text(spark):
    base, other, third = words(400), words(400, 5), " ".join(f"item{n}" for n in range(300))
    docs = documents(spark, [(1, base), (None, base), (None, other), (2, base), (2, third)])
    assert sorted((r["doc_id"] or 0, r["text"]) for r in drop_near_duplicates(docs).collect()) == sorted(
        [(0, other), (1, base), (2, third)]
    )
