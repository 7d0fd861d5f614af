"""Quality scores on documents that the model was not fitted on.

The bad documents are made up: shouting, stray signs, repeated words.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from odd_rows import documents, words
from ratecast.llm import quality as Q
from ratecast.llm.quality import THRESHOLD, held_out, keep_good, scored_documents


def sample(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for at in range(400):
        good = words(rng.randint(5, 300), at).capitalize() + "."
        bad = [good.upper() + "!!", "### ".join(good.split()), " ".join(x for x in good.split()[:9] for _ in range(12))]
        quality = int(at % 6 != 0)
        texts.append(good if quality else bad[at // 6 % 3])
        labels.append((at, quality))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int"), dict(labels)


def test_held_out_documents_are_told_apart(spark):
    docs, labels, quality = sample(spark)
    scored = scored_documents(docs, labels).select("row.doc_id", "score", held_out(F.col("row.doc_id")).alias("held")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if r["held"]]
    right = sum((r["score"] >= THRESHOLD) == quality[r["doc_id"]] for r in unseen)
    assert len(unseen) > 50 and right / len(unseen) > 0.95


def test_held_out_labels_are_not_used(spark):
    docs, labels, _ = sample(spark)
    turned = labels.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    first = {r["row"]["doc_id"]: r["score"] for r in scored_documents(docs, labels).collect()}
    assert {r["row"]["doc_id"]: r["score"] for r in scored_documents(docs, turned).collect()} == first


def test_every_labelled_document_is_compared(spark):
    # 40,000 good documents and 300 bad ones; each has a measure of its own
    rows = spark.range(40_300).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 300, 0).otherwise(1).alias("quality"),
        F.array(F.col("id").cast("double")).alias("measures"),
    )
    groups = Q.preference_groups(rows, {0: 300, 1: 40_000}).collect()
    good = [x[0] for g in groups for x in g["good"]]
    assert sorted(good) == list(range(300, 40_300))
    assert {x[0] for g in groups for x in g["bad"]} == set(range(300))
    assert all(g["bad"] and len(g["good"]) < 2 * Q.GROUP for g in groups)


def test_sums_over_pairs():
    rng = np.random.default_rng(1)
    good, bad, weights = rng.random((5, 3)), rng.random((4, 3)), rng.random(3)
    differences = (good[:, None] - bad[None]).reshape(-1, 3)
    lost = 1 / (1 + np.exp(differences @ weights))
    bend = (differences.T * (lost * (1 - lost))) @ differences
    wanted = np.concatenate([[20], lost @ differences, bend.ravel()])
    assert np.allclose(Q.preference_sums(good, bad, weights), wanted)


def test_odd_tables(spark):
    docs, labels, _ = sample(spark)
    odd = labels.union(spark.createDataFrame([(None, 1), (1, None), (2, 1), (9999, 0)], "doc_id long, quality int"))
    strange = documents(spark, [None, "", words(60_000), (5, "a"), (5, "a"), (None, "b")], first_id=1000)
    rows = scored_documents(docs.union(strange), odd).collect()
    assert len(rows) == 406 and all(0 <= r["score"] <= 1 for r in rows)
    assert keep_good(docs, labels).columns == docs.columns
    one_class = labels.where("quality = 1")
    assert keep_good(docs, one_class).count() == 400
    assert keep_good(documents(spark, []), labels).count() == 0
    assert keep_good(docs, labels.limit(0)).count() == 400
