"""The whole pipeline on made-up documents: good ones, copies, near copies and junk."""

from __future__ import annotations

import random

import corpus_pipeline
from odd_rows import documents, words
from ratecast.llm import queries

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def tables(spark, scratch: str, texts: list, labels: list) -> str:
    sources = ["news" if at % 3 else None for at in range(len(texts))]
    documents(spark, texts, sources).select(*COLUMNS).write.parquet(f"{scratch}/in/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/in/labels.parquet")
    return f"{scratch}/in"


def test_stages_drop_what_they_should(spark, scratch):
    rng = random.Random(6)
    stems = words(150).split()
    good = [" ".join(rng.choices(stems, k=120 + at)) for at in range(60)]
    texts = good + [good[0].replace(" ", "\n"), good[1] + " end", *[x.upper() + " !!! ###" * 60 for x in good[2:32]], None, ""]
    labels = [(at, int(at < 60), 0) for at in range(92) if at not in (60, 61)]
    folder = tables(spark, scratch, texts, labels)
    docs, kept = queries.documents(spark, folder), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
        if number < 4:
            assert docs.columns == COLUMNS, name
    assert set(range(62)) <= set(kept[0]) and not set(kept[0]) & set(range(62, 92))
    assert set(kept[0]) - set(kept[1]) in ({60}, {60, 93})
    assert {0, *range(2, 60)} - set(kept[2]) == set() and len(kept[2]) == len(set(kept[2]))
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) > len(kept[2])
    assert set(kept[4]) == set(kept[3])


def test_whole_run_and_empty_table(spark, scratch):
    folder = tables(spark, scratch, [(1, words(20)), (1, words(20)), (None, None), (2, "")], [])
    assert corpus_pipeline.run(spark, folder).count() >= 1
    empty = tables(spark, f"{scratch}/empty", [], [])
    assert corpus_pipeline.run(spark, empty).count() == 0
