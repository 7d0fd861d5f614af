"""Merkle manifests against a plain build of the same trees."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from odd_rows import documents
from ratecast.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for every leaf what stands left and right of its way up."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            paths[leaf].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
            places[leaf] = at // 16
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def built(spark, sizes: dict):
    texts, sources = [], []
    for source, size in sizes.items():
        texts += [None if n % 50 == 7 else f"{source} text {n} É" for n in range(size)]
        sources += [source] * size
    docs = documents(spark, texts, sources).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return docs, merkle.build_manifest(docs.select("source", "doc_id", "leaf"), "source", ["doc_id"], "leaf")


def test_row_digest(spark):
    row = spark.sql("SELECT merkle.* FROM (SELECT 12L AS a, CAST(NULL AS STRING) AS b, 'é' AS c, '' AS d) merkle")
    assert row.select(merkle.row_digest(*[F.col(x) for x in "abcd"])).first()[0] == digest("2:12-2:é0:")


def test_proofs_equal_a_plain_build(spark):
    """Groups of one leaf, of full runs, of a last run with one leaf, and more groups than a run."""
    sizes = {None: 5, "": 1, "a": 16, "b": 17, "big": 600, "Z": 257} | {f"s{n}": 1 + n % 3 for n in range(14)}
    docs, manifest = built(spark, sizes)
    rows = sorted(docs.select("source", "doc_id", "leaf").collect(), key=lambda r: r["doc_id"])
    tops, paths, order = [], {}, sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        own = [r for r in rows if r["source"] == source]
        top, up = plain_tree([r["leaf"] for r in own])
        tops.append(top)
        paths |= {r["doc_id"]: (top, path) for r, path in zip(own, up)}
    root, above = plain_tree(tops)
    assert manifest.root == root
    proved = merkle.proofs(manifest, manifest.leaves).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path")))
    got = proved.withColumn("all", merkle.siblings_digest(F.col("path"))).collect()
    assert sorted(r["doc_id"] for r in got) == [r["doc_id"] for r in rows]
    for r in got:
        top, path = paths[r["doc_id"]]
        whole = path + above[order.index(r["source"])]
        assert [tuple(x) for x in r["path"]] == whole
        assert (r["subroot"], r["root"], r["folded"]) == (top, root, root)
        assert r["all"] == digest(*[left + right for left, right in whole])


def test_a_changed_leaf_does_not_fold_to_the_root(spark):
    _, manifest = built(spark, {"a": 40})
    asked = manifest.leaves.where("doc_id in (3, 33)").withColumn("leaf", F.when(F.col("doc_id") == 3, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf")))
    rows = merkle.proofs(manifest, asked).select("doc_id", (merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("fits")).collect()
    assert {r["doc_id"]: r["fits"] for r in rows} == {3: False, 33: True}


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, [(None, "a")] * 3 + [(4, "same")] * 50 + [(4, None), (5, "")]).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    manifest = merkle.build_manifest(docs.select("source", "doc_id", "leaf"), "source", ["doc_id"], "leaf")
    rows = merkle.proofs(manifest, manifest.leaves).select((merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("fits")).collect()
    assert len(rows) == 55 and all(r["fits"] for r in rows)
    _, empty = built(spark, {})
    assert empty.root is None and merkle.proofs(empty, empty.leaves).count() == 0
