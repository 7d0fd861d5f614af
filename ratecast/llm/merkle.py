"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Leaves are digests of rows. Within each group, runs of ``WIDTH`` leaves become a digest of
their own, level by level, until one is left; the groups' digests are joined in the same
way to the root. The manifest stores each inner digest with its children, so it is addressed
by content: equal subtrees are one record.

A proof is read by descending from the root. At each record the next digit of the leaf's
rank (in base ``WIDTH``) selects the child to follow, and the other children are collected;
in reverse order they are what folds the leaf back up to the root. Leaves that share the
beginning of their way descend together and part where their digits differ, so the top
records are read once, and only the last step makes a row for each leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.ranks import ranked, ranked_in_groups
from ratecast.workspace import materialize, observed

WIDTH = 16


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as ``-`` if null, else its bytes' number, ``:`` and text."""
    fields = []
    for value in columns:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The records of all levels, lowest first, and the top of each group's tree.

    ``leaves`` has tree, at (the place in the tree), width (its number of leaves) and digest.
    Records are (digest, children); tops are (tree, top, height).
    """
    level = materialize(leaves, columnar=True, open=F.count_if(F.col("width") > 1))
    records, tops = [], [level.where("width = 1").select("tree", F.col("digest").alias("top"), F.lit(0).alias("height"))]
    while observed(level)["open"]:
        run = F.floor(F.col("at") / WIDTH)
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
        joined = level.where("width > 1").groupBy("tree", run.alias("at"), F.ceil(F.col("width") / WIDTH).alias("width"))
        joined = joined.agg(children.alias("children")).withColumn("digest", _joined(F.col("children")))
        level = materialize(joined, columnar=True, open=F.count_if(F.col("width") > 1))
        records.append(level.select("digest", "children").dropDuplicates(["digest"]))
        tops.append(level.where("width = 1").select("tree", F.col("digest").alias("top"), F.lit(len(records)).alias("height")))
    found = tops[0]
    for top in tops[1:]:
        found = found.union(top)
    return records, materialize(found)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest.

    ``root`` is the digest of everything, null for an empty dataset. ``group_records`` and
    ``leaf_records`` hold (digest, children) for each level above the groups and above the
    leaves, lowest first. ``groups`` has each group's place, digest (``subroot``) and height.
    """

    root: str | None
    group_records: list[DataFrame]
    leaf_records: list[DataFrame]
    groups: DataFrame
    leaves: DataFrame


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str) -> Manifest:
    """Build the manifest of ``rows`` from their column ``digest``.

    Groups are ordered by value, null first; rows within a group by ``order`` and then digest.
    """
    leaves = materialize(ranked_in_groups(rows, group, [*order, digest]), columnar=True)
    leaf_records, tops = _trees(
        leaves.select(F.col(group).alias("tree"), F.col("rank").alias("at"), F.col("members").alias("width"), F.col(digest).alias("digest"))
    )
    placed = materialize(ranked(tops, [F.col("tree").asc_nulls_first()], "place"), groups=F.count("top"))
    width = observed(placed)["groups"]
    group_records, root = _trees(placed.select(F.lit(0).alias("tree"), F.col("place").alias("at"), F.lit(width).alias("width"), F.col("top").alias("digest")))
    root = root.first()
    groups = placed.select(F.col("tree").alias("group"), "place", F.col("top").alias("subroot"), "height")
    return Manifest(root and root["top"], group_records, leaf_records, groups, leaves)


def _beside(children: Column, digit: Column) -> Column:
    """The children that ``digit`` (from 0) doesn't select, left and right of the selected one."""
    number = digit.cast("int")
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), number), "").alias("left"),
        F.array_join(F.slice(children, number + 2, F.lit(WIDTH)), "").alias("right"),
    )


def _descended(at: DataFrame, records: DataFrame) -> DataFrame:
    """Follow every child of the records reached: (..., way, digest, path) one level lower."""
    reached = at.join(records, "digest")
    kept = [c for c in at.columns if c not in ("digest", "way", "path")]
    steps = reached.select(*kept, "way", "path", "children", F.posexplode("children").alias("digit", "digest"))
    return steps.select(
        *kept,
        "digest",
        (F.col("way") * WIDTH + F.col("digit")).alias("way"),
        F.concat("path", F.array(_beside(F.col("children"), F.col("digit")))).alias("path"),
    )


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The proof of every requested leaf: the request's columns, subroot, root and path.

    ``requests`` are rows of ``manifest.leaves``, any of them, with further columns if wanted.
    path is an array of (left, right): the digests beside the leaf's own way, from the leaf's
    level up to the root, each side joined to one text.
    """
    spark, group = requests.sparkSession, requests.columns[0]
    start = spark.createDataFrame([(manifest.root,)], "digest string").where(F.col("digest").isNotNull())
    empty = F.array().cast("array<struct<left:string,right:string>>")
    at = start.select("digest", F.lit(0).cast("long").alias("way"), empty.alias("path"))
    for records in reversed(manifest.group_records):
        at = _descended(at, records)
    groups = materialize(at.join(manifest.groups, at.way == F.col("place")).select("group", "height", "subroot", "digest", "path"))

    entered = groups.withColumn("way", F.lit(0).cast("long"))
    here = None
    for height in range(len(manifest.leaf_records), 0, -1):
        begun = entered.where(F.col("height") == height)
        here = begun if here is None else here.unionByName(begun)
        if height > 1:
            here = _descended(here, manifest.leaf_records[height - 1])
    single = entered.where("height = 0").withColumn("children", F.lit(None).cast("array<string>"))
    last = single if here is None else here.join(manifest.leaf_records[0], "digest").unionByName(single)

    asked = requests.withColumn("__run", F.floor(F.col("rank") / WIDTH))
    asked = asked.groupBy(F.col(group).alias("__group"), "__run").agg(F.collect_list(F.struct(*requests.columns)).alias("__asked"))
    met = asked.join(last, F.col("__group").eqNullSafe(F.col("group")) & (F.col("__run") == F.col("way")))
    one = met.select(F.explode("__asked").alias("__one"), "subroot", "path", "children")
    lowest = F.when(F.col("children").isNull(), empty).otherwise(F.array(_beside(F.col("children"), F.col("__one.rank") % WIDTH)))
    return one.select("__one.*", "subroot", F.lit(manifest.root).alias("root"), F.reverse(F.concat("path", lowest)).alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof give."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest for a whole proof, its digests joined from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
