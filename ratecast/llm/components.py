"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.workspace import materialize, observed


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links in storage, with a checksum that tells whether a round changed them."""
    table = materialize(
        links.distinct(), columnar=True, links=F.count("high"), mark=F.bit_xor(F.xxhash64("high", "low"))
    )
    seen = observed(table)
    return table, (seen["links"], seen["mark"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), columnar=True)
    return (
        both.join(least, "node").where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = materialize(links.groupBy("high").agg(F.min("low").alias("least")), columnar=True)
    moved = links.join(least, "high").where(F.col("low") > F.col("least"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.toDF("high", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node: root is the smallest node of its component.

    ``links`` has two columns of node ids, in any order. Each round turns the links more
    towards stars, in a number of rounds that grows with the logarithm of the nodes; it is
    written to the shared folder, so a lost executor costs one round at most. A node with
    very many links is aggregated before it is shuffled. What is aggregated is written before it
    is joined, as Spark only splits the rows of such a node where both sides come straight
    from a shuffle.
    """
    a, b = links.columns
    table, mark = _written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    )
    while mark[0]:
        last = mark
        table, mark = _written(_small_star(_large_star(table)))
        if mark == last:
            break
    stars = table.toDF("node", "root")
    return stars.union(stars.select("root", "root").distinct())
