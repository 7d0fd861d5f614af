"""Positions of rows in a sorted order, without bringing a group or the table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup
from ratecast.workspace import materialize

#: ``monotonically_increasing_id`` holds the partition above this many bits of row number.
ROW_BITS = 33


def ranked(rows: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """``rows`` with their place in the given order, from 0, as the long column ``name``.

    The table is sorted over all tasks and written with each row's partition and number in
    it; only the number of rows per partition then passes the driver. Give an order that
    tells all rows apart where ties matter.
    """
    place = f"__place_{name}"
    written = materialize(rows.orderBy(*order).withColumn(place, F.monotonically_increasing_id()), columnar=True)
    part = F.shiftright(place, ROW_BITS)
    start, starts = 0, []
    for part_id, n in sorted(written.groupBy(part.alias("part")).count().collect()):
        starts.append((part_id, start))
        start += n
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "__part long, __start long"))
    number = F.col(place).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    placed = written.join(starts, part == F.col("__part"))
    return placed.select(*rows.columns, (F.col("__start") + number).alias(name))


def ranked_in_groups(rows: DataFrame, group: str, order: list) -> DataFrame:
    """``rows`` with ``rank``, from 0, in their group and ``members``, the group's number of rows.

    A null group is one like any other and comes first. No group has to fit into a task.
    """
    placed = ranked(rows, [F.col(group).asc_nulls_first(), *order], "rank")
    groups = materialize(placed.groupBy(group).agg(F.min("rank").alias("__first"), F.count(F.lit(1)).alias("members")))
    return lookup(placed, groups, group, weight="members").withColumn("rank", F.col("rank") - F.col("__first")).drop("__first")
