"""Key lookups that stay fast when the looked-up table is large or a key is hot.

Row tables here (ratings, splits, scored rows) are large and skewed: one shared account
holds about a tenth of all rows and popular movies are hot everywhere. Lookup tables
(the catalogue, effect tables, key sets) have one row per key.

``lookup`` picks the strategy from measured sizes rather than a hint:

* a table whose counted rows and measured texts fit the broadcast budget is broadcast, so
  the broadcast cannot grow unchecked;
* otherwise both sides are shuffled on the key, and every key with more rows than a part
  should have (``ROWS_PER_PART``) is salted: its rows spread by a hash of the row over as
  many parts as they fill, and the table row for such a key is copied once per part. No
  row is dropped or sampled.

Keys match null-safely by default: a null key is its own group and matches only null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.workspace import known_rows, materialize

BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024
#: Rows of one key that a single task takes.
ROWS_PER_PART = 1_000_000
#: Keys that are salted, at most; beyond that, parts get larger instead.
MOST_HOT_KEYS = 1_000_000


_TYPE_BYTES = {"int": 4, "smallint": 2, "tinyint": 1, "boolean": 1, "float": 4}
_TEXT_TYPES = ("string", "binary")


def row_width(df: DataFrame) -> int:
    """Bytes of one row of ``df`` without the content of its texts."""
    return 8 + sum(_TYPE_BYTES.get(f.dataType.simpleString(), 8) for f in df.schema.fields)


def text_bytes(df: DataFrame) -> Column | None:
    """Sum of the bytes in all text columns; None if there are none."""
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType.simpleString() in _TEXT_TYPES]
    return F.coalesce(F.sum(sum(sizes[1:], sizes[0]).cast("long")), F.lit(0)) if sizes else None


def fits_broadcast(table: DataFrame, budget: int | None = None, rows: int | None = None) -> bool:
    """Check the table's size (rows times row width, and the texts in them) against the budget.

    ``rows`` is used when the count is already known (e.g. observed while the table
    was materialized) and no texts have to be measured; otherwise the table is read,
    stopping past the budget.
    """
    budget = BROADCAST_BUDGET_BYTES if budget is None else budget
    width = row_width(table)
    if rows is None:
        rows = known_rows(table)
    texts = text_bytes(table)
    if rows is not None and (texts is None or rows * width > budget):
        return rows * width <= budget
    size = table.limit(budget // width + 1).agg(F.count(F.lit(1)), F.lit(0) if texts is None else texts).first()
    return size[0] * width + size[1] <= budget


def _key_match(key: str, rkey: str, null_safe: bool) -> Column:
    return F.col(key).eqNullSafe(F.col(rkey)) if null_safe else F.col(key) == F.col(rkey)


def hot_keys(rows: DataFrame, key: str, weight: str | None = None, table: DataFrame | None = None) -> DataFrame:
    """Keys with more rows than one part should have, and the number of ``parts`` they fill.

    With ``weight`` the shares come from that column of ``table`` (e.g. an effect table's
    training counts); otherwise the rows are counted per key, with map-side partial
    aggregation so a hot key costs nothing extra before the shuffle.
    """
    if weight is not None and table is not None:
        counts = table.select(F.col(key), F.col(weight).alias("__w"))
    else:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__w"))
    total = counts.agg(F.sum("__w")).first()[0] or 0
    part = max(ROWS_PER_PART, -(-total // MOST_HOT_KEYS))
    return counts.where(F.col("__w") > part).select(key, F.ceil(F.col("__w") / part).cast("int").alias("parts"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    null_safe: bool = True,
    weight: str | None = None,
    budget: int | None = None,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` (unique on ``key``) with a size-checked strategy.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. The result keeps the row
    columns and, for 'left'/'inner', adds every table column other than the key.
    ``table_rows`` is the table's row count when the caller already knows it;
    ``budget`` overrides ``BROADCAST_BUDGET_BYTES`` for this lookup.
    """
    rkey = f"__lk_{key}"
    tab = table.withColumnRenamed(key, rkey)
    extra = [c for c in tab.columns if c != rkey]
    clash = set(extra) & set(rows.columns)
    if clash:
        raise ValueError(f"lookup table columns {sorted(clash)} already exist in the rows")
    out_cols = rows.columns + ([] if how in ("left_semi", "left_anti") else extra)

    if fits_broadcast(table, budget, table_rows):
        return rows.join(F.broadcast(tab), _key_match(key, rkey, null_safe), how).select(*out_cols)

    hot = hot_keys(rows, key, weight, table if weight else None)
    hot = F.broadcast(hot.toDF("__hk", "__parts"))
    salted_rows = (
        rows.join(hot, F.col(key).eqNullSafe(F.col("__hk")), "left")
        .withColumn(
            "__salt",
            F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.coalesce("__parts", F.lit(1))).cast("int"),
        )
        .drop("__hk", "__parts")
    )
    salted_tab = (
        tab.join(hot, F.col(rkey).eqNullSafe(F.col("__hk")), "left")
        .withColumn(
            "__tsalt",
            F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)),
        )
        .drop("__hk", "__parts")
    )
    cond = _key_match(key, rkey, null_safe) & (F.col("__salt") == F.col("__tsalt"))
    # measured too large to broadcast, whatever Spark makes of the size of its compressed files
    return salted_rows.join(salted_tab.hint("merge"), cond, how).select(*out_cols)


def key_set(rows: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``rows`` with their row counts (partial aggregation first)."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def keep_covered(rows: DataFrame, covering: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose value of every key occurs in ``covering`` (one semi join per key)."""
    out = rows
    for key in keys:
        out = lookup(out, materialize(key_set(covering, key)), key, "left_semi", weight="n")
    return out


def anti_join_all_columns(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``rows`` equal to no row of ``other`` on every shared column, nulls equal.

    Repeats of an unmatched row all stay; every copy of a matched row goes. ``other`` is
    reduced to distinct rows first, and the join shuffles on the hash of all columns, so
    no single key can concentrate the work.
    """
    shared = [c for c in rows.columns if c in other.columns]
    renamed = other.select(*shared).distinct().select(*[F.col(c).alias(f"__o_{c}") for c in shared])
    cond = None
    for c in shared:
        part = rows[c].eqNullSafe(renamed[f"__o_{c}"])
        cond = part if cond is None else cond & part
    return rows.join(renamed, cond, "left_anti")
