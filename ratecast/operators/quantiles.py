"""Exact interpolated quantiles without gathering a column into one task.

The quantile at p of m sorted values is x[lo] + (h - lo)(x[lo+1] - x[lo]) with
h = (m - 1)p + 1 and lo = floor(h) (R's type 7, Spark's ``percentile``). Only a few
order statistics are needed, so they are found by refinement:

1. group the values into distinct values with counts (partial aggregation first);
2. if few distinct values remain, walk their running counts in one small task;
3. otherwise count the values per equal-width bucket of their range (at most
   ``BUCKETS`` rows come back), keep only the bucket holding the wanted rank and repeat.

Each round is one pass over the (shrinking) input, and no task ever holds more than
``DISTINCT_LIMIT`` distinct values. Ratings and counts finish in the first round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.workspace import known_rows, materialize, observed

DISTINCT_LIMIT = 200_000
BUCKETS = 4096


def _kth_from_counts(grouped: DataFrame, offset: int, ranks: Sequence[int], found: dict[int, float]) -> None:
    """Fill ``found`` from distinct values with counts (few enough for one small task)."""
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = grouped.withColumn("cum", F.sum("c").over(w))
    conds = None
    for k in ranks:
        cond = (F.col("cum") >= k - offset) & (F.col("cum") - F.col("c") < k - offset)
        conds = cond if conds is None else conds | cond
    hits = running.where(conds).select("v", "c", "cum").collect()
    for k in ranks:
        for row in hits:
            if row["cum"] >= k - offset > row["cum"] - row["c"]:
                found[k] = row["v"]
                break


def _kth_smallest(values: DataFrame, ks: Sequence[int], grouped: DataFrame | None = None) -> dict[int, float]:
    """The k-th smallest value (1-based) of column ``v`` for every k in ``ks``."""
    found: dict[int, float] = {}
    # (frame, distinct values with counts if known, rank offset, ranks still to find)
    work = [(values, grouped, 0, sorted(set(ks)))]
    while work:
        frame, counts, offset, ranks = work.pop()
        if counts is None:
            counts = frame.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
        n_distinct = known_rows(counts)
        if n_distinct is None:
            n_distinct = counts.limit(DISTINCT_LIMIT + 1).count()
        if n_distinct <= DISTINCT_LIMIT:
            _kth_from_counts(counts, offset, ranks, found)
            continue
        lo, hi = counts.agg(F.min("v"), F.max("v")).first()
        width = (hi - lo) / BUCKETS
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(BUCKETS - 1))
        tagged = frame.withColumn("b", bucket)
        per_bucket = sorted(
            (r["b"], r["c"]) for r in tagged.groupBy("b").agg(F.count(F.lit(1)).alias("c")).collect()
        )
        by_bucket: dict[int, list[int]] = {}
        below: dict[int, int] = {}
        cum = 0
        i = 0
        for k in ranks:
            while cum + per_bucket[i][1] < k - offset:
                cum += per_bucket[i][1]
                i += 1
            by_bucket.setdefault(per_bucket[i][0], []).append(k)
            below[per_bucket[i][0]] = cum
        for b, ks_b in by_bucket.items():
            work.append((tagged.where(F.col("b") == b).select("v"), None, offset + below[b], ks_b))
    return found


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column as ``v`` with their counts ``c``, written once."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    return materialize(values.groupBy("v").agg(F.count(F.lit(1)).alias("c")), total=F.sum("c"))


def quantiles_from_counts(df: DataFrame, column: str, counts: DataFrame, probs: Sequence[float]) -> list[float | None]:
    """Interpolated quantiles given the column's ``value_counts`` table."""
    m = observed(counts).get("total") or 0
    if m == 0:
        return [None for _ in probs]
    positions = []
    ranks = []
    for p in probs:
        h = (m - 1) * p + 1
        lo = math.floor(h)
        positions.append((h, lo))
        ranks.extend([lo, min(lo + 1, m)])
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    kth = _kth_smallest(values, ranks, counts)
    out = []
    for h, lo in positions:
        x_lo = kth[lo]
        x_hi = kth[min(lo + 1, m)]
        out.append(x_lo + (h - lo) * (x_hi - x_lo))
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Interpolated (type 7) quantiles of a numeric column; nulls are ignored.

    The first pass groups the column into distinct values with counts and is written
    once; the row count, and for low-cardinality columns the answer, come from it.
    """
    return quantiles_from_counts(df, column, value_counts(df, column), probs)


def six_numbers(df: DataFrame, column: str) -> dict[str, float | None]:
    """Min, quartiles, mean and max of a numeric column, quartiles interpolated."""
    stats = df.agg(
        F.min(column).cast("double").alias("min_value"),
        F.avg(column).alias("mean"),
        F.max(column).cast("double").alias("max_value"),
    ).first()
    q1, median, q3 = exact_quantiles(df, column, (0.25, 0.5, 0.75))
    return {
        "min_value": stats["min_value"],
        "q1": q1,
        "median": median,
        "mean": stats["mean"],
        "q3": q3,
        "max_value": stats["max_value"],
    }
