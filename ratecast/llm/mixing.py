"""Mix the sources of a corpus to target weights by repeating documents.

Each source gets a target number of words. Its repetition rate is that target over its
size, and each of its documents is emitted floor(rate) times plus once more with the
probability of the fraction, drawn from a seeded hash so that reruns agree. In a source with
few or very unequal documents one draw can miss the target by far, so the words taken are
summed for several seeds at once, and each source uses the seed that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ratecast.workspace import materialize

#: Relative weights, given to the sources in the order of their names, again and again.
WEIGHTS = (5, 2, 1)
#: Words of the whole mix, as a share of all words.
MIX_SHARE = 1.5
#: Greatest number of times that a source is repeated.
MOST_REPEATS = 2.0
#: Seeds that each source chooses from.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """One row per source: source, source_size, target.

    ``sizes`` has columns source and size. The mix is shared by weight; where a source
    would pass ``most_repeats`` times its size it stops there, and the rest is shared by
    weight among the others. That is a common level of words per weight: taking sources in
    the order in which they fill up, the level each would see rises while they are full
    and falls afterwards, so its greatest value is the level that holds for all.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most_repeats))
    filling = W.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = W.partitionBy()
    return (
        totals.withColumn("weight", weight)
        .withColumn("full", full)
        .withColumn("full_before", F.sum("full").over(filling.rowsBetween(W.unboundedPreceding, -1)))
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("words", F.sum("source_size").over(whole) * F.lit(float(mix_share)))
        .withColumn("level", (F.col("words") - F.coalesce("full_before", F.lit(0.0))) / F.col("weight_left"))
        .withColumn("target", F.least("full", F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def copies(rate: Column, seed: Column, mark: Column) -> Column:
    """floor(rate), plus one with the probability of the fraction, by a hash of seed and ``mark``."""
    draw = F.xxhash64(seed, mark).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def nearest_seeds(marked: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the repetition rate of each source and its seed.

    ``marked`` has source, size and mark of every document.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("rate", rate)
    drawn = marked.join(rates.toDF("named", "source_size", "target", "rate"), F.col("source").eqNullSafe(F.col("named")))
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.lit(seed), F.col("mark"))).alias(f"taken_{seed}") for seed in range(SEEDS)]
    misses = [F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    return drawn.groupBy("source", "source_size", "target", "rate").agg(*taken).select(
        "source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed")
    )


def planned_copies(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Each row of ``documents`` as struct ``row``, with size, source_size, target and copies.

    Needs columns doc_id, source and text; others are carried along under any name. A null
    source is a source of its own; a null or blank text has size 0; in a source without
    words every document has 0 copies. Rows that repeat doc_id and text are drawn alike.
    The table of sources has one row each and is written once, so that Spark knows its
    size and broadcasts it only when it is small.
    """
    identity = F.xxhash64("row.doc_id", "row.text")
    sized = documents.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size")).withColumn("mark", identity)
    marked = materialize(sized.select(F.col("row.source").alias("source"), "size", "mark"), columnar=True)
    targets = materialize(source_targets(marked, weights, mix_share, most_repeats), columnar=True)
    chosen = materialize(nearest_seeds(marked, targets), columnar=True)
    return (
        sized.join(chosen, F.col("row.source").eqNullSafe(chosen["source"]))
        .select("row", "size", "source_size", "target", copies(F.col("rate"), F.col("seed"), F.col("mark")).alias("copies"))
    )


def mix(documents: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, each as often as the mix takes it."""
    planned = planned_copies(documents, **parameters).where(F.col("copies") > 0)
    repeated = planned.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return repeated.select("row.*")
