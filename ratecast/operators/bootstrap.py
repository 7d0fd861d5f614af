"""Bootstrap intervals for the error of several models on the same test rows, in one pass.

A resample with replacement gives every row a number of copies. Here each row draws its own
copies for all resamples from a Poisson distribution, seeded by the row's content and the
number of the resample, so the draws don't depend on how the table is partitioned and need
no second pass. What leaves a task is one weighted sum per resample and model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
#: Draws made at a time, few enough to stay in a core's cache.
AT_ONCE = 1 << 15
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Leading bits of a draw that decide nearly always how many copies it stands for.
LEADING = 12


def _mixed(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """64 bits for each pair of a row's seed and a resample's step; the leading ones are final."""
    x = seeds[:, None] + steps[None, :]
    high = x >> np.uint64(30)
    x ^= high
    x *= np.uint64(0xBF58476D1CE4E5B9)
    np.right_shift(x, np.uint64(27), out=high)
    x ^= high
    x *= np.uint64(0x94D049BB133111EB)
    return x


def _uniform(mixed: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1."""
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _poisson_steps(mean: int) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... copies, up to where they reach 1."""
    most = int(mean + 12 * np.sqrt(mean) + 20)
    logs = np.arange(1, most + 1)
    return np.cumsum(np.exp(np.concatenate(([0.0], np.cumsum(np.log(mean / logs)))) - mean))


def _copies_by_leading_bits(steps: np.ndarray) -> np.ndarray:
    """The copies that a draw with these leading bits stands for; -1 where its other bits matter."""
    low = np.arange(1 << LEADING) * 2.0**-LEADING
    least, most = np.searchsorted(steps, low), np.searchsorted(steps, low + (2.0**-LEADING - 2.0**-53))
    return np.where(least == most, least, -1).astype(np.float64)


def _draws(seeds: np.ndarray, steps: np.ndarray, known: np.ndarray, resample_steps: np.ndarray) -> np.ndarray:
    """How often each resample takes each row."""
    mixed = _mixed(seeds, resample_steps).ravel()
    drawn = known[(mixed >> np.uint64(64 - LEADING)).view(np.int64)]
    unclear = np.flatnonzero(drawn < 0)
    drawn[unclear] = np.searchsorted(steps, _uniform(mixed[unclear]))
    return drawn.reshape(len(seeds), -1)


def _weighted_sums(errors: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per resample: the number of drawn rows and the sum of each squared error over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(RESAMPLES, dtype=np.uint64)
        sums = np.zeros((len(errors) + 1, RESAMPLES))
        for batch in batches:
            seeds, copies = batch["seed"].to_numpy().view(np.uint64), batch["copies"].to_numpy()
            squares = np.column_stack([np.ones(len(seeds)), *[batch[x].to_numpy() for x in errors]])
            for mean in np.unique(copies).tolist():
                steps, rows = _poisson_steps(mean), np.flatnonzero(copies == mean)
                known = _copies_by_leading_bits(steps)
                for low in range(0, len(rows), AT_ONCE // RESAMPLES):
                    some = rows[low : low + AT_ONCE // RESAMPLES]
                    sums += squares[some].T @ _draws(seeds[some], steps, known, numbers * STEP)
        columns = [pa.array(numbers.astype(np.int64)), *[pa.array(x) for x in sums]]
        yield pa.RecordBatch.from_arrays(columns, ["resample", "drawn", *errors])

    return run


def rmse_intervals(scored: DataFrame, truth: str, predictions: list[str], level: float = 0.95) -> DataFrame:
    """One row per prediction column: model (from 1), rmse and gain with their bounds.

    gain is the rmse of the model before minus this one's, null for the first; all models are
    held against the same resamples. Equal rows are separate test rows. Predictions must not
    be null.
    """
    rows = scored.groupBy(*scored.columns).agg(F.count(F.lit(1)).alias("copies"))
    errors = [f"e{at}" for at in range(len(predictions))]
    squares = [F.pow(F.col(truth) - F.col(x), F.lit(2.0)).alias(e) for x, e in zip(predictions, errors)]
    rows = rows.select(F.xxhash64(*[F.col(c) for c in scored.columns]).alias("seed"), "copies", *squares)
    schema = ", ".join(["resample long", "drawn double", *[f"{e} double" for e in errors]])
    drawn = rows.mapInArrow(_weighted_sums(errors), schema).groupBy("resample").agg(*[F.sum(x).alias(x) for x in ("drawn", *errors)])
    # resample -1 holds the rows as they are
    whole = rows.select(F.lit(-1).alias("resample"), F.col("copies").alias("drawn"), *[(F.col(e) * F.col("copies")).alias(e) for e in errors])
    whole = whole.groupBy("resample").agg(*[F.sum(x).alias(x) for x in ("drawn", *errors)])
    found = drawn.union(whole).where("drawn > 0").select("resample", *[F.sqrt(F.col(e) / F.col("drawn")).alias(e) for e in errors])
    found = found.select("*", *[(F.col(a) - F.col(b)).alias(f"gain_{b}") for a, b in zip(errors, errors[1:])])
    measured = [*errors, *[f"gain_{e}" for e in errors[1:]]]
    tail, real = (1 - level) / 2, F.col("resample") < 0
    found = found.agg(
        *[F.max(F.when(real, F.col(x))).alias(x) for x in measured],
        *[F.percentile(F.when(~real, F.col(x)), F.array(F.lit(tail), F.lit(1 - tail))).alias(f"{x}_bounds") for x in measured],
    )
    none = F.lit(None).cast("double")

    def part(number: int) -> list:
        e = errors[number]
        gain = [F.col(f"gain_{e}"), F.col(f"gain_{e}_bounds")[0], F.col(f"gain_{e}_bounds")[1]] if number else [none] * 3
        values = [F.lit(number + 1), F.col(e), F.col(f"{e}_bounds")[0], F.col(f"{e}_bounds")[1], *gain]
        return [x.alias(name) for x, name in zip(values, ("model", "rmse", "rmse_low", "rmse_high", "gain", "gain_low", "gain_high"))]

    return found.select(F.inline(F.array(*[F.struct(*part(n)) for n in range(len(errors))])))
