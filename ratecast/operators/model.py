"""Sequential additive bias models: prediction = mu + b_1[key_1] + ... + b_K[key_K].

Effects are fitted once each, in order, on what the earlier ones leave. For a group of
n training rows with residual sum S (rating minus mu minus earlier effects):

* ``sum`` form:  b = S / (n + lam); the plain (unshrunken) effect is the case lam = 0;
* ``mean`` form: b = (S / n) / (n + lam), the form the reported shrunken model uses
  for its age and genre effects (n times smaller than the sum form).

Null keys are groups of their own and match only null keys when looked up.

How it runs on Spark, with two passes over the training rows after the first effect:

1. group training rows by key_1 (partial aggregation absorbs hot keys) -> b_1, and mu
   from the same table;
2. attach key_1's residual sum and count to each row, and with them what ``Training`` has
   to say about key_1, and group by key_2 -> b_2; where that took a shuffle the rows are
   stored, so that the next pass doesn't repeat it;
3. attach b_2 as well and sum the residuals by the remaining keys (key_3, ..., key_K), which
   have few values together; every later effect is a group-by of that small table, and it is
   re-aggregated on the keys still to come after subtracting the new effect.

Because residuals are linear, summing before subtracting gives the same effects as the
row-by-row procedure. A whole penalty grid is fitted at once: each stage carries one
residual sum and one effect column per penalty, so the grid costs no extra passes. Rows that
are shuffled carry the sum and count behind b_1, from which b_1 follows for any penalty, and
never a column per penalty.
Every stage's table is checkpointed, so plans never grow with the number of stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.joins import fits_broadcast, lookup
from ratecast.workspace import known_rows, materialize, observed


@dataclass(frozen=True)
class Effect:
    key: str
    name: str
    form: str = "sum"  # "sum" or "mean"
    nullable: bool = True  # whether the key can be null (null is then its own group)


MOVIE = "movie_id"
USER = "user_id"
AGE = "year_diff"
GENRE = "genres"

PLAIN_EFFECTS = (
    Effect(MOVIE, "b_i", "sum", nullable=False),
    Effect(USER, "b_u", "sum", nullable=False),
    Effect(AGE, "b_v", "sum"),
    Effect(GENRE, "b_w", "sum"),
)

# The shrunken model the analysis reports: sums for movie and user, means for age and genre.
SHRUNKEN_EFFECTS = (
    Effect(MOVIE, "b_i", "sum", nullable=False),
    Effect(USER, "b_u", "sum", nullable=False),
    Effect(AGE, "b_v", "mean"),
    Effect(GENRE, "b_w", "mean"),
)

SUM_EFFECTS = PLAIN_EFFECTS

#: Parts that the rows of one key are dealt over before many sums of it are taken.
SPREAD = 8

PENALTY_GRID = tuple(k / 2 for k in range(0, 21))  # 0, 0.5, ..., 10


def effect_value(form: str, s: Column, n: Column, lam: float) -> Column:
    if form == "sum":
        return s / (n + F.lit(float(lam)))
    if form == "mean":
        return (s / n) / (n + F.lit(float(lam)))
    raise ValueError(f"unknown effect form {form!r}")


@dataclass(frozen=True)
class Variant:
    """One model to fit: a form per effect and a penalty."""

    forms: tuple[str, ...]
    lam: float


@dataclass
class FittedModel:
    """mu and one table per effect: (key, one value column per variant, n)."""

    mu: float
    n_rows: int
    effects: tuple[Effect, ...]
    variants: tuple[Variant, ...]
    tables: tuple[DataFrame, ...]
    table_rows: tuple[int | None, ...] | None = None
    first_sums: DataFrame | None = None  # (key, __s, __n): what the first effect follows from

    @property
    def lams(self) -> tuple[float, ...]:
        return tuple(v.lam for v in self.variants)

    def rows_of(self, i: int) -> int | None:
        return self.table_rows[i] if self.table_rows else None

    def value_columns(self, effect: Effect) -> list[str]:
        if len(self.variants) == 1:
            return [effect.name]
        return [f"{effect.name}_{j}" for j in range(len(self.variants))]

    def table(self, i: int) -> DataFrame:
        """Effect i as (key, value, n); one value column per variant for a grid fit."""
        e = self.effects[i]
        return self.tables[i].select(e.key, *self.value_columns(e), "n")

    def variant(self, j: int) -> "FittedModel":
        """The single-variant model j of a grid fit (no refit needed)."""
        if len(self.variants) == 1:
            return self
        tables = tuple(
            t.select(e.key, F.col(f"{e.name}_{j}").alias(e.name), "n") for e, t in zip(self.effects, self.tables)
        )
        return FittedModel(self.mu, self.n_rows, self.effects, (self.variants[j],), tables, self.table_rows)

    def at(self, lam: float, forms: Sequence[str] | None = None) -> "FittedModel":
        """The single-variant model with penalty ``lam`` (and ``forms``, when several share it)."""
        for j, v in enumerate(self.variants):
            if v.lam == float(lam) and (forms is None or v.forms == tuple(forms)):
                return self.variant(j)
        raise KeyError(f"no fitted variant with penalty {lam} and forms {forms}")

    def subset(self, js: Sequence[int]) -> "FittedModel":
        """The grid fit restricted to variants ``js``, renumbered from 0."""
        js = list(js)
        if js == list(range(len(self.variants))):
            return self
        if len(js) == 1:
            return self.variant(js[0])
        tables = tuple(
            t.select(e.key, *[F.col(f"{e.name}_{j}").alias(f"{e.name}_{i}") for i, j in enumerate(js)], "n")
            for e, t in zip(self.effects, self.tables)
        )
        return FittedModel(
            self.mu, self.n_rows, self.effects, tuple(self.variants[j] for j in js), tables, self.table_rows, self.first_sums
        )


@dataclass(frozen=True)
class Training:
    """Training rows whose later keys follow from a table with one row per first key.

    The fit looks that table up together with the first effect, so rows move once for both.
    ``complete`` then works out the remaining keys.
    """

    ratings: DataFrame
    about: DataFrame
    complete: Callable[[DataFrame], DataFrame]


def variants_for(effects: Sequence[Effect], lams: Sequence[float]) -> tuple[Variant, ...]:
    """One variant per penalty, each effect in its own form."""
    forms = tuple(e.form for e in effects)
    return tuple(Variant(forms, float(lam)) for lam in lams)


def fit(
    train: DataFrame | Training,
    effects: Sequence[Effect] = SHRUNKEN_EFFECTS,
    lams: Sequence[float] = (5.0,),
    rating: str = "rating",
    variants: Sequence[Variant] | None = None,
) -> FittedModel:
    """Fit mu and the effects on ``train`` for one or many variants at once.

    By default the variants are ``effects`` in their own forms at each penalty in
    ``lams``; pass ``variants`` to fit different forms together (e.g. the plain model
    and a penalty grid share every pass over the data).
    """
    effects = tuple(effects)
    variants = tuple(variants) if variants is not None else variants_for(effects, lams)
    J = len(variants)
    sums = [f"__s{j}" for j in range(J)]

    def names(e: Effect) -> list[str]:
        return [e.name] if J == 1 else [f"{e.name}_{j}" for j in range(J)]

    def values(i: int, s_cols: Sequence, n: Column) -> list[Column]:
        e = effects[i]
        return [effect_value(v.forms[i], s, n, v.lam).alias(c) for v, s, c in zip(variants, s_cols, names(e))]

    first = effects[0]
    ratings = train.ratings if isinstance(train, Training) else train
    g1 = materialize(
        ratings.groupBy(first.key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col(rating).cast("double")).alias("__sr")
        ),
        n=F.sum("n"),
        sr=F.sum("__sr"),
    )
    total = observed(g1)
    n_rows = int(total["n"] or 0)
    if n_rows == 0:
        raise ValueError("cannot fit a model on an empty training set")
    mu = total["sr"] / n_rows
    s1 = F.col("__sr") - F.col("n") * F.lit(mu)
    t1 = g1.select(first.key, *values(0, [s1] * J, F.col("n")), "n")
    first_sums = g1.select(first.key, s1.alias("__s"), F.col("n").alias("__n"))
    tables = [t1]
    sizes = [known_rows(g1)]

    def fitted() -> FittedModel:
        return FittedModel(mu, n_rows, effects, variants, tuple(tables), tuple(sizes), first_sums)

    if len(effects) == 1:
        return fitted()

    second, rest = effects[1], [e.key for e in effects[2:]]
    known_first = first_sums
    if isinstance(train, Training):
        known_first = materialize(lookup(first_sums, train.about, first.key, "left", null_safe=first.nullable))
    else:
        ratings = ratings.select(first.key, second.key, *rest, rating)
    rows = lookup(ratings, known_first, first.key, "left", null_safe=first.nullable, weight="__n", table_rows=sizes[0])
    if isinstance(train, Training):
        rows = train.complete(rows)
    rows = rows.select(second.key, *rest, F.col(rating).alias("__r"), "__s", "__n")
    alike = rows
    if not fits_broadcast(known_first, rows=sizes[0]):
        alike = rows = materialize(rows, columnar=True)
        if J > 1:
            # the rows of a key lie apart now; moving them is less than moving J sums for nearly each
            part = F.pmod(F.xxhash64("__r", "__s", "__n"), F.lit(SPREAD))
            alike = rows.select(second.key, "__r", "__s", "__n").repartition(second.key, part)
    left = [F.col("__r") - F.lit(mu) - b for b in values(0, [F.col("__s")] * J, F.col("__n"))]
    grouped = alike.groupBy(second.key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(s) for x, s in zip(left, sums)])
    t2 = materialize(grouped.select(second.key, *values(1, [F.col(s) for s in sums], F.col("n")), "n"))
    tables.append(t2)
    sizes.append(known_rows(t2))
    if not rest:
        return fitted()

    known = lookup(
        rows, t2.withColumnRenamed("n", "__c"), second.key, "left",
        null_safe=second.nullable, weight="__c", table_rows=sizes[1],
    )
    w = known.groupBy(*rest).agg(
        F.count(F.lit(1)).alias("__c"), *[F.sum(x - F.col(b)).alias(s) for x, b, s in zip(left, names(second), sums)]
    )
    w = materialize(w)
    for i, e in enumerate(effects[2:], start=2):
        grouped = w.groupBy(e.key).agg(
            F.sum("__c").alias("n"), *[F.sum(s).alias(s) for s in sums]
        )
        t = materialize(grouped.select(e.key, *values(i, [F.col(s) for s in sums], F.col("n")), "n"))
        tables.append(t)
        sizes.append(known_rows(t))
        later = [x.key for x in effects[i + 1 :]]
        if not later:
            break
        attached = lookup(
            w, t.withColumnRenamed("n", "__n"), e.key, "left", null_safe=e.nullable, weight="__n", table_rows=sizes[-1]
        )
        w = attached.groupBy(*later).agg(
            F.sum("__c").alias("__c"),
            *[F.sum(F.col(s) - F.col("__c") * F.col(b)).alias(s) for s, b in zip(sums, names(e))],
        )
        if len(later) > 1:
            # read twice (next effect and next re-aggregation); the last one only once
            w = materialize(w)
    return fitted()


def attach(rows: DataFrame, model: FittedModel, upto: int | None = None) -> DataFrame:
    """``rows`` with the first ``upto`` effects' value columns looked up by key.

    An effect whose key was not seen in training is null.
    """
    k = len(model.effects) if upto is None else upto
    out = rows
    # of many variants the first effect is worked out last: until then two columns stand for all
    late = len(model.variants) > 1 and k > 0 and model.first_sums is not None
    for i in range(k):
        e = model.effects[i]
        if late and i == 0:
            t = model.first_sums.toDF(e.key, "__s0", "__n0")
        else:
            t = model.tables[i].select(e.key, *model.value_columns(e), F.col("n").alias(f"__n{i}"))
        out = lookup(out, t, e.key, "left", null_safe=e.nullable, weight=f"__n{i}", table_rows=model.rows_of(i))
        out = out if late and i == 0 else out.drop(f"__n{i}")
    if not late:
        return out
    first = model.effects[0]
    found = [
        effect_value(v.forms[0], F.col("__s0"), F.col("__n0"), v.lam).alias(name)
        for v, name in zip(model.variants, model.value_columns(first))
    ]
    others = [c for e in model.effects[1:k] for c in model.value_columns(e)]
    return out.select(*rows.columns, *found, *others)


def prediction(model: FittedModel, j: int | None = None, upto: int | None = None) -> Column:
    """mu plus the attached effects; null when any of them is missing."""
    k = len(model.effects) if upto is None else upto
    expr = F.lit(model.mu)
    for i in range(k):
        cols = model.value_columns(model.effects[i])
        expr = expr + F.col(cols[0] if j is None else cols[j])
    return expr


def predict(
    rows: DataFrame,
    model: FittedModel,
    fallback: float = 0.0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score ``rows`` with a single-penalty model.

    ``prediction`` is mu plus the four looked-up effects, never clipped; when any effect
    is unknown it is ``fallback`` (0.0 by default, not mu) and ``scored`` is
    false.
    """
    cols = list(keep) if keep is not None else rows.columns
    raw = prediction(model)
    return attach(rows, model).select(
        *cols,
        F.coalesce(raw, F.lit(float(fallback))).alias("prediction"),
        raw.isNotNull().alias("scored"),
    )


def squared_error_mean(truth: Column, predicted: Column) -> Column:
    return F.avg(F.pow(truth - predicted, F.lit(2.0)))


def rmse(truth: Column, predicted: Column) -> Column:
    """Root mean squared error aggregate."""
    return F.sqrt(squared_error_mean(truth, predicted))


def long_form(model: FittedModel, kinds: Sequence[str] = ("movie", "user", "age", "genre")) -> DataFrame:
    """A single-penalty model as rows (effect, key as text, value, n) plus a 'mu' row."""
    spark = model.tables[0].sparkSession
    parts = [
        spark.createDataFrame(
            [("mu", None, float(model.mu), int(model.n_rows))], "effect string, key string, value double, n bigint"
        )
    ]
    for kind, e, t in zip(kinds, model.effects, model.tables):
        parts.append(
            t.select(
                F.lit(kind).alias("effect"),
                F.col(e.key).cast("string").alias("key"),
                F.col(e.name).cast("double").alias("value"),
                F.col("n").cast("long").alias("n"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def effect_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each effect differs between two models in long form.

    Columns: effect, key, n_before, n_after, value_before, value_after, shift, and moved: the
    shift times the ratings behind the new value, to rank changes by what they touch. An effect
    that only one model has is null on the other side, and so are its shift and moved.
    """
    sides = {"before": before, "after": after}
    both = [rows.select("effect", "key", "value", "n", F.lit(name).alias("side")) for name, rows in sides.items()]
    found = both[0].union(both[1]).groupBy("effect", "key").agg(
        *[F.max(F.when(F.col("side") == name, F.col(x))).alias(f"{x}_{name}") for x in ("n", "value") for name in sides]
    )
    shift = F.col("value_after") - F.col("value_before")
    return found.withColumn("shift", shift).withColumn("moved", F.abs(shift) * F.col("n_after"))
