"""Score the quality of documents with a ranking learnt from preference pairs.

A labelled good document is preferred to a labelled bad one. The Bradley-Terry model says
that the first wins with probability sigmoid(score difference); scores are linear in a few
measures of the text, so the weights come from a logistic loss on differences of measures.
Scores only rank. The quantile at which the bad share of the labelled documents ends turns
them into a decision, and becomes a fixed threshold on a scale from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.quantiles import exact_quantiles
from ratecast.workspace import materialize, observed

#: Documents with at least this score are good.
THRESHOLD = 0.3
#: Documents of the rarer class that each document of the other class is compared with, about.
RIVALS = 128
#: Documents of the more frequent class in one group of comparisons, about.
GROUP = 1024

_SPACE = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SENTENCE = np.isin(_BYTES, np.frombuffer(b".,;:!?'\"()-", np.uint8))
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SYMBOL = ~(_LETTER | _DIGIT | _SENTENCE | np.isin(_BYTES, _SPACE)) & (_BYTES >= 32)


def measures(text: str | None) -> list[float]:
    """What a score is made of, from the whole text; zeros for a null or blank one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 9
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shown = len(data) - count[_SPACE].sum()
    lines = [line for line in data.split(b"\n") if line]
    return [
        min(1.0, 4 * count[_SYMBOL].sum() / shown),
        min(1.0, 2 * count[_UPPER].sum() / shown),
        min(1.0, 4 * count[_DIGIT].sum() / shown),
        min(1.0, 4 * count[_SENTENCE].sum() / shown),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(words)) / len(words),
        1 - len(set(lines)) / len(lines),
        min(1.0, shown / len(words) / 20),
        min(1.0, np.log1p(len(words)) / 10),
    ]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures, and the raw score that the threshold stands for."""

    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(rows @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)))

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; good from ``THRESHOLD`` on."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            rows = np.array([measures(x) for x in texts]).reshape(len(texts), -1)
            return pd.Series(self.scores(rows) if len(rows) else [], dtype="float64")

        return scored(text)


def preference_groups(marked: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Deal labelled documents into groups: lists ``good`` and ``bad`` of their measures.

    ``marked`` has doc_id, quality and measures; ``counts`` tells how many documents a quality
    has. Within a group every good document is preferred to every bad one. Each document
    meets about ``RIVALS`` of the rarer class, or all of them if there are no more. A group
    holds about ``GROUP`` documents of the other class; documents of the rarer class enter
    as many groups as that takes.
    """
    rarer = min(counts, key=counts.get)
    blocks = -(-counts[rarer] // RIVALS)
    parts = -(-counts[1 - rarer] // (blocks * GROUP))
    part = F.pmod(F.xxhash64(F.lit(parts), "doc_id"), F.lit(parts)).cast("int")
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    dealt = marked.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
        F.explode(F.when(F.col("quality") == rarer, every).otherwise(F.array(part))).alias("part"),
        "quality",
        "measures",
    )
    lists = [
        F.sort_array(F.collect_list(F.when(F.col("quality") == kind, F.col("measures")))).alias(name)
        for kind, name in ((1, "good"), (0, "bad"))
    ]
    return dealt.groupBy("block", "part").agg(*lists).select("good", "bad")


def preference_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over all pairs of one group: their number, then the slope and the bend of the loss."""
    lost = 1 - _sigmoid(np.subtract.outer(good @ weights, bad @ weights))
    bend = lost * (1 - lost)
    slope = lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad
    across = good.T @ bend @ bad
    within = (good.T * bend.sum(axis=1)) @ good + (bad.T * bend.sum(axis=0)) @ bad
    return np.concatenate([[lost.size], slope, (within - across - across.T).ravel()])


def fit_ranking(groups: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights: logistic loss on the preference pairs of all ``groups``.

    The loss is minimised by Newton's method, each step a pass over the groups that brings
    back a few sums from each task. The penalty keeps the weights finite where the classes
    part completely.
    """
    size = len(measures(""))
    weights = np.zeros(size)
    for _ in range(50):

        def summed(tables: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + size + size * size)
            for table in tables:
                for good, bad in zip(table["good"], table["bad"]):
                    if len(good) and len(bad):
                        total += preference_sums(np.stack(good), np.stack(bad), weights)
            yield pd.DataFrame({"sums": [total]})

        total = np.sum([row["sums"] for row in groups.mapInPandas(summed, "sums array<double>").collect()], axis=0)
        pairs, slope, bend = total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size)
        step = np.linalg.solve(bend / pairs + penalty * np.eye(size), slope / pairs - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    # sums differ in their last digits with the order of tasks; scores should not
    return weights.round(8)


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents that ``labels`` (doc_id, quality 0 or 1) marks.

    Texts are measured where they lie; only their measures are joined to the labels. Null
    labels are left out. Without documents of both classes nothing can be preferred, and
    every document passes.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    measured = F.pandas_udf(lambda texts: texts.map(measures), "array<double>")
    marked = materialize(
        documents.select("doc_id", measured("text").alias("measures")).join(known, "doc_id"),
        columnar=True,
        good=F.count_if(F.col("quality") == 1),
        bad=F.count_if(F.col("quality") == 0),
    )
    counts = {1: observed(marked)["good"], 0: observed(marked)["bad"]}
    if not all(counts.values()):
        return QualityModel(np.zeros(len(measures(""))), -1.0)
    weights = fit_ranking(materialize(preference_groups(marked, counts), columnar=True))
    # as many documents lie below the threshold as are labelled bad
    raw = sum(F.col("measures")[at] * float(weight) for at, weight in enumerate(weights))
    share = (counts[0] - 0.5) / (counts[0] + counts[1] - 1)
    return QualityModel(weights, exact_quantiles(marked.select(raw.alias("raw")), "raw", (share,))[0])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fifth of the ids, which no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` as struct ``row``, each with its score.

    Labels of held-out ids are not used. Every text is scored whole; a null text counts as
    empty. Nulls and repeats in other columns don't matter.
    """
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.select(F.struct("*").alias("row"), model.score(F.col("text")).alias("score"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with their own columns."""
    return scored_documents(documents, labels).where(F.col("score") >= THRESHOLD).select("row.*")
