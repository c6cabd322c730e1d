"""Learning a yes-or-no label from trusted positives and unlabelled texts.

The unlabelled texts hold positives too, so counting them all as negatives
would teach a model to reject its own positives.  The non-negative unbiased
risk takes that share out: with class prior p, the risk of the negatives is the
unlabelled texts' risk less p times the positives' own, never below zero.

Models are linear over binary features and small; numpy fits them on a bounded
sample, and Spark tasks apply them to every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trusted positives and unlabelled texts that a model is fitted on, at most about.
POSITIVES = 6_000
UNLABELLED = 12_000
#: A class rarer than this weighs as much in a fit, or its features would not be learned.  The cut between classes is free of it.
LEAST_WEIGHT = 0.005


@dataclass
class Active:
    """Binary features of some texts: feature ``features[k]`` is set in text ``texts[k]`` of ``count``."""

    texts: np.ndarray
    features: np.ndarray
    count: int


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def margins(self, rows: Active) -> np.ndarray:
        return self.bias + np.bincount(rows.texts, self.weights[rows.features], rows.count)

    def scores(self, rows: Active) -> np.ndarray:
        """Probability of a positive, for each text; one without features gets that of the bias."""
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -500, 500)))


def fit(positive: Active, unlabelled: Active, features: int, prior: float, steps: int = 400,
        rate: float = 0.05, shrink: float = 1e-4) -> Model:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    model, size = Model(np.zeros(features), float(np.log(prior / (1 - prior)))), features + 1
    first, second = np.zeros(size), np.zeros(size)

    def slope(rows: Active, each: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(rows.features, each[rows.texts], features), each.sum())

    for step in range(1, steps + 1):
        at_p, at_u = model.margins(positive), model.margins(unlabelled)
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        down = (slope(unlabelled, 1 / (1 + np.exp(-at_u)) / unlabelled.count)
                - slope(positive, prior / (1 + np.exp(-at_p)) / positive.count))
        if negative >= 0:
            down -= slope(positive, prior / (1 + np.exp(at_p)) / positive.count)
        else:  # the fit has begun to reject unlabelled positives: step back
            down = -down
        down[:-1] += shrink * model.weights
        first, second = 0.9 * first + 0.1 * down, 0.999 * second + 0.001 * down * down
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        model = Model(model.weights - move[:-1], model.bias - float(move[-1]))
    return model


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled texts, from scores that neither set was fitted on.

    Above any threshold the unlabelled texts hold at least the prior times the
    positives' share there.  The threshold that leaves the fewest negatives
    gives the tightest bound; a margin for sampling error keeps out thin tails.
    """
    cuts = np.unique(np.quantile(positive, np.linspace(0, 0.95, 96)))
    p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    error = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    best = int(np.argmin((u + error) / p))
    return float(min(u[best] / p[best], 0.995))


def fit_with_prior(positive: Active, unlabelled: Active, features: int, rounds: int = 4) -> Model:
    """Fit with an estimated class prior.

    Fitting on half of the texts and scoring the other half gives an estimate,
    which makes the next fit, and so the next estimate, better.
    """
    def half(rows: Active, odd: int) -> Active:
        mine = rows.texts % 2 == odd
        return Active(rows.texts[mine] // 2, rows.features[mine], (rows.count + 1 - odd) // 2)

    if min(positive.count, unlabelled.count) < 2:
        return fit(positive, unlabelled, features, 0.5)
    prior = 0.5
    for _ in range(rounds):
        trial = fit(half(positive, 0), half(unlabelled, 0), features, max(prior, LEAST_WEIGHT))
        prior = estimated_prior(trial.scores(half(positive, 1)), trial.scores(half(unlabelled, 1)))
    model = fit(positive, unlabelled, features, max(prior, LEAST_WEIGHT))
    return Model(model.weights, model.bias - threshold(model.margins(unlabelled), model.margins(positive), prior))


def threshold(margins: np.ndarray, positive: np.ndarray, prior: float) -> float:
    """Margin above which about a share ``prior`` of unlabelled texts lies: the widest gap within the estimate's error.

    It may lie above all of them, and never among equal margins.  ``positive``
    has the margins of trusted positives: gaps beyond those that most of them
    reach only part positives from each other.
    """
    ordered = np.sort(margins)
    middle, slack = (1 - prior) * len(ordered), 0.1 * min(prior, 1 - prior) * len(ordered) + np.sqrt(len(ordered)) / 4
    a, b = min(len(ordered) - 1, max(0, int(middle - slack))), min(len(ordered), int(middle + slack) + 1)
    above = positive[positive > ordered[a]]
    if not len(above):
        return float(ordered[-1] + 1)
    ordered = np.append(ordered, np.inf).clip(max=np.quantile(above, 0.25))
    gaps = np.diff(ordered)
    at = a + int(np.argmax(gaps[a:b]))
    if not gaps[at]:  # all equal: the nearest place where margins differ
        places = np.flatnonzero(gaps)
        at = int(places[np.argmin(np.abs(places - middle))])
    return float((ordered[at] + ordered[at + 1]) / 2)


def learning_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> DataFrame:
    """Texts to learn from, (trusted boolean, text): labelled positives, and documents whose labels are not read.

    Held-out documents are in neither.  Both samples are drawn by a hash of
    doc_id, so they are the same in every run.
    """
    def share(ids: DataFrame, most: int, seed: int) -> Column:
        part = min(1.0, most / max(1, ids.count()))
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < F.lit(int(part * (1 << 30)))

    trusted = labels.filter((F.col(label) == 1) & ~held_out).select(F.col("doc_id").alias("trusted_id")).distinct()
    ids = trusted.withColumnRenamed("trusted_id", "doc_id")
    trusted = ids.filter(share(ids, positives, 1)).withColumnRenamed("doc_id", "trusted_id")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rest = texts.filter(~held_out)
    trusted = F.broadcast(trusted)  # about ``positives`` ids, whatever the corpus
    return (texts.join(trusted, F.col("doc_id") == F.col("trusted_id"), "left_semi").select(F.lit(True).alias("trusted"), "text")
            .unionByName(rest.filter(share(rest, unlabelled, 2)).select(F.lit(False).alias("trusted"), "text")))


def collected(rows: DataFrame) -> tuple[Active, Active]:
    """The sample's features, (trusted boolean, features array<int>), as positives and unlabelled texts."""
    table = rows.toArrow()
    trusted = np.array(table.column("trusted").to_pylist(), dtype=bool)
    lists = table.column("features").combine_chunks()
    lengths = np.array(lists.value_lengths().to_pylist(), dtype=np.int64)
    values = np.asarray(lists.flatten(), dtype=np.int64)
    owner = np.repeat(np.arange(len(trusted)), lengths)

    def of(mine: np.ndarray) -> Active:
        number = np.cumsum(mine) - 1
        return Active(number[owner[mine[owner]]], values[mine[owner]], int(mine.sum()))

    return of(trusted), of(~trusted)


def scored(docs: DataFrame, model: Model, features: Callable[[pa.Array], Active], held_out: Column) -> DataFrame:
    """Every document's doc_id, held_out, score and predicted label (1 from a score of 0.5)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(features(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def fold(parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part: crc32 of doc_id as text, modulo ``parts`` (a null id is empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part
