"""Document quality, learned from trusted good documents and unlabelled web text.

Features describe how a text is written, not what about: shares of kinds of
characters, word lengths, and how much of it repeats.  Each measure is cut into
ranges at the unlabelled sample's quantiles, so a model can tell too little
from too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.pulearning import Active, Model, fit_with_prior, fold, learning_sample, scored
from sluice.llm.tables import documents
from sluice.llm.words import slices, words
from sluice.sources.landed import read_table

#: Byte classes whose shares are measured: capitals, small letters, digits, sentence marks, other signs, line ends, beyond ASCII.
_CLASSES = np.full(256, 7, dtype=np.int64)
_CLASSES[33:127] = 4
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58], _CLASSES[10], _CLASSES[128:] = 0, 1, 2, 5, 6
_CLASSES[[ord(c) for c in ".,;:?'\"-()"]] = 3

MEASURES = 7 + 6
#: Quantiles of a measure that part its ranges.
CUTS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.9, 0.95, 0.98, 0.99)
RANGES = len(CUTS) + 1


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text; an empty or null text has zeros."""
    rows = [np.zeros((0, MEASURES))]
    for part in slices(texts):
        n, sizes = len(part), np.diff(part.bounds)
        owner = np.repeat(np.arange(n), sizes)
        counts = np.bincount(owner * 8 + _CLASSES[part.data], minlength=8 * n).reshape(n, 8)
        found = words(part)
        total = np.diff(found.bounds)
        word_owner = np.repeat(np.arange(n), total)
        lengths = np.bincount(word_owner, found.ends - found.starts, n)
        longest = np.zeros(n)
        np.maximum.at(longest, word_owner, found.ends - found.starts)
        order = np.lexsort((found.hashes, word_owner))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (np.diff(found.hashes[order]) != 0) | (np.diff(word_owner[order]) != 0)
        runs = np.diff(np.append(np.flatnonzero(first), len(order)))
        commonest = np.zeros(n)
        np.maximum.at(commonest, word_owner[order][first], runs)
        again = np.bincount(word_owner[1:], (found.hashes[1:] == found.hashes[:-1]) & (word_owner[1:] == word_owner[:-1]), n)
        each = np.maximum(total, 1)
        rows.append(np.column_stack([
            counts[:, :7] / np.maximum(sizes, 1)[:, None], np.log1p(total), lengths / each, np.log1p(longest),
            np.bincount(word_owner[order][first], minlength=n) / each ** 0.8, commonest / each, again / each]))
    return np.concatenate(rows)


def ranges(texts: pa.Array, cuts: np.ndarray) -> Active:
    """One feature for each measure: the range that it falls in."""
    values = measures(texts)
    at = np.column_stack([np.searchsorted(cuts[:, k], values[:, k], side="left") for k in range(MEASURES)])
    return Active(np.repeat(np.arange(len(values)), MEASURES), (at + np.arange(MEASURES) * RANGES).ravel(), len(values))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = measures(batch.column(1))
        ends = pa.array(np.arange(len(rows) + 1) * MEASURES, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                                         names=["trusted", "measures"])


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document of ``docs`` for quality, from 0 to 1.

    Learns from ``labels`` (doc_id, quality) outside the held-out part.  A null
    text is judged as an empty one.  Without any trusted document, nothing is
    known against any, and every document scores 1.  Repeated rows are scored
    alike; no documents give no rows.
    """
    sample = (learning_sample(docs, labels, "quality", held_out)
              .mapInArrow(_measure, "trusted boolean, measures array<double>").toArrow())
    trusted = np.array(sample.column("trusted").to_pylist(), dtype=bool)
    if not trusted.any() or trusted.all():
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
                           F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))
    values = np.asarray(sample.column("measures").combine_chunks().flatten()).reshape(-1, MEASURES)
    cuts = np.quantile(values[~trusted], CUTS, axis=0)

    def rows(mine: np.ndarray) -> Active:
        at = np.column_stack([np.searchsorted(cuts[:, k], values[mine, k], side="left") for k in range(MEASURES)])
        return Active(np.repeat(np.arange(len(at)), MEASURES), (at + np.arange(MEASURES) * RANGES).ravel(), len(at))

    model: Model = fit_with_prior(rows(trusted), rows(~trusted), MEASURES * RANGES)
    return scored(docs, model, partial(ranges, cuts=cuts), held_out)


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure it by."""
    return quality_scores(documents(spark, base), read_table(spark, base, "labels"), fold(3, 1))
