"""Toxic documents, learned from confirmed toxic examples and unlabelled text.

Features are the byte sequences of five letters that a text holds, lower-cased
and with word starts marked, so word stems count in whatever form they appear.
Those whose share among toxic texts stands out most against unlabelled text are
used.  One occurrence in a long text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.pulearning import Active, Model, collected, fit_with_prior, fold, learning_sample, scored
from sluice.llm.tables import documents, kept
from sluice.llm.words import Slice, slices
from sluice.sources.landed import read_table

GRAM = 5
#: Hash values of letter sequences.
BUCKETS = 1 << 20
#: Sequences that a model uses.
FEATURES = 512
#: Toxic sample texts that must hold a sequence before it can count, and its least likelihood-ratio statistic (G).
LEAST_TEXTS = 5
LEAST_EVIDENCE = 30.0

#: Bytes of text handled at once; each takes some 50 bytes of working memory.
SLICE = 1 << 19

_LETTERS = np.full(256, 32, dtype=np.uint64)  # all that is no letter is one mark
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash bucket of each letter sequence of a slice."""
    letters = _LETTERS[part.data]
    if len(letters) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = letters[:-GRAM + 1].copy()
    for k in range(1, GRAM):
        joined = (joined << np.uint64(8)) | letters[k:len(letters) - GRAM + 1 + k]
    buckets = (joined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    texts = np.repeat(np.arange(len(part)), np.diff(part.bounds))[:len(buckets)]
    inside = texts == np.repeat(np.arange(len(part)), np.diff(part.bounds))[GRAM - 1:]
    return texts[inside], buckets[inside].astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        trusted = np.array(batch.column(0).to_pylist(), dtype=np.int64)
        for part in slices(batch.column(1), SLICE):
            texts, buckets = grams(part)
            found = np.unique(texts * BUCKETS + buckets)
            from_trusted = trusted[part.first + found // BUCKETS]
            for kind in (0, 1):
                counts[kind] += np.bincount(found[from_trusted == kind] % BUCKETS, minlength=BUCKETS)
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                     names=["bucket", "unlabelled", "trusted"])


def active(texts: pa.Array, chosen: np.ndarray) -> Active:
    """Chosen sequences that each text holds."""
    number = np.full(BUCKETS, -1, dtype=np.int64)
    number[chosen] = np.arange(len(chosen))
    found = [np.zeros(0, np.int64)]
    for part in slices(texts, SLICE):
        owner, buckets = grams(part)
        feature = number[buckets]
        held = feature >= 0
        found.append(np.unique((part.first + owner[held]) * FEATURES + feature[held]))
    pairs = np.concatenate(found)
    return Active(pairs // FEATURES, pairs % FEATURES, len(texts))


def _features(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = active(batch.column(1), chosen)
        ends = np.searchsorted(rows.texts, np.arange(rows.count + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.features, pa.int32()))],
            names=["trusted", "features"])


def learned(docs: DataFrame, labels: DataFrame, held_out: Column) -> tuple[Model, np.ndarray] | None:
    """A model and the letter sequences that it looks for; None where the toxic examples are too few to show any."""
    sample = kept(learning_sample(docs, labels, "toxic", held_out), "toxicity-sample")
    sizes = {r["trusted"]: r["count"] for r in sample.groupBy("trusted").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return None
    counts = (sample.mapInArrow(_count, "bucket long, unlabelled long, trusted long")
              .groupBy("bucket").agg(F.sum("unlabelled").alias("u"), F.sum("trusted").alias("t")))
    t, u = F.col("t") / sizes[True], (F.col("u") + 2) / (sizes[False] + 4)
    contrast = t * F.log(t / u)
    evidence = 2 * sizes[True] * (contrast + F.when(t < 1, (1 - t) * F.log((1 - t) / (1 - u))).otherwise(0))
    best = (counts.filter((F.col("t") >= LEAST_TEXTS) & (t > u) & (evidence >= LEAST_EVIDENCE))
            .orderBy(contrast.desc(), "bucket").limit(FEATURES).select("bucket"))
    chosen = np.array([r["bucket"] for r in best.collect()], dtype=np.int64)
    if not len(chosen):
        return None
    rows = sample.mapInArrow(partial(_features, chosen=chosen), "trusted boolean, features array<int>")
    return fit_with_prior(*collected(rows), FEATURES), chosen


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document of ``docs`` for toxicity, from 0 to 1.

    Learns from ``labels`` (doc_id, toxic) outside the held-out part.  A null
    or empty text has no features and gets the score of such texts.  Where the
    toxic examples are too few to tell them from other text, every document
    scores 0.  Repeated rows are scored alike; no documents give no rows.
    """
    found = learned(docs, labels, held_out)
    if found is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
                           F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model, chosen = found
    return scored(docs, model, partial(active, chosen=chosen), held_out)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more; all labels are learned from."""
    found = learned(docs, labels, F.lit(False))
    if found is None:
        return docs
    model, chosen = found

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(active(batch.column("text"), chosen)) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it by."""
    return toxicity_scores(documents(spark, base), read_table(spark, base, "labels"), fold(5, 0))
