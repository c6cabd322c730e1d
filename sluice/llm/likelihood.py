"""Quality rules with a log-likelihood ratio between a trusted and the raw corpus.

Words and word pairs are hashed into buckets.  How often each bucket occurs in
trusted documents and in all documents gives two multinomials.  A text's mean
log ratio of the two tells whether it reads like trusted text, whatever its
length.  A text's own words are taken out of the counts that judge it, so
trusted documents have no advantage and small corpora stay fair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import documents, kept
from sluice.llm.words import Slice, Words, shingles, slices, span_hashes, words
from sluice.sources.landed import read_table

BUCKETS = 1 << 15
#: Added to each bucket's count.
SMOOTHING = 1.0
#: Share of trusted documents that the cut may reject.
TRUSTED_LOSS = 0.002
#: Ids of trusted documents that may be broadcast (8 bytes each).
BROADCAST_IDS = 1 << 22

_SIGNS = np.zeros(256, dtype=bool)
_SIGNS[[ord(c) for c in "#*$%&|<>"]] = True


def _buckets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each word and word pair of a slice."""
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    if len(owner) < 2:
        return owner, (found.hashes % BUCKETS).astype(np.int64)
    pair = owner[1:] == owner[:-1]
    hashes = np.concatenate([found.hashes, shingles(found.hashes, 2)[pair]])
    return np.concatenate([owner, owner[1:][pair]]), (hashes % BUCKETS).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        trusted = np.array(batch.column(0).to_pylist(), dtype=bool)
        for part in slices(batch.column(1)):
            owner, buckets = _buckets(words(part))
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[trusted[part.first + owner]], minlength=BUCKETS)
    at = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                     names=["bucket", "raw", "trusted"])


def _ratios(found: Words, trusted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text of a slice; 0 without words."""
    owner, buckets = _buckets(found)
    pairs, own = np.unique(owner * BUCKETS + buckets, return_counts=True)
    owner, buckets = pairs // BUCKETS, pairs % BUCKETS
    size = np.bincount(owner, own, len(trusted))
    totals, mine = counts.sum(axis=1), own * trusted[owner]
    raw = np.log(counts[0, buckets] - own + SMOOTHING) - np.log(totals[0] - size[owner] + SMOOTHING * BUCKETS)
    target = np.log(counts[1, buckets] - mine + SMOOTHING) - np.log(totals[1] - size[owner] * trusted[owner] + SMOOTHING * BUCKETS)
    return np.bincount(owner, own * (target - raw), len(trusted)) / np.maximum(size, 1)


def _repeated_words(found: Words) -> np.ndarray:
    """Words of each text that lie in a run of three found twice or more in it."""
    texts = len(found.bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(found.bounds))
    if len(owner) < 3:
        return np.zeros(texts, np.int64)
    at = np.flatnonzero(owner[2:] == owner[:-2])
    runs = shingles(found.hashes, 3)[at]
    order = np.lexsort((runs, owner[at]))
    same = (np.diff(runs[order]) == 0) & (np.diff(owner[at][order]) == 0)
    again = np.append(same, False) | np.append(False, same)
    marked = np.zeros(len(owner), dtype=bool)
    for k in range(3):
        marked[at[order[again]] + k] = True
    return np.bincount(owner, marked, texts).astype(np.int64)


def _repeated_lines(part: Slice, found: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    begins = np.union1d(np.flatnonzero(part.data == 10) + 1, part.bounds[:-1])
    begins = begins[begins < len(part.data)]
    ends = np.append(begins[1:], len(part.data))
    ends = ends - (part.data[ends - 1] == 10) if len(ends) else ends
    worded = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, begins)
    begins, ends = begins[worded], ends[worded]
    owner = np.searchsorted(part.bounds, begins, side="right") - 1
    hashes = span_hashes(part.data, begins, ends)
    order = np.lexsort((hashes, owner))
    same = (np.diff(hashes[order]) == 0) & (np.diff(owner[order]) == 0)
    return np.bincount(owner[order][1:], same, len(part)).astype(np.int64) if len(order) > 1 else np.zeros(len(part), np.int64)


def _measure(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "trusted", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    for batch in batches:
        trusted = np.array(batch.column(1).to_pylist(), dtype=bool)
        for part in slices(batch.column(2)):
            found, n = words(part), len(part)
            owner = np.repeat(np.arange(n), np.diff(part.bounds))
            points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
            chars = np.bincount(np.repeat(np.arange(n), np.diff(found.bounds)), points[found.ends] - points[found.starts], n)
            mine = trusted[part.first:part.first + n]
            columns = [np.diff(found.bounds), chars.astype(np.int64), np.bincount(owner, _SIGNS[part.data], n).astype(np.int64),
                       _repeated_lines(part, found), _repeated_words(found), _ratios(found, mine, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, n), pa.array(mine), *map(pa.array, columns)], names=names)


def quality_rules(docs: DataFrame, trusted_ids: DataFrame, loss: float = TRUSTED_LOSS) -> DataFrame:
    """Measure every document of ``docs`` and decide whether to keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and ratio.  A document of fewer than 50
    words, or with over half of its words in repeated runs of three, fails.  Of
    the others those are kept whose ratio reaches the cut: the value that all
    but a share ``loss`` of the passing trusted documents reach, rounded down
    to a thousandth.  Without trusted documents all that pass are kept.  A null
    text has no words; repeated rows are judged alike.
    """
    ids = trusted_ids.select(F.col("doc_id").cast("long").alias("trusted_id")).filter("trusted_id is not null").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (rows.join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
            .select("doc_id", F.col("trusted_id").isNotNull().alias("trusted"), "text"))
    counted = (rows.select("trusted", "text").mapInArrow(_count, "bucket long, raw long, trusted long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toArrow())
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for k, name in enumerate(("raw", "trusted")):
        counts[k, counted.column("bucket").to_numpy()] = counted.column(name).to_numpy()
    measured = kept(rows.mapInArrow(partial(_measure, counts=counts), (
        "doc_id long, trusted boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, ratio double")), "quality-rules")
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    steps = (measured.filter(F.col("trusted") & ~failed).groupBy(F.floor(F.col("ratio") * 1000).alias("step")).count()
             .orderBy("step").collect())
    total, below, cut = sum(r["count"] for r in steps), 0, float("-inf")
    for row in steps:  # a few thousand steps, whatever the corpus
        below += row["count"]
        if below > loss * total:
            cut = row["step"] / 1000
            break
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("ratio") >= cut)).alias("kept"), "ratio")


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules over the corpus; documents labelled as good are the trusted ones."""
    labels = read_table(spark, base, "labels")
    return quality_rules(documents(spark, base), labels.filter("quality = 1"))
