"""Passages that repeat across a corpus, by content-defined chunks.

A gear hash rolls over the words of a text, so that its value depends on the
last four words only.  A chunk ends where that value is the lowest among eight
neighbours.  Cuts therefore move with the text when something is inserted
before it, and one comes at least every eight words.  Runs of whole chunks that
are just long enough to report are compared by digest, so common phrases in a
row are no passage; repeated runs that overlap make up a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import documents
from sluice.llm.words import Words, mixed, run_hashes, slices, words

#: A cut is the lowest value among this many neighbouring words.
NEIGHBOURS = 8
#: Words in a row that must repeat.  Copies of 50 words always share more, since cuts agree after 11 words.
LEAST_WORDS = 25


def chunk_starts(found: Words) -> np.ndarray:
    """First word of every chunk of a slice; a text's first word always starts one."""
    n = len(found.hashes)
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    gear = np.zeros(n, dtype=np.uint64)
    for back in range(min(4, n)):
        same = owner[back:] == owner[:n - back]
        gear[back:] += np.where(same, found.hashes[:n - back], 0).astype(np.uint64) << np.uint64(16 * back)
    value = mixed(gear)
    ends = np.zeros(n, dtype=bool)
    if n >= NEIGHBOURS:
        windows = np.lib.stride_tricks.sliding_window_view(value, NEIGHBOURS)
        lowest = windows.min(axis=1)
        lowest[owner[NEIGHBOURS - 1:] != owner[:n - NEIGHBOURS + 1]] = 0
        around = np.concatenate([np.zeros(NEIGHBOURS - 1, np.uint64), lowest, np.zeros(NEIGHBOURS - 1, np.uint64)])
        ends = np.lib.stride_tricks.sliding_window_view(around, NEIGHBOURS).max(axis=1) == value
    starts = np.ones(n, dtype=bool)
    starts[1:] = ends[:-1] | (owner[1:] != owner[:-1])
    return np.flatnonzero(starts)


def runs(found: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest runs of whole chunks with ``least`` words: from each chunk on, and up to each."""
    starts = chunk_starts(found)
    ends = np.append(starts[1:], len(found.hashes))
    text = np.searchsorted(found.bounds, starts, side="right")
    chunk = np.arange(len(starts))
    first = np.concatenate([chunk, np.searchsorted(starts, ends - least, side="right") - 1])
    last = np.concatenate([np.searchsorted(ends, starts + least), chunk])
    inside = (first >= 0) & (last < len(starts))
    first, last = first[inside], last[inside]
    pairs = np.unique((first * len(starts) + last)[text[first] == text[last]])
    return starts[pairs // max(1, len(starts))], ends[pairs % max(1, len(starts))]


def _runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2)):
            found = words(part)
            starts, ends = runs(found, least)
            owner = np.searchsorted(found.bounds, starts, side="right") - 1
            own = pa.array(part.first + owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array((starts - found.bounds[owner]).astype(np.int32)),
                 pa.array((ends - starts).astype(np.int32)), pa.array(run_hashes(found.hashes, starts, ends).view(np.int64))],
                names=["doc_id", "version", "first_word", "words", "digest"])


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Passages that occur more than once in ``docs``: every word lies in a repeated run of at least ``least`` words.

    Returns doc_id, first_word, words, first_doc_id (where the passage's first
    run occurs first, by doc_id and position) and original (whether its runs
    occur here first, so that dropping the others leaves one copy).  Where only
    a part was seen before, that part and the rest are passages of their own,
    which may be shorter than ``least``.  A passage's ends may miss up to eleven
    words.  Null and empty texts have none.  Rows equal in doc_id and text are
    one document.  A null doc_id comes first in order.
    """
    # Rows that share a doc_id are told apart by a short hash of their texts, as these columns cross the network for every run.
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("version"), text.alias("text"))
    every = rows.mapInArrow(partial(_runs, least=least), "doc_id long, version int, first_word int, words int, digest long")
    place = F.struct("doc_id", "version", "first_word")
    # A window rather than counts that are joined back, as the runs then cross the network once.
    alike = Window.partitionBy("digest")
    repeated = every.withColumns({"first": F.min(place).over(alike), "last": F.max(place).over(alike)}).filter("first < last")
    # What follows works on one document at a time, so its runs are brought together once.
    found = (repeated.select("doc_id", "version", "first_word", (F.col("first_word") + F.col("words")).alias("end"),
                             (place == F.col("first")).alias("original"), F.col("first.doc_id").alias("first_doc_id"))
             .repartition("doc_id", "version").distinct())
    # In this order both starts and ends rise, so what copies leave of an original run is one piece between two of them.
    along = Window.partitionBy("doc_id", "version").orderBy("first_word", "end")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    # Backwards, as a frame up to the last row would be summed anew for every row.
    after = Window.partitionBy("doc_id", "version").orderBy(F.desc("first_word"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    seen_to = F.when(F.col("original"), F.max(F.when(~F.col("original"), F.col("end"))).over(before))
    seen_from = F.when(F.col("original"), F.min(F.when(~F.col("original"), F.col("first_word"))).over(after))
    apart = F.coalesce(F.lag("end").over(along) <= F.col("first_word"), F.lit(True))
    pieces = (found.withColumns({"from": F.greatest("first_word", seen_to), "to": F.least("end", seen_from), "apart": apart.cast("int")})
              .withColumn("joined", F.sum("apart").over(along)).filter(F.col("from") < F.col("to")))
    turned = ~F.lag(F.struct("joined", "original")).over(along).eqNullSafe(F.struct("joined", "original"))
    return (pieces.withColumn("turned", turned.cast("int")).withColumn("passage", F.sum("turned").over(along))
            .groupBy("doc_id", "version", "passage")
            .agg(F.min("from").alias("first_word"), (F.max("to") - F.min("from")).alias("words"),
                 F.min_by("first_doc_id", F.struct("first_word", "end")).alias("first_doc_id"), F.first("original").alias("original"))
            .select("doc_id", "first_word", F.col("words").cast("long").alias("words"), "first_doc_id", "original"))


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Repeated passages of the corpus."""
    return repeated_passages(documents(spark, base))
