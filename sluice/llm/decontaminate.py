"""Benchmark decontamination: rare word runs find candidates, Smith-Waterman alignment decides.

Among any few neighbouring three-word runs of a test item, the one rarest in
the corpus is a seed.  A document that keeps six words of an item in a row
therefore holds one of its seeds, whatever else was edited.  Only the
neighbourhood of a seed is aligned with the item, word by word, so copies with
changed, dropped or added words still score high.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import documents, kept, text_key
from sluice.llm.words import Slice, Words, shingles, slices, words
from sluice.sources.landed import read_table

RUN = 3
#: Neighbouring runs of which the rarest is a seed.
NEIGHBOURS = 4
#: Bits of the filter that tells which runs of a text can be an item's; a false hit ends at the join with the items.
FILTER_BITS = 1 << 23
MATCH, OTHER, GAP = 2, -1, -1


def _runs(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run that lies within one text of a slice."""
    if len(found.hashes) < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    at = np.flatnonzero(owner[RUN - 1:] == owner[:len(owner) - RUN + 1])
    return at, shingles(found.hashes, RUN)[at]


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            found = words(part, lower=True)
            at, runs = _runs(found)
            owner = np.searchsorted(found.bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(part.first + owner)), pa.array(at - found.bounds[owner]),
                 pa.array(runs.view(np.int64)), pa.array(np.diff(found.bounds)[owner])], names=["item_id", "at", "run", "item_words"])


def run_filter(runs: DataFrame) -> np.ndarray:
    """A bit for each hash value that some run has; its size does not depend on the number of runs."""
    bit = F.col("run").bitwiseAND(FILTER_BITS - 1) + 1
    rows = (runs.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _held(runs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    low = (runs & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[low >> 3] >> (low & 7).astype(np.uint8)) & 1 > 0


def _count(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [np.zeros(0, np.uint64)]
        for part in slices(batch.column(0)):
            _, runs = _runs(words(part, lower=True))
            seen.append(runs[_held(runs, bits)])
        found, counts = np.unique(np.concatenate(seen), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["run", "count"])


def _passages(batches: Iterator[pa.RecordBatch], bits: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    """The surroundings of each text's seeds, with the seeds that they hold."""
    def text_of(part: Slice, found: Words, a: int, b: int) -> str:
        return part.data[found.starts[a]:found.ends[b - 1]].tobytes().decode("utf-8", "replace")

    for batch in batches:
        rows: list[tuple] = []
        for part in slices(batch.column(2)):
            found = words(part, lower=True)
            at, runs = _runs(found)
            held = _held(runs, bits)
            at, runs = at[held], runs[held]
            owner = np.searchsorted(found.bounds, at, side="right") - 1
            opens = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-2 * reach) > 2 * reach))
            for a, b in zip(opens.tolist(), np.append(opens[1:], len(at)).tolist()):
                text = owner[a]
                start = max(int(at[a]) - reach, int(found.bounds[text]))
                end = min(int(at[b - 1]) + RUN + reach, int(found.bounds[text + 1]))
                rows.append((part.first + int(text), start - int(found.bounds[text]), text_of(part, found, start, end),
                             np.unique(runs[a:b]).view(np.int64)))
        own = pa.array([r[0] for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(own), batch.column(1).take(own), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.string()), pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "first_word", "passage", "runs"])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score, as a share of a full match, and the word that it ends with."""
    steps = np.arange(len(passage) + 1) * -GAP
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, OTHER), above[1:] + GAP)
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + steps) - steps  # gaps along the passage
        at = int(above.argmax())
        if above[at] > best:
            best, end = int(above[at]), at - 1
    return best / (MATCH * max(1, len(item))), end


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for passage, item in zip(batch.column(4), batch.column(5)):
            a, b = (words(next(slices(pa.array([t.as_py()]))), lower=True).hashes for t in (item, passage))
            found.append(align(a, b))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), pa.array([f[0] for f in found], pa.float64()),
             pa.array([first + f[1] for first, f in zip(batch.column(3).to_pylist(), found)], pa.int64())],
            names=["doc_id", "text_key", "item_id", "similarity", "last_word"])


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold a test item or an edited copy of it.

    Returns a row for each document and item whose alignment reaches ``least``
    of a full match: doc_id, text_key (xxhash64 of doc_id and text), item_id,
    similarity and last_word, where the match ends.  Case is ignored for A-Z.
    Null and empty texts, and items of fewer than three words, match nothing.
    Repeated rows are reported once.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       text_key().alias("text_key"), text.alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("string").alias("item")).filter("item is not null").distinct()
    item_id = items.schema["item_id"].dataType.simpleString()
    runs = kept(items.mapInArrow(_item_runs, f"item_id {item_id}, at long, run long, item_words long"), "item-runs")
    longest = runs.agg(F.max("item_words")).first()[0] or 0
    counted = (rows.select("text").mapInArrow(partial(_count, bits=run_filter(runs)), "run long, count long")
               .groupBy("run").agg(F.sum("count").alias("count")))
    near = Window.partitionBy("item_id").orderBy("at").rowsBetween(0, NEIGHBOURS - 1)
    seeds = kept(runs.join(counted, "run", "left")
                 .select("item_id", F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "run")).over(near)["run"].alias("run"))
                 .distinct(), "seeds")
    passages = kept(rows.mapInArrow(partial(_passages, bits=run_filter(seeds), reach=longest + longest // 4 + RUN),
                                    "doc_id long, text_key long, first_word long, passage string, runs array<long>"), "passages")
    pairs = (passages.select("text_key", "first_word", F.explode("runs").alias("run")).join(seeds, "run")
             .select("text_key", "first_word", "item_id").distinct())
    aligned = (passages.drop("runs").distinct().join(pairs, ["text_key", "first_word"]).join(items, "item_id")
               .select("doc_id", "text_key", "item_id", "first_word", "passage", "item")
               .mapInArrow(_align, f"doc_id long, text_key long, item_id {item_id}, similarity double, last_word long"))
    best = F.max(F.struct("similarity", "last_word"))
    return (aligned.filter(F.col("similarity") >= least).groupBy("doc_id", "text_key", "item_id").agg(best.alias("best"))
            .select("doc_id", "text_key", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the corpus that leak benchmark items, with the items."""
    return leaks(documents(spark, base), read_table(spark, base, "benchmark")).drop("text_key")
