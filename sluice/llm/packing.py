"""Best-fit packing of tokenized documents into training sequences of fixed length.

Each partition packs its own pieces best-fit, largest first, and closes the
sequences that are full or nearly so.  The underfull ones become items of a
next round, where groups of them from many partitions are packed again, and so
on until one group holds all that is left or another round would save next to
nothing.  Most documents never move; a round shuffles only what is still open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import documents, kept
from sluice.llm.tokens import encoder, tokenizer_file

#: Open sequences that one task packs in a later round.
GROUP = 50_000
#: A round that closes less than this share of the open sequences is the last.
LEAST_GAIN = 0.01

SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long, filled long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items largest first, each into the fullest bin that has room.

    Returns each item's bin and offset, and each bin's fill.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_no = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_no = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = bin_no, fills[bin_no]
        fills[bin_no] += length
        by_room[room - length].append(bin_no)
        rooms |= 1 << (room - length)
    return bins, offsets, np.array(fills, dtype=np.int64)


def pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all of full capacity, but the first may be shorter."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def _pack_partition(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(path), end_id.to_bytes(4, "little")
    found: list[tuple] = []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            found.extend((doc_id, k, start, length, zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(pieces(len(ids) // 4, capacity)))
    if not found:
        return
    columns = list(zip(*found))
    bins, offsets, fills = best_fit(np.array(columns[3], dtype=np.int64), capacity)
    columns += [bins + (TaskContext.get().partitionId() << 28), offsets, fills[bins]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(column, type=pa.int32() if k == 1 else pa.int64()) for k, column in enumerate(columns)],
        names=[part.split()[0] for part in SCHEMA.split(", ")])


def _pack_group(key: tuple, rows: pd.DataFrame, level: int, capacity: int) -> pd.DataFrame:
    """Pack the open sequences of one group; their documents keep their places inside them."""
    rows = rows.sort_values(["sequence_id", "offset"], ignore_index=True)
    first = ~rows["sequence_id"].duplicated().to_numpy()
    item = np.cumsum(first) - 1
    bins, offsets, fills = best_fit(rows["filled"].to_numpy()[first], capacity)
    rows["offset"] += offsets[item]
    rows["sequence_id"] = (level << 56) + (int(key[0]) << 28) + bins[item]
    rows["filled"] = fills[bins[item]]
    return rows.drop(columns="packing_group")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   group: int = GROUP) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text, ...) in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    the end id alone.  Only a document longer than a sequence is cut.  Returns
    one row per piece: doc_id (kept as it is, null or repeated), piece, start,
    length, ids_crc32, sequence_id and offset, the pieces of a sequence being
    gapless from offset 0.  No documents give no rows.
    """
    placed = kept(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_pack_partition, path=tokenizer_path, end_id=end_id, capacity=capacity), SCHEMA), "packing")
    nearly_full = capacity - capacity // 1024
    done, level = [placed.filter(F.col("filled") >= nearly_full)], 0
    rest = placed.filter(F.col("filled") < nearly_full)
    open_now = rest.filter("offset = 0").count()
    while open_now > 1:
        level += 1
        groups = -(-open_now // group)
        spread = F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups))
        placed = kept(rest.withColumn("packing_group", spread).groupBy("packing_group").applyInPandas(
            partial(_pack_group, level=level, capacity=capacity), SCHEMA), "packing")
        left = placed.filter("offset = 0").count()
        if groups == 1 or left > open_now * (1 - LEAST_GAIN):
            rest = placed
            break
        done.append(placed.filter(F.col("filled") >= nearly_full))
        rest = placed.filter(F.col("filled") < nearly_full)
        open_now = rest.filter("offset = 0").count()
    for part in done:
        rest = rest.unionByName(part)
    return rest.drop("filled")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document of the corpus in sequences of 2048 byte-level BPE tokens."""
    return pack_documents(documents(spark, base), tokenizer_file("byte_bpe_50k.json"))
