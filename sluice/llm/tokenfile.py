"""Token-id shards in patched frame-of-reference blocks.

A shard holds the ids of whole documents, in ascending doc_id order over all
shards.  Its ids are cut into blocks of 256.  A block stores its minimum, then
each id's distance from it in as many bits as nine tenths of them need; the
distances that need more go to an exception list.  An index of block starts
lets a reader decode any range of ids without the blocks before it.

Shard layout, little-endian: magic, counts of documents, ids and exceptions;
doc ids, their validity, lengths; per block minimum, bit width, byte start and
first exception; exception positions and distances; packed distances.

Shards are rows of a Parquet table (part, shard, documents, ids, image), so any
store that Spark writes to can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import documents
from sluice.llm.tokens import encoder, tokenizer_file
from sluice.session import new_run_dir

MAGIC = b"PFOR"
HEADER = struct.Struct("<4sQQQ")
BLOCK = 256
#: Share of a block's ids that its bit width must hold.
FITTING = 0.9
#: Ids after which a shard is closed, at the end of a document.
SHARD_IDS = 1 << 20

SHARD_SCHEMA = "part int, shard int, documents long, ids long, image binary"


def _transpose(values: np.ndarray, width: int, back: bool) -> np.ndarray:
    """Pack rows of 64 integers into ``width`` 64-bit words each, or take them out again."""
    out = np.zeros((64 if back else width, values.shape[0]), dtype=np.uint64)
    columns, mask = np.ascontiguousarray(values.T), np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        spill = shift + width - 64
        if back:
            out[i] = columns[word] >> np.uint64(shift)
            if spill > 0:
                out[i] |= columns[word + 1] << np.uint64(64 - shift)
            out[i] &= mask
        else:
            out[word] |= columns[i] << np.uint64(shift)
            if spill > 0:
                out[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T)


def encode_shard(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The shard of these documents; ``ids`` are the token ids of all of them, one after the other."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint64)
    padded[:len(ids)] = ids
    table = padded.reshape(blocks, BLOCK)
    lowest = table.min(axis=1, initial=np.iinfo(np.uint64).max) if blocks else np.zeros(0, np.uint64)
    table = table - lowest[:, None]
    common = np.partition(table, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)] if blocks else lowest
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    rare = (table >> widths[:, None].astype(np.uint64)) > 0
    row, column = np.nonzero(rare)
    beyond = table[row, column]
    table[row, column] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint64) * np.uint64(BLOCK // 8))]).astype(np.uint64)
    payload = np.zeros(int(starts[-1]), dtype=np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        packed = _transpose(table[at].reshape(-1, 64), width, back=False).astype("<u8").view(np.uint8)
        payload[starts[at].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)] = packed.reshape(len(at), -1)
    parts = [
        np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], "u1"),
        np.array(lengths, "<u8"), lowest.astype("<u4"), widths, starts.astype("<u8"),
        np.searchsorted(row, np.arange(blocks + 1)).astype("<u8"), column.astype("u1"), beyond.astype("<u4"), payload,
    ]
    return HEADER.pack(MAGIC, len(doc_ids), len(ids), len(row)) + b"".join(part.tobytes() for part in parts)


class Shard:
    """Reads a shard: its documents, and any range of its ids."""

    def __init__(self, image: bytes):
        magic, documents_, self.ids, exceptions = HEADER.unpack_from(image)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        blocks, at = -(-self.ids // BLOCK), HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(image, kind, count, at)
            at += found.nbytes
            return found

        doc_ids, valid = take("<i8", documents_), take("u1", documents_)
        self.doc_ids = [int(d) if v else None for d, v in zip(doc_ids, valid)]
        self.lengths = take("<u8", documents_).astype(np.int64)
        self._lowest, self._widths = take("<u4", blocks), take("u1", blocks)
        self._starts, self._first = take("<u8", blocks + 1).astype(np.int64), take("<u8", blocks + 1).astype(np.int64)
        self._column, self._beyond = take("u1", exceptions), take("<u4", exceptions)
        self._payload = np.frombuffer(image, "u1", offset=at)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard; decodes only the blocks that hold them."""
        a, b = start // BLOCK, -(-stop // BLOCK)
        table = np.zeros((b - a, BLOCK), dtype=np.uint64)
        for width in np.unique(self._widths[a:b]).tolist():
            if width:
                at = np.flatnonzero(self._widths[a:b] == width)
                size = width * BLOCK // 8
                words = self._payload[self._starts[a:b][at][:, None] + np.arange(size)].view("<u8")
                table[at] = _transpose(words.reshape(-1, width), width, back=True).reshape(-1, BLOCK)
        x, y = self._first[a], self._first[b]
        row = np.repeat(np.arange(b - a), np.diff(self._first[a:b + 1]))
        table[row, self._column[x:y]] = self._beyond[x:y]
        table += self._lowest[a:b, None]
        return table.reshape(-1)[start - a * BLOCK:stop - a * BLOCK].astype("<u4")


def _write(batches: Iterator[pa.RecordBatch], path: str, end_id: int, shard_ids: int) -> Iterator[pa.RecordBatch]:
    encode, end, part = encoder(path), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
    doc_ids, texts, held, shard = [], [], 0, 0

    def close() -> pa.RecordBatch:
        image = encode_shard(doc_ids, [len(x) // 4 for x in texts], np.frombuffer(b"".join(texts), "<u4"))
        return pa.RecordBatch.from_pylist(
            [{"part": part, "shard": shard, "documents": len(doc_ids), "ids": held, "image": image}],
            schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("documents", pa.int64()),
                              ("ids", pa.int64()), ("image", pa.binary())]))

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(encode(text.as_py() or "") + end)
            held += len(texts[-1]) // 4
            if held >= shard_ids:
                yield close()
                doc_ids, texts, held, shard = [], [], 0, shard + 1
    if doc_ids:
        yield close()


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of every document, in doc_id order (nulls first), as token shards under ``path``.

    A null text is empty: its document is the end id alone.  Documents with
    equal doc_id lie next to each other, ordered by text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(partial(_write, path=tokenizer_path, end_id=end_id, shard_ids=shard_ids), SHARD_SCHEMA)
     .write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, image in zip(batch.column(0).to_pylist(), batch.column(1)):
            shard = Shard(image.as_py())
            ids = shard.read(0, shard.ids)
            ends = np.cumsum(shard.lengths)
            crcs = [zlib.crc32(ids[end - length:end]) for end, length in zip(ends.tolist(), shard.lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.doc_ids, pa.int64()), pa.array(first + ends - shard.lengths),
                 pa.array(shard.lengths), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(shards: DataFrame) -> DataFrame:
    """Documents of a shard table: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each part file crosses the unpartitioned window.
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids")).select("part", before.alias("part_start"))
    inside = F.sum("ids").over(Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    starts = (shards.select("part", "shard", (inside - F.col("ids")).alias("inside")).join(parts, "part")
              .select("part", "shard", (F.col("inside") + F.col("part_start")).alias("first")))
    return (shards.select("part", "shard", "image").join(starts, ["part", "shard"]).select("first", "image")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token shards, ids of word-level BPE, and list its documents from those files."""
    path = new_run_dir(spark, "token-shards")
    write_shards(documents(spark, base), tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_documents(spark.read.schema(SHARD_SCHEMA).parquet(path))
