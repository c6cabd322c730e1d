"""Near-duplicate documents from bottom-k sketches with one hash function.

A document's set is its distinct runs of words.  The smallest hashes of the set
are its sketch.  Two sets as similar as asked share most of their sketches, so
they share one of the values that are rarest in the corpus: inverted lists of
those values give the candidates that sizes and parities leave possible.  The
sketch of a pair's union estimates its similarity and drops the clearly
different; the full sets decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.similar import classes, may_be_similar, parities, parity_columns, posted, similar_members
from sluice.llm.tables import documents, free_shuffles, kept, text_key, without
from sluice.llm.words import shingles, slices, words

#: Values of a sketch.
SKETCH = 64
#: Of 64 sketch values, sets of similarity 0.8 share 51 on average, and fewer than this about once in a million pairs.
SHARED = 35
#: 64-bit integers of a set's parity.
PARITY = 4


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of each text, as sorted 64-bit hashes."""
    for part in slices(texts):
        found = words(part, lower=True)
        for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            yield np.unique(shingles(found.hashes[a:b], width).view(np.int64))


def _identity(values: np.ndarray) -> int:
    """One number for a whole set; equal sets have the same."""
    bits = values.view(np.uint64)
    return int(((bits * np.uint64(0xD6E8FEB86659FD93)) ^ (bits >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), _identity(s), s[:SKETCH], parities(s.view(np.uint64), np.array([0, len(s)]), PARITY)[0])
                 for s in _sets(batch.column(1), width)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array([f[0] for f in found], pa.int64()),
             pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.list_(pa.int64())),
             pa.array([f[3] for f in found], pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "item", "sketch", "parity"])


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            some = batch.slice(at, 256)
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(list(_sets(some.column(1), width)), pa.list_(pa.int64()))],
                                             names=["item", "members"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose sets of ``width``-word runs are similar to at least ``percent`` per cent.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links), kept (whether that is this one),
    text_key (xxhash64 of doc_id and text) and class_key (one number for each
    class, also where doc_ids repeat or are null).  Words lose case for A-Z only.  A
    text with fewer words is one run; one without words, or a null text, has an
    empty set, is linked with nothing and stays.  Rows that share a doc_id are
    judged each by its own text.  A null doc_id is never the smallest, and
    stays only where its class has no other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       text_key().alias("text_key"))
    sketches = kept(rows.mapInArrow(partial(_sketch, width=width), (
        "doc_id long, text_key long, n_shingles long, item long, sketch array<long>, parity array<long>")), "sketches")
    sets = kept(sketches.filter("n_shingles > 0").groupBy("item").agg(
        F.min(F.struct("text_key", "n_shingles", "sketch", "parity")).alias("s"), F.min("doc_id").alias("low"))
        .select("item", F.col("s.text_key").alias("text_key"), F.col("s.n_shingles").alias("size"), "s.sketch", "s.parity", "low"), "sets")
    free_shuffles(docs.sparkSession)
    # Both sides of the join take the same rows and columns, so one shuffle serves both.
    values = sets.select("item", F.explode("sketch").alias("value")).filter("item is not null").repartition("value")
    shared = (values.groupBy("value").agg(F.count("*").alias("count"), F.min("item").alias("low"), F.max("item").alias("high"))
              .filter("low < high").select("value", "count"))
    # Values that no other set has are the rarest; they take up places among those to post, but need no posting.
    ranked = values.join(shared, "value").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("values"))
    sized = ranked.join(sets.select("item", "size", *parity_columns(PARITY)), "item")
    # A set this small and all that are like it lie whole in their sketches.
    least = F.when(F.col("size") * 100 <= SKETCH * percent, F.ceil(F.col("size") * percent / 100)).otherwise(SHARED)
    room = F.greatest(F.size("values") - least + 1, F.lit(0)).cast("int")
    keys = F.transform(F.slice("values", F.lit(1), room), lambda v: v["value"])
    postings = kept(posted(sized.withColumn("keys", keys).drop("values")).drop("at"), "postings")
    free_shuffles(docs.sparkSession)

    def confirmed(pairs: DataFrame) -> DataFrame:
        # Each written first, so that Spark knows how few they are and sends them to the sketches and texts, not those to them.
        pairs = kept(pairs, "pairs")
        items = kept(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct(), "paired")
        paired = kept(sets.join(items, "item").select("item", "text_key", "sketch"), "paired-sets")
        a = paired.select(F.col("item").alias("a"), F.col("sketch").alias("of_a"))
        b = paired.select(F.col("item").alias("b"), F.col("sketch").alias("of_b"))
        union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH)
        alike = F.size(F.array_intersect(F.array_intersect(union, "of_a"), "of_b"))
        likely = kept(pairs.join(a, "a").join(b, "b").filter(alike * SKETCH >= F.size(union) * SHARED).select("a", "b"), "candidates")
        owners = kept(likely.select(F.explode(F.array("a", "b")).alias("item")).distinct()
                      .join(paired.select("item", "text_key"), "item"), "owners")
        members = (rows.join(owners, "text_key").select("item", "text")
                   .mapInArrow(partial(_full_sets, width=width), "item long, members array<long>"))
        return similar_members(likely, members, percent)

    found = classes(postings, lambda x, y: may_be_similar(x, y, percent, PARITY), confirmed)
    named = sets.join(found, F.col("item") == F.col("node"), "left").select("item", "low", F.coalesce("root", "item").alias("root"))
    smallest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    by_set = named.join(smallest, "root").select("item", "component_id", F.col("root").alias("class_key"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.drop("sketch", "parity").join(by_set, "item", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key", "class_key"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each class of near copies, exact ones included; columns stay as they are.

    The row with the smallest doc_id stays, one without a doc_id only where its
    class has no other.  Rows without words are in no class and all stay.
    """
    copies = kept(near_duplicates(docs, width, percent).filter("n_shingles > 0").groupBy("class_key", "doc_id", "text_key")
                  .agg(F.count("*").alias("rows")), "copies")
    first = kept(copies.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows"))
                                                 .alias("first")).select("first.*"), "first-copies")
    left = without(docs, copies.join(first.filter("rows = 1"), "text_key", "left_anti"))
    document = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), text_key().alias("text_key"))
    one = document.join(first.filter("rows > 1"), "text_key", "left_semi").dropDuplicates(["text_key"])
    return left.unionByName(one.select(*[F.col("document").getField(c).alias(c) for c in docs.columns]))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of the corpus: runs of four words, similarity of 0.8."""
    return near_duplicates(documents(spark, base), width=4).drop("text_key", "class_key")
