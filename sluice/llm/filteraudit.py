"""What each filter of a chain removes, in every order of the chain.

A document's failures do not depend on the order of filters, so each document
is reduced to the letters of the filters it fails.  The counts of every order
follow from how many documents have which letters.

One filter asks whether an earlier document has the same text.  For it the
texts are dealt by range, parted by prefixes just long enough to tell a sample
of the texts apart.  Each range is put in a radix trie: texts share the path of
their common prefix, and where a text ends stands the smallest doc_id that has
it.  Only one copy of a text leaves each task for the tries.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import documents
from sluice.sources.landed import read_table

#: Bytes of text that one task puts in its trie.
RANGE_BYTES = 32 << 20
#: Ranges of a corpus at most, texts sampled for each to find where it ends, and characters of these that are looked at.
RANGES, SAMPLED, PREFIX = 1024, 16, 1024
CAPITALS, SIGNS = bytes(range(65, 91)), b"#$%&*|"

FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * len(text.decode()),
    "D": lambda text, words: len(text.translate(None, SIGNS)) < len(text),
}
#: The filter that removes repeated texts.
REPEATED = "E"


class Trie:
    """Texts by their shared prefixes; the end of each holds the smallest number inserted with it."""

    __slots__ = ("edge", "below", "least")

    def __init__(self, edge: bytes = b"", least: int | None = None):
        self.edge, self.below, self.least = edge, {}, least

    def insert(self, text: bytes, number: int) -> Trie:
        """Add a text, and return the node where it ends."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Trie(text[at:])
            elif not text.startswith(child.edge, at):
                child = node.below[text[at]] = child.split(_common(child.edge, text[at:at + len(child.edge)]))
            node, at = child, at + len(child.edge)
        node.least = number if node.least is None else min(node.least, number)
        return node

    def split(self, length: int) -> Trie:
        """Part this node's edge after ``length`` bytes; the new upper node, with this one below."""
        upper = Trie(self.edge[:length])
        self.edge = self.edge[length:]
        upper.below[self.edge[0]] = self
        return upper


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def range_ends(sample: list[tuple[bytes, int]], ranges: int) -> list[bytes]:
    """Prefixes that part sampled (text, size) into up to ``ranges`` ranges of like size: each just tells two neighbours apart."""
    sample = sorted(sample)
    total, ends = sum(size for _, size in sample), []
    for (text, _), (following, _), before in zip(sample, sample[1:], accumulate(size for _, size in sample)):
        if before * ranges >= total * (len(ends) + 1) and text != following:
            ends.append(following[:_common(text, following) + 1])
    return ends[:ranges - 1]


def _judge(batches: Iterator[pa.RecordBatch], ends: list[bytes], pieces: int) -> Iterator[pa.RecordBatch]:
    """Letters of the filters each text fails; a text goes on only if no smaller doc_id of this task has it."""
    seen: dict[bytes, int] = {}
    for batch in batches:
        failed, places, texts = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist()):
            text = text or b""
            words = text.split()  # parts bytes at the six ASCII blanks
            letters = "".join(letter for letter, fails in FILTERS.items() if fails(text, words))
            digest = hashlib.blake2b(text, digest_size=16).digest()
            goes_on = doc_id is not None and doc_id <= seen.get(digest, doc_id)
            if goes_on:
                seen[digest] = doc_id
            elif doc_id is not None:
                letters += REPEATED
            failed.append(letters)
            places.append(bisect_right(ends, text) * pieces + int.from_bytes(digest[:4]) % pieces if goes_on else (doc_id or 0) % (pieces * (len(ends) + 1)))
            texts.append(text if goes_on else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(failed, pa.string()), pa.array(places, pa.int32()),
                                          pa.array(texts, pa.binary())], names=["doc_id", "part", "failed", "range", "text"])


def _find_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the texts of a range in a trie, then mark those that a smaller doc_id has too."""
    trie, held = Trie(), []
    for batch in batches:
        ids = batch.column(0).to_pylist()
        nodes = [None if text is None else trie.insert(text, doc_id) for doc_id, text in zip(ids, batch.column(3).to_pylist())]
        held.append((batch.select(["doc_id", "part", "failed"]), ids, nodes))
    for batch, ids, nodes in held:
        failed = [letters + REPEATED if node is not None and node.least < doc_id else letters
                  for letters, doc_id, node in zip(batch.column(2).to_pylist(), ids, nodes)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(failed, pa.string())], names=["doc_id", "part", "failed"])


def failures(docs: DataFrame, part: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per document of ``docs`` (doc_id, text and the column ``part``) the letters of the filters it fails, as ``failed``.

    A null text is empty, a null part too.  A document without a doc_id repeats
    no other and is repeated by none; rows with the same doc_id and text are
    not copies of each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("string").alias("text"))
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    tries = size // range_bytes + 1
    # Beyond RANGES, each range is parted further by a hash of the texts.
    ranges, pieces = min(tries, RANGES), -(-tries // RANGES)
    # The sample only balances the ranges; every text is put in one.
    share = min(1.0, SAMPLED * ranges / max(n, 1))
    sample = rows.sample(share, seed=1).select(F.left("text", F.lit(PREFIX)), F.octet_length("text")).dropna().collect() if ranges > 1 else []
    ends = range_ends([(text.encode(), length) for text, length in sample], ranges)
    judged = rows.mapInArrow(partial(_judge, ends=ends, pieces=pieces), "doc_id long, part string, failed string, range int, text binary")
    return (judged.repartitionById(pieces * (len(ends) + 1), F.col("range")).select("doc_id", "part", "failed", "text")
            .mapInArrow(_find_repeated, "doc_id long, part string, failed string"))


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order of the filters and step, from ``failures`` and ``labels`` (doc_id, quality, toxic).

    Returns part, filter_order, step, kept after the step, removed by it,
    redundant (failing its filter, but removed earlier), unique_fails (failing
    no other filter), good_lost and toxic_lost (removed here, by label) and
    shapley (removed by the filter, summed over all orders).  Of a doc_id that
    is labelled twice, each label counts where either row has it; no documents
    give no rows.
    """
    marks = labels.filter("quality = 1 or toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    letters = [*FILTERS, REPEATED]
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("failed", letter)
    gone = F.expr("length(translate(failed, substring(filter_order, 1, step - 1), '')) < length(failed)")
    here = fails & ~gone

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    # Of a document's failed filters, each comes first in an equal share of the orders.
    first_in = F.lit(len(list(permutations(letters)))) / F.greatest(F.length("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(here).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"), total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * first_in.cast("long")).otherwise(0)).cast("long").alias("shapley"))


def audited_filters(spark: SparkSession, base: str) -> DataFrame:
    """The corpus's five filters in all their orders, for each language."""
    return interactions(failures(documents(spark, base), "lang"), read_table(spark, base, "labels"))
