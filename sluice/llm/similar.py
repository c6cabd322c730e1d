"""Classes of similar sets: candidates from shared keys, and connected components of confirmed links.

Every set posts a few keys so chosen that two similar sets share one.  Pairs
within a key's list are never all written out.  First each set is compared with
one member of its list, drawn anew for each list.  Near copies share many lists,
so this joins almost all of a group.  Then only pairs whose sets are still in
different classes are compared.  A link left out this way lies inside one class,
so the classes are those of all links.

Sizes and parities rule out most pairs within the join.  A parity tells for each
of some buckets whether an odd number of members falls into it, so two sets
differ in at least as many members as their parities differ in bits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import free_shuffles, kept


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked node and the smallest node it reaches (node, root).

    Alternates two steps until nothing changes: neighbours larger than a node,
    then those smaller, are linked to the smallest of its neighbourhood.
    """
    links, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b"), None
    while True:
        links = kept(links.distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))


def parities(hashes: np.ndarray, starts: np.ndarray, longs: int) -> np.ndarray:
    """Parity of each non-empty set ``hashes[starts[i]:starts[i + 1]]`` over 64 buckets in each of ``longs`` integers."""
    if not len(hashes):
        return np.zeros((len(starts) - 1, longs), dtype=np.int64)
    bits, part = np.uint64(1) << (hashes >> np.uint64(58)), (hashes >> np.uint64(40)) % np.uint64(longs)
    return np.stack([np.bitwise_xor.reduceat(np.where(part == k, bits, np.uint64(0)), starts[:-1]) for k in range(longs)], axis=1).view(np.int64)


def parity_columns(longs: int) -> list[Column]:
    """The integers of the column ``parity`` as columns of their own, which take less room in a shuffle."""
    return [F.col("parity")[k].alias(f"parity{k}") for k in range(longs)]


def may_be_similar(x: Callable[[str], Column], y: Callable[[str], Column], percent: int, longs: int) -> Column:
    """Whether size and parity leave room for a similarity of ``percent`` per cent; no pair that has it fails."""
    a, b = x("size"), y("size")
    apart = sum((F.bit_count(x(f"parity{k}").bitwiseXOR(y(f"parity{k}"))) for k in range(longs)), F.lit(0))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (apart * (100 + percent) <= (a + b) * (100 - percent))


def posted(sets: DataFrame) -> DataFrame:
    """A posting for each non-null key in ``keys`` of a set: key, its place ``at``, and the two keys before it."""
    each = sets.select("*", F.posexplode("keys").alias("at", "key")).filter("key is not null")
    return each.withColumns({f"before{k}": F.get("keys", F.col("at") - k) for k in (1, 2)}).drop("keys")


def classes(postings: DataFrame, compatible: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
            confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classes of sets that confirmed links connect, (node, root); a set without a link is in none.

    ``postings``, as ``posted`` makes them from keys in one order for all sets,
    also has item and what ``compatible`` compares: a cheap test of two postings
    that no linked pair fails.  ``confirmed`` keeps the linked ones of candidate
    pairs (a, b).
    """
    values = [c for c in postings.columns if c not in ("key", "before1", "before2")]
    first = (postings.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "item").alias("turn"), *values)).alias("first"),
                                         F.min("item").alias("low"), F.max("item").alias("high")).filter("low < high"))
    to_first = (postings.join(first, "key").filter(F.col("item") != F.col("first.item"))
                .filter(compatible(F.col, lambda c: F.col("first." + c)))
                .select(F.col("item").alias("a"), F.col("first.item").alias("b")).distinct())
    links = kept(confirmed(to_first), "links")
    free_shuffles(links.sparkSession)
    joined = components(links)

    posted = (postings.join(joined, F.col("item") == F.col("node"), "left")
              .select("key", "before1", "before2", *values, F.coalesce("root", "item").alias("root")))
    mixed = posted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
    open_lists = posted.join(mixed, "key", "left_semi")
    x, y = open_lists.alias("x"), open_lists.alias("y")
    # A pair that shares a key just before this one comes from that key's list; the first key it shares always gives it.
    earlier = reduce(or_, (F.coalesce(F.col(f"x.before{i}") == F.col(f"y.before{j}"), F.lit(False)) for i in (1, 2) for j in (1, 2)))
    across = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & (F.col("x.item") < F.col("y.item")) & ~earlier
                     & compatible(lambda c: F.col("x." + c), lambda c: F.col("y." + c)))
              .select(F.col("x.item").alias("a"), F.col("y.item").alias("b")).distinct())
    return components(links.unionByName(kept(confirmed(across), "links")))


def similar_members(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets (item, members) share at least ``percent`` per cent of their union; a set may be given more than once."""
    # The shuffle that finds repeated sets is also that of both joins.
    members = members.dropDuplicates(["item"])
    a, b = (members.select(F.col("item").alias(side), F.col("members").alias(f"of_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(a, "a").join(b, "b").filter(shared * 100 >= union * percent).select("a", "b")


def bucket_counts(buckets: DataFrame, size: int) -> np.ndarray:
    """Total count of each bucket below ``size`` from rows (bucket, count); the table's size does not grow with the data."""
    seen = buckets.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[seen.column("bucket").to_numpy()] = seen.column("count").to_numpy()
    return counts
