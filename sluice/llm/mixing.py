"""Mixing sources to target weights by Pareto order sampling, with DataFrame functions alone.

A source that is to give 1.3 times its words gives each document once, and a
further 0.3 of its words as a sample without repeats.  For the sample every
document draws a random number, turned into odds and divided by the odds of
its inclusion.  Documents are taken in ascending order of that quotient until
the source has its words, so the sample's size is fixed and not left to chance.

Where a source's order is cut is found by counting: words are summed for
ranges of the order, then within the range that holds the cut, until few
documents remain.  No task sorts or holds a source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.tables import documents, kept

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's place in the order, and bits that one count tells apart.
PLACE_BITS, STEP_BITS = 60, 12
#: Low bits of the place that part rows of one document that is repeated.
ROW_BITS = 16
#: Documents around a source's cut that are taken or left one by one.
LAST = 1000


def weighed_sources(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Each source (null included) with its size and its weight: ``weights`` in turn by code point, null last."""
    sources = kept(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                   .repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()), "mix-sources")
    # One row for each part crosses the unpartitioned window.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sources.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1 + F.col("before")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))
    return kept(sources.join(parts, "part").select("source", "source_size", weight.alias("weight")), "mix-sources")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` with ``target``: ``share`` of all sizes dealt by weight, none above ``most`` times its own size.

    What a full source leaves is dealt among the others, until none is above.
    """
    limit, level, full = F.col("source_size") * most, 0.0, -1
    while True:
        over = F.col("weight") * level > limit
        held, weight, now, total = sources.agg(
            F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
            F.count_if(over), F.sum("source_size")).first()
        if now == full or not weight:
            return sources.withColumn("target", F.when(over, limit).otherwise(F.col("weight") * level))
        level, full = (share * total - held) / weight, now


def _ranges(rows: DataFrame, open_cuts: DataFrame, bits: int, step: int) -> DataFrame:
    """Per source the range of the order, ``bits`` wide, in which its words run out.

    ``open_cuts`` has the wider range (from ``cut`` on) to look in and the words
    ``left`` for it.  Returns source, left (from the range's start on), cut (that
    start), n (documents in the range) and stop: where the range ends, or later
    ones as far as no more than LAST documents lie before.
    """
    words = (_with_source(rows, open_cuts).filter(F.shiftright("place", bits + step) == F.shiftright("cut", bits + step))
             .groupBy("source", "left", F.shiftright("place", bits).alias("range"))
             .agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    so_far = Window.partitionBy("source").orderBy("range")
    summed = words.withColumns({"words_so_far": F.sum("words").over(so_far), "n_so_far": F.sum("n").over(so_far)})
    fits = F.col("words_so_far") <= F.col("left")
    first = F.min(F.when(~fits, F.struct("range", "n")))
    n_before = F.coalesce(F.max(F.when(fits, F.col("n_so_far"))).over(Window.partitionBy("source")), F.lit(0))
    near = F.col("n_so_far") - F.col("n_before") <= LAST
    cut = summed.withColumn("n_before", n_before).groupBy("source").agg(
        (F.first("left") - F.sum(F.when(fits, F.col("words")).otherwise(0))).alias("left"),
        F.coalesce(first.getField("range"), F.max("range") + 1).alias("range"),
        F.coalesce(first.getField("n"), F.lit(0)).alias("n"), F.max(F.when(near, F.col("range"))).alias("last"))
    return cut.select("source", "left", F.shiftleft("range", bits).alias("cut"), "n",
                      F.shiftleft(F.greatest("range", "last") + 1, bits).alias("stop"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, null being a source too."""
    other = sources.withColumnRenamed("source", "source_")
    return rows.join(other, rows["source"].eqNullSafe(other["source_"])).drop("source_")


def sampled(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's sample ends: documents before ``cut`` are in it, and the rows listed in ``also``.

    ``rows`` (source, size, place, row) are taken in order of place while the
    ``left`` words of their source last.  Near the end, a document that does not
    fit is passed over for a later one that does.
    """
    found, still_open, bits = None, sources.select("source", "left", F.lit(0).cast("long").alias("cut")), PLACE_BITS
    while bits:
        step = min(STEP_BITS, bits)
        bits -= step
        cuts = kept(_ranges(rows, still_open, bits, step), "mix-cuts")
        last = (F.col("n") <= LAST) | F.lit(bits == 0)
        found = cuts.filter(last) if found is None else found.unionByName(cuts.filter(last))
        still_open = cuts.filter(~last).select("source", "left", "cut")
        if still_open.isEmpty():
            break
    near = (_with_source(rows, found).filter((F.col("place") >= F.col("cut")) & (F.col("place") < F.col("stop")))
            .groupBy("source").agg(F.first("left").alias("left"), F.array_sort(F.collect_list(F.struct("place", "row", "size"))).alias("near")))
    nothing = F.struct(F.col("left"), F.array().cast("array<bigint>").alias("rows"), F.lit(None).cast("struct<size:bigint,order:bigint,row:bigint>").alias("passed"))

    def take(state: Column, document: Column) -> Column:
        fits = document["size"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - document["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["rows"], F.array(document["row"]))).otherwise(state["rows"]).alias("rows"),
            F.when(fits, state["passed"]).otherwise(F.least(state["passed"], F.struct(document["size"], F.shiftright(document["place"], ROW_BITS).alias("order"), document["row"]))).alias("passed"))

    def close(state: Column) -> Column:
        # The smallest document passed over comes in after all where that misses the target by less.
        better = F.coalesce(state["passed"]["size"] < 2 * state["left"], F.lit(False))
        return F.when(better, F.concat(state["rows"], F.array(state["passed"]["row"]))).otherwise(state["rows"])

    also = near.select(F.col("source").alias("near_source"), F.aggregate("near", nothing, take, close).alias("also"))
    return found.join(also, found["source"].eqNullSafe(also["near_source"]), "left").select("source", "cut", "also")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
        preference: Column | None = None, seed: int = 0) -> DataFrame:
    """How many words a mix of sources takes from each document of ``docs`` (doc_id, text, source, ...).

    The sources, by code point and null last, have ``weights`` in turn and share
    ``share`` times all words by them.  None gives more than ``most`` times its
    words, nor does any document.  ``preference``, an expression over the
    columns of ``docs``, multiplies a document's odds of being in its source's
    sample; a null one counts as 1.

    Returns doc_id, size (words), source_size, target and taken: size times the
    copies taken.  A null text has no words.  Rows that are repeated are
    documents of their own, a null doc_id stays, and no documents give no rows.
    The same documents give the same mix.
    """
    text, odds = F.col("text").cast("string"), F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    # A number between 0 and 1, the same in every run.
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text), 11) + 0.5) / float(1 << 53)
    sizes = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             drawn.alias("drawn"), odds.alias("odds"), F.monotonically_increasing_id().alias("row")), "mix-sizes")
    dealt = targets(weighed_sources(sizes, weights), share, most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = kept(dealt.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
                   .withColumn("rate", F.coalesce(F.try_divide("left", "source_size"), F.lit(0.0))), "mix-sources")
    # q / (1 + q), which orders documents as the quotient q of their random odds and their odds of inclusion does.
    against, for_it = F.col("drawn") * (1 - F.col("rate")), (1 - F.col("drawn")) * F.col("rate") * F.col("odds")
    order = F.coalesce(F.try_divide(against, against + for_it), F.lit(1.0))
    top = 1 << (PLACE_BITS - ROW_BITS)
    place = (F.shiftleft(F.least(F.floor(order * top), F.lit(top - 1)).cast("long"), ROW_BITS)
             + F.pmod(F.xxhash64("row"), F.lit(1 << ROW_BITS)))
    rows = _with_source(sizes, sources.select("source", "rate")).select("doc_id", "source", "size", "row", place.alias("place"))
    # One written row for each source: its size is known, so a small table goes to every task and no source's rows are gathered.
    ends = kept(_with_source(sources, sampled(rows, sources)).select("source", "source_size", "target", "whole", "cut", "also"), "mix-ends")
    more = (F.col("place") < F.col("cut")) | F.coalesce(F.array_contains("also", F.col("row")), F.lit(False))
    copies = F.col("whole") + more.cast("long")
    return _with_source(rows, ends).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "source")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The corpus mixed by source, 5 to 2 to 1 in turn, to one and a half times its words."""
    return mix(documents(spark, base))
