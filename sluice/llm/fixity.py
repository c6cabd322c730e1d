"""Fixity audit of web archives: Merkle trees over offset ranges find the records in which two replicas differ.

A leaf is the digest of one record.  A node is the digest of the leaves in a
range of 64 KiB of offsets, or of sixteen neighbouring nodes.  Replicas compare
the roots of their archives and look below a node only where it differs, so
sound archives cost one comparison and a damaged record is found along its branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import kept

RANGE_BITS = 16
FAN_BITS = 4


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """Pages (page_id, url, html) as WARC resource records: archive, offset, page_id and the record's bytes.

    Pages are dealt to archives of about ``per_archive`` by a hash.  Nulls are
    written as empty; equal rows are records of their own.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    archives = max(1, pages.count() // per_archive)
    records = pages.select(F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(archives)).alias("archive"), "page_id",
                           F.concat(head.cast("binary"), html, F.lit(b"\r\n\r\n")).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "page_id", "record")


def _joined(children: Column) -> Column:
    """Digest of (position, digest) pairs in order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(children)),
                                           lambda c: F.concat_ws(":", c["at"].cast("string"), c["digest"])), ","), 256)


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Tables (archive, at, digest) from the leaves up to the roots."""
    levels = [leaves]
    for level in range(height):
        bits = RANGE_BITS if level == 0 else FAN_BITS
        levels.append(kept(levels[-1].groupBy("archive", F.shiftright("at", bits).alias("up"))
                           .agg(_joined(F.struct("at", "digest")).alias("digest"))
                           .select("archive", F.col("up").alias("at"), "digest"), "merkle"))
    return levels


def differing_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``, both (archive, offset, record).

    Returns archive, offset, problem (changed, missing or extra) and both
    digests.  Offsets are those of the archive's index, so a damaged record
    does not move the others.  A null record is an empty one; several records
    at one offset are compared together.  Equal or empty replicas give no rows.
    """
    def leaves(records: DataFrame) -> DataFrame:
        digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
        return kept(records.groupBy("archive", F.col("offset").alias("at"))
                    .agg(F.array_join(F.array_sort(F.collect_list(digest)), ",").alias("digest")), "merkle")

    ours, theirs = leaves(original), leaves(replica)
    furthest = ours.unionByName(theirs).agg(F.max("at")).first()[0] or 0
    height = 1 + -(-max(0, int(furthest).bit_length() - RANGE_BITS) // FAN_BITS)
    ours, theirs = _levels(ours, height), _levels(theirs, height)
    suspects = None
    for level in range(height, -1, -1):
        a, b = ours[level], theirs[level]
        if suspects is not None:
            up = F.shiftright("at", RANGE_BITS if level == 0 else FAN_BITS)
            a, b = (side.withColumn("up", up).join(suspects, ["archive", "up"], "left_semi").drop("up") for side in (a, b))
        a, b = a.withColumnRenamed("digest", "expected"), b.withColumnRenamed("digest", "found")
        wrong = a.join(b, ["archive", "at"], "full_outer").filter(~F.col("expected").eqNullSafe(F.col("found")))
        if level:
            suspects = kept(wrong.select("archive", F.col("at").alias("up")), "merkle")
    problem = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return wrong.select("archive", F.col("at").alias("offset"), problem.alias("problem"), "expected", "found")
