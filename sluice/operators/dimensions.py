"""Slowly changing dimensions and row-level table changes, as DataFrame jobs.

* :func:`latest_per_key` picks one source row per key (latest change time,
  fixed tiebreak), the step every merge needs first;
* :func:`keyed_merge` updates matching rows and inserts the rest (a MERGE
  without delete), with an optional extra match condition;
* :func:`scd1_upsert`, :func:`scd2_apply` and :func:`scd3_apply` maintain
  type 1, 2 and 3 dimensions;
* :func:`update_where`, :func:`delete_where` and :func:`as_of` cover row
  updates, deletes and point-in-time reads.

Keys compare with ``=``: a NULL key never matches and is inserted as it is.
Tracked columns compare null-safely, so a NULL moving between columns is a
change.  Joins keep the (usually smaller) change set on the right so Spark
can broadcast it when its measured size allows; otherwise both sides are
shuffled on the key and adaptive execution splits skewed key partitions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN_END = dt.datetime(9999, 12, 31)


def open_end() -> Column:
    """The end timestamp of an open version, 9999-12-31 00:00:00 UTC."""
    return F.to_timestamp(F.lit("9999-12-31T00:00:00Z"))


def null_safe_equal(cols: list[str], left: str, right: str) -> Column:
    """True when every column is equal between two prefixed sides, NULL equal to NULL."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols], F.lit(True))


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest ``order_by`` tuple (NULL lowest, strings by code point).

    ``max_by`` aggregates partially before the shuffle, so a hot key never
    brings all of its rows into one task.  Rows with a NULL key are dropped.
    """
    others = [c for c in df.columns if c not in keys]
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.filter(cond).groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.struct(*order_by)).alias("__w"))
            .select(*keys, *[F.col(f"__w.{c}").alias(c) for c in others])
            .select(*df.columns))


def keyed_merge(target: DataFrame, source: DataFrame, keys: list[str],
                extra_match: list[str] | None = None) -> DataFrame:
    """MERGE without delete: matched target rows take every non-key source value, NULL included;
    unmatched source rows are inserted; unmatched target rows stay.

    A target row matches when all ``keys`` and ``extra_match`` columns are
    equal (``=``, so NULL never matches).  A target row that several source
    rows match is an error.
    """
    on = keys + list(extra_match or [])
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols]).withColumn("__hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(f"t_{c}") == F.col(f"s_{c}") for c in on])
    has_key = reduce(lambda a, b: a & b, [F.col(f"s_{c}").isNotNull() for c in on])
    rest = [c for c in s.columns if c not in {f"s_{c}" for c in on}]
    by_key = (s.filter(has_key).groupBy(*[f"s_{c}" for c in on])
              .agg(F.count("*").alias("__n"), F.any_value(F.struct(*rest)).alias("__r")).select("*", "__r.*").drop("__r"))
    joined = t.join(by_key, cond, "left")
    several = F.raise_error(F.lit(f"several source rows match one target row on {', '.join(on)}"))
    hit = F.when(F.col("__n") > 1, several.cast("boolean")).otherwise(F.col("__hit"))
    updated = joined.select(*[F.when(hit, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols])
    inserted = s.join(t, cond, "left_anti").select(*[F.col(f"s_{c}").alias(c) for c in cols])
    return updated.unionByName(inserted)


def scd1_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Type 1: a matched key takes the source row; new keys are inserted; rows with a NULL key
    in the source are inserted as they are.  ``source`` holds at most one row per non-NULL key."""
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    keyed, unkeyed = source.filter(has_key), source.filter(~has_key)
    kept = target.join(keyed.select(*keys), keys, "left_anti")
    return kept.unionByName(keyed.select(*target.columns)).unionByName(unkeyed.select(*target.columns))


def scd3_apply(target: DataFrame, source: DataFrame, keys: list[str], tracked: str,
               prev: str) -> DataFrame:
    """Type 3: matched rows take the source values; ``prev`` becomes the old ``tracked`` value
    only when ``tracked`` really changes (null-safe, exact text).  New keys and NULL-key
    source rows are inserted with ``prev`` NULL."""
    cols = target.columns
    value_cols = [c for c in cols if c != prev]
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    keyed, unkeyed = source.filter(has_key), source.filter(~has_key)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = keyed.select(*[F.col(c).alias(f"s_{c}") for c in value_cols]).withColumn("__hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys])
    joined = t.join(s, cond, "left")
    changed = ~F.col(f"t_{tracked}").eqNullSafe(F.col(f"s_{tracked}"))
    out = []
    for c in cols:
        if c == prev:
            out.append(F.when(F.col("__hit") & changed, F.col(f"t_{tracked}"))
                       .otherwise(F.col(f"t_{prev}")).alias(c))
        else:
            out.append(F.when(F.col("__hit"), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    updated = joined.select(*out)
    inserted = (s.join(t, cond, "left_anti").select(*[F.col(f"s_{c}").alias(c) for c in value_cols])
                .withColumn(prev, F.lit(None).cast("string")))
    return updated.unionByName(inserted).unionByName(
        unkeyed.select(*value_cols).withColumn(prev, F.lit(None).cast("string"))).select(*cols)


def scd2_apply(history: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
               effective: Column, status: str = "active_status", start: str = "start_date",
               end: str = "end_date", noted: dict[str, Column] | None = None) -> DataFrame:
    """Type 2: close changed active versions and open new ones at the source row's effective time.

    ``source`` holds one row per key and ``effective`` is evaluated on it (a
    literal for one time per batch, or a column such as ``changed_at``).
    A key whose active versions all differ from the source gets those
    versions closed (``'N'``, end = effective time) and one new ``'Y'``
    version ending 9999-12-31; a key with no active version just gets the new
    version.  Keys absent from the source and closed versions are unchanged.
    Applying the same source twice changes nothing.  ``noted`` fills further
    columns of the history in the versions that this call opens.
    """
    hist_cols = history.columns
    is_active = F.col(status) == "Y"
    active = history.filter(is_active)
    inactive = history.filter(~F.coalesce(is_active, F.lit(False)))
    src = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in tracked], effective.alias("__eff"))
    # Only versions of the source's keys are grouped; a key is unchanged when any of its active versions equals the source.
    same = null_safe_equal(tracked, "", "s_")
    known = active.join(src, keys).groupBy(*keys).agg(F.bool_or(same).alias("__same"))
    opened = src.join(known, keys, "left").filter(~F.coalesce("__same", F.lit(False)))
    replaced = opened.filter(F.col("__same").isNotNull()).select(*keys, "__eff", F.lit(True).alias("__closes"))
    closed = active.join(replaced, keys, "left").select(*[
        F.when(F.col("__closes"), new).otherwise(F.col(c)).alias(c) if new is not None else F.col(c)
        for c in hist_cols for new in [{status: F.lit("N"), end: F.col("__eff")}.get(c)]])
    new_rows = opened.select(*keys, *[F.col(f"s_{c}").alias(c) for c in tracked],
                             F.lit("Y").alias(status), F.col("__eff").alias(start), open_end().alias(end)).withColumns(noted or {})
    return inactive.unionByName(closed).unionByName(new_rows.select(*hist_cols))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows where ``predicate`` is true get the new values; false or unknown rows are unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is false or unknown stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def as_of(history: DataFrame, at: dt.datetime, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions valid at ``at`` under half-open intervals ``[start, end)``."""
    ts = F.to_timestamp(F.lit(at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S") + "Z"))
    return history.filter((F.col(start) <= ts) & (ts < F.col(end)))


def with_version_at(facts: DataFrame, history: DataFrame, key: str, time: str, values: dict[str, str], created: str,
                    start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Each row of ``facts`` with what the type-2 ``history`` said of its ``key`` at its ``time``.

    ``values`` names the history's columns to add and what they are called
    there.  Every fact stays once; without a version at its time, or without a
    key or time, the added columns are NULL.  Where late changes made versions
    overlap, the one of the greatest ``created`` counts (NULL is lowest).

    A replaced version ends where the next one starts, so from the earliest
    start among the versions created after it, one of those always counts.
    Cutting each version there leaves at most one match for a fact: the join
    needs no grouping, and adaptive execution may split a key with many facts.
    """
    later = Window.partitionBy(key).orderBy(F.col(created).desc_nulls_last(), F.col(start).desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = (history.filter(F.col(key).isNotNull()).withColumn("__until", F.least(F.col(end), F.min(start).over(later)))
                .filter(F.col(start) < F.col("__until"))
                .select(F.col(key).alias("__key"), F.col(start).alias("__from"), "__until", *[F.col(c).alias(f"__{name}") for c, name in values.items()]))
    fits = (F.col(key) == F.col("__key")) & (F.col(time) >= F.col("__from")) & (F.col(time) < F.col("__until"))
    return facts.join(versions, fits, "left").select(*facts.columns, *[F.col(f"__{name}").alias(name) for name in values.values()])


def row_fingerprint(cols: list[str]) -> Column:
    """64-bit fingerprint of a row's tracked columns that also encodes where NULLs are.

    Plain ``xxhash64`` skips NULL inputs, so ``(5, NULL)`` and ``(NULL, 5)``
    would hash alike; hashing the NULL pattern as well tells them apart.
    """
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(nulls, *cols)
