"""Unit dimension jobs: type-2 history maintenance, key quarantine and history checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.casts import INTEGER_TEXT
from sluice.operators import dimensions as dims
from sluice.operators import tables
from sluice.session import new_run_dir
from sluice.sources.landed import read_table

KEYS = ["pk1", "pk2"]
TRACKED = ["dim1", "dim2", "dim3", "dim4"]
HISTORY_COLUMNS = [*KEYS, *TRACKED, "active_status", "start_date", "end_date"]


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "unit_history")


def _updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "unit_updates")


def parsed_pk1(col="pk1"):
    """pk1 as BIGINT when it is an optionally signed integer with optional spaces, else NULL."""
    return F.when(F.col(col).rlike(INTEGER_TEXT), F.trim(F.col(col)).try_cast("bigint"))


def active_versions(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the unit history whose status is exactly 'Y': the versions a merge may match."""
    return _history(spark, base).filter(F.col("active_status") == "Y")


def history_as_of(spark: SparkSession, base: str, at: dt.datetime = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The unit dimension as it stood at ``at``, read from its type-2 history."""
    return dims.as_of(_history(spark, base), at).select(*KEYS, *TRACKED, "start_date")


def delete_where(spark: SparkSession, base: str) -> DataFrame:
    """The history without versions closed before 2024; rows with an unknown predicate stay."""
    cutoff = F.to_timestamp(F.lit("2024-01-01T00:00:00Z"))
    return dims.delete_where(_history(spark, base),
                             (F.col("active_status") == "N") & (F.col("end_date") < cutoff))


def lookup_current_version(spark: SparkSession, base: str, batch: int = 1) -> DataFrame:
    """Each source row of one batch with its active target version of the same key, if any."""
    src = (_updates(spark, base).filter(F.col("batch_id") == batch)
           .select(parsed_pk1().alias("pk1"), "pk2", *TRACKED))
    active = active_versions(spark, base).select(
        *[F.col(c).alias(f"target_{c}") for c in [*KEYS, *TRACKED]],
        F.col("start_date").alias("target_start_date"))
    cond = (F.col("pk1") == F.col("target_pk1")) & (F.col("pk2") == F.col("target_pk2"))
    return src.join(active, cond, "left")


def detect_changed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Source rows of batch 1 that are new keys or differ from their active version."""
    looked = lookup_current_version(spark, base).filter(F.col("pk1").isNotNull())
    same = dims.null_safe_equal(TRACKED, "", "target_")
    change = (F.when(F.col("target_pk1").isNull(), F.lit("new"))
              .when(~same, F.lit("changed")))
    return (looked.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
            .select(*KEYS, *TRACKED, "change_type"))


def stage_scd2_actions(spark: SparkSession, base: str) -> DataFrame:
    """Merge actions for detected changes: an insert per new key, a close and an insert per change."""
    changes = detect_changed_rows(spark, base)
    actions = F.when(F.col("change_type") == "new", F.array(F.lit("insert"))) \
        .otherwise(F.array(F.lit("close"), F.lit("insert")))
    return changes.select(F.explode(actions).alias("action"), *KEYS, *TRACKED)


def quarantine_reasons(updates: DataFrame) -> DataFrame:
    """Each source row with the reason it cannot be merged (NULL when it can).

    ``null_key``: pk1 or pk2 is NULL; ``bad_key``: pk1 is not an integer;
    ``conflict``: another row of the batch has the same key and other values.
    """
    pk1 = parsed_pk1()
    keyed = updates.withColumn("__pk1", pk1)
    values = F.struct(*TRACKED)
    w = Window.partitionBy("batch_id", "__pk1", "pk2")
    keyed = (keyed.withColumn("__lo", F.min(values).over(w))
             .withColumn("__hi", F.max(values).over(w)))
    reason = (F.when(F.col("pk1").isNull() | F.col("pk2").isNull(), F.lit("null_key"))
              .when(F.col("__pk1").isNull(), F.lit("bad_key"))
              .when(~F.col("__lo").eqNullSafe(F.col("__hi")), F.lit("conflict")))
    return keyed.withColumn("reason", reason)


def unit_updates_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Unit source rows set aside per batch, with the reason."""
    rows = quarantine_reasons(_updates(spark, base))
    return rows.filter(F.col("reason").isNotNull()).select("batch_id", "pk1", "pk2", "reason")


def clean_batch(updates: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
    """(one source row per mergeable key, quarantined rows) of one batch."""
    rows = quarantine_reasons(updates.filter(F.col("batch_id") == batch))
    good = (rows.filter(F.col("reason").isNull())
            .select(F.col("__pk1").alias("pk1"), "pk2", *TRACKED).dropDuplicates(KEYS))
    return good, rows.filter(F.col("reason").isNotNull()).select("batch_id", "pk1", "pk2", "reason")


def effective_time(updates: DataFrame, batch: int):
    """The batch's effective time: its greatest ``extracted_at`` (one value, read once)."""
    return updates.filter(F.col("batch_id") == batch).agg(F.max("extracted_at")).first()[0]


def _ts(value: dt.datetime):
    return F.to_timestamp(F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"))


def apply_batch(spark: SparkSession, history: DataFrame, updates: DataFrame, batch: int,
                root: str) -> DataFrame:
    good, bad = clean_batch(updates, batch)
    bad.write.mode("append").parquet(f"{root}/quarantine")
    eff = effective_time(updates, batch)
    return dims.scd2_apply(history, good, KEYS, TRACKED, _ts(eff)).select(*HISTORY_COLUMNS)


def unit_scd2_apply(spark: SparkSession, base: str, batch: int = 1) -> DataFrame:
    """The unit history after one source batch, at the batch's effective time."""
    root = new_run_dir(spark, "unit_scd2_apply")
    out = apply_batch(spark, _history(spark, base), _updates(spark, base), batch, root)
    tables.replace_table(spark, "silver.unit_history", out, f"{root}/unit_history")
    return spark.read.table("silver.unit_history")


def unit_scd2_batch_sequence(spark: SparkSession, base: str) -> DataFrame:
    """The unit history after all source batches in order, each at its own effective time."""
    root = new_run_dir(spark, "unit_scd2_batch_sequence")
    updates = _updates(spark, base)
    tables.replace_table(spark, "silver.unit_history", _history(spark, base), f"{root}/unit_history")
    for b in [r[0] for r in updates.select("batch_id").distinct().orderBy("batch_id").collect()]:
        current = spark.read.table("silver.unit_history")
        out = apply_batch(spark, current, updates, b, root)
        tables.replace_table(spark, "silver.unit_history", out, f"{root}/unit_history")
    return spark.read.table("silver.unit_history")


def unit_history_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Per key: missing or repeated active versions, open-end errors, overlaps, gaps, bad intervals."""
    h = _history(spark, base)
    w = Window.partitionBy(*KEYS).orderBy("start_date", "end_date")
    per_key = Window.partitionBy(*KEYS)
    open_end = dims.open_end()
    rows = (h.withColumn("__prev_end", F.lag("end_date").over(w))
            .withColumn("__n", F.count(F.lit(1)).over(per_key))
            .withColumn("__active", F.count_if(F.col("active_status") == "Y").over(per_key)))
    issues = F.array(
        F.when(F.col("__active") == 0, F.lit("no_active")),
        F.when(F.col("__active") > 1, F.lit("many_active")),
        F.when((F.col("active_status") == "Y") & (F.col("end_date") != open_end), F.lit("active_not_open")),
        F.when(F.col("start_date") < F.col("__prev_end"), F.lit("overlap")),
        F.when(F.col("start_date") > F.col("__prev_end"), F.lit("gap")),
        F.when(F.col("end_date") <= F.col("start_date"), F.lit("bad_interval")))
    return (rows.select(*KEYS, F.explode(issues).alias("issue"), F.col("__n").alias("n_versions"))
            .filter(F.col("issue").isNotNull()).distinct())


def unit_attribute_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each attribute that changed from one version of a unit to the next: what, when, from what and to what."""
    following = Window.partitionBy(*KEYS).orderBy("start_date")
    versions = _history(spark, base).select(*KEYS, "start_date", F.struct(*TRACKED).alias("now"))
    pairs = versions.withColumn("before", F.lag("now").over(following)).filter(F.col("before").isNotNull())
    changes = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col("before")[c].alias("old_value"), F.col("now")[c].alias("new_value"))
                        for c in TRACKED])
    return (pairs.select(*KEYS, F.col("start_date").alias("changed_at"), F.inline(changes))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*KEYS, "attribute", "old_value", "new_value", "changed_at"))


def concat_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Composite keys whose concatenated text is equal, which would corrupt a text-keyed merge."""
    hist = _history(spark, base).select(F.col("pk1").cast("string").alias("pk1"), "pk2")
    upd = _updates(spark, base).select("pk1", "pk2")
    keys = hist.unionByName(upd).filter(F.col("pk1").isNotNull() & F.col("pk2").isNotNull()).distinct()
    return (keys.groupBy(F.concat("pk1", "pk2").alias("merge_text"))
            .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("pk1")).alias("keys"))
            .filter(F.col("n_keys") >= 2))


def row_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """A 64-bit fingerprint of each source row's tracked columns, and whether it matches the
    fingerprint of the active version of its key (``unchanged``) or not."""
    src = _updates(spark, base).select("batch_id", "pk1", "pk2", *TRACKED,
                                       dims.row_fingerprint(TRACKED).alias("fingerprint"))
    active = active_versions(spark, base).select(
        F.col("pk1").alias("a_pk1"), F.col("pk2").alias("a_pk2"),
        dims.row_fingerprint(TRACKED).alias("active_fingerprint"))
    cond = (parsed_pk1() == F.col("a_pk1")) & (F.col("pk2") == F.col("a_pk2"))
    return (src.join(active, cond, "left")
            .withColumn("unchanged", F.col("fingerprint") == F.col("active_fingerprint"))
            .drop("a_pk1", "a_pk2"))


# Reference SQL (DuckDB dialect) over the landing tables, used to check the jobs above.
ACTIVE_VERSIONS_SQL = "SELECT * FROM unit_history WHERE active_status = 'Y'"

HISTORY_AS_OF_SQL = """
SELECT pk1, pk2, dim1, dim2, dim3, dim4, start_date FROM unit_history
WHERE start_date <= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-01 00:00:00+00' < end_date
"""

DELETE_WHERE_SQL = """
SELECT * FROM unit_history
WHERE NOT coalesce(active_status = 'N' AND end_date < TIMESTAMPTZ '2024-01-01 00:00:00+00', false)
"""

UNIT_ATTRIBUTE_CHANGES_SQL = """
WITH long AS (
  SELECT pk1, pk2, start_date, unnest(['dim1', 'dim2', 'dim3', 'dim4']) AS attribute, unnest([dim1, dim2, dim3, dim4]) AS value
  FROM unit_history
), paired AS (
  SELECT *, lag(value) OVER key AS old_value, row_number() OVER key AS version FROM long
  WINDOW key AS (PARTITION BY pk1, pk2, attribute ORDER BY start_date)
)
SELECT pk1, pk2, attribute, old_value, value AS new_value, start_date AS changed_at
FROM paired WHERE version > 1 AND old_value IS DISTINCT FROM value
"""
