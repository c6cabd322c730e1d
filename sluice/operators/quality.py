"""Audit columns, data-quality checks and load reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F



class EmptyInputError(RuntimeError):
    """Raised when a cleaned input has no rows and nothing must be written."""


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    """The one timestamp of a run, in UTC; resolved once when not given."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def ts_literal(now: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of the session time zone."""
    utc = run_time(now)
    return F.to_timestamp(F.lit(utc.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"))


def add_audit_columns(df: DataFrame, pipeline_name: str, source_system: str,
                      now: dt.datetime, load_date: bool = False) -> DataFrame:
    """Add ``ingestion_ts`` (the run time), ``pipeline_name``, ``source_system`` and optionally ``load_date``."""
    cols = {
        "ingestion_ts": ts_literal(now),
        "pipeline_name": F.lit(pipeline_name),
        "source_system": F.lit(source_system),
    }
    if load_date:
        cols["load_date"] = F.lit(run_time(now).date())
    return df.withColumns(cols)


def require_rows(df: DataFrame, what: str = "input") -> None:
    """Fail the run when ``df`` is empty, before anything is written."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows; nothing was written")


def observed(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` with an observation that counts the failures of each rule while some action reads its rows.

    A row fails where the rule's condition is false or unknown.
    """
    found = Observation()
    counts = [F.count_if(~F.coalesce(condition, F.lit(False))).alias(name) for name, condition in rules.items()]
    return df.observe(found, F.count(F.lit(1)).alias("n_checked"), *counts), found


def rule_failures(spark: SparkSession, found: Observation) -> DataFrame:
    """Per rule, rows checked and rows failing, once the observed rows were read."""
    counts = dict(found.get)
    n_checked = counts.pop("n_checked")
    return spark.createDataFrame([(rule, n_checked, n) for rule, n in counts.items()], "rule STRING, n_checked BIGINT, n_failed BIGINT")


def latest_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by a total order (a top-k; Spark keeps only k rows per task)."""
    return df.orderBy(*order).limit(n)
