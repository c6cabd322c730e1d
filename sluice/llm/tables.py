"""Corpus tables: reading them and keeping results between the jobs of one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.landed import read_table


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table: doc_id, text and what else describes a document."""
    return read_table(spark, base, "documents")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    What follows starts from files that every executor sees, so work behind
    them is neither repeated nor lost with an executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now, before a large step adds its own.

    Spark deletes them once the JVM has collected what refers to them, which a session with a roomy heap may put off for long.
    """
    spark.sparkContext._jvm.System.gc()


def text_key() -> Column:
    """One number for a document: rows that are equal in doc_id and text have the same, even without a doc_id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text_key is in ``dropped``, with the columns that they had."""
    document = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), text_key().alias("text_key"))
    left = document.join(dropped.select("text_key").distinct(), "text_key", "left_anti")
    return left.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])
