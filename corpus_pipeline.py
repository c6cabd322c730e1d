"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet
in the session's shared folder, and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontaminate import leaks
from sluice.llm.linededup import without_repeated_lines
from sluice.llm.neardup import without_near_duplicates
from sluice.llm.packing import pack_documents
from sluice.llm.tables import documents, free_shuffles, kept, without
from sluice.llm.tokens import tokenizer_file
from sluice.llm.toxicity import without_toxic
from sluice.sources.landed import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, less the lines that nearly repeat an earlier one."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word runs, similarity of 0.8."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor an edited copy of one."""
    return without(docs, leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        free_shuffles(spark)
    return STAGES[-1][1](spark, docs, sf_dir)
