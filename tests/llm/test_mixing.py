"""Mixes against their targets, worked out anew; all texts are made up."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sluice.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, share=1.5, most=2):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        level = (share * total - sum(most * sizes[s] for s in full)) / (sum(weight[s] for s in sizes if s not in full) or 1)
        over = {s for s in sizes if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in sizes}
        full |= over


def check(rows, docs):
    sizes = defaultdict(int)
    for _, text, source, _ in docs:
        sizes[source] += len((text or "").split())
    wanted, taken, longest = plain_targets(sizes), defaultdict(int), defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - wanted[r["source"]]) < 1e-6 * max(1, wanted[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    for source in sizes:
        assert abs(taken[source] - wanted[source]) <= max(2, longest[source] / 2)
    return wanted, taken


def made_up(n, seed):
    rng = random.Random(seed)
    source = lambda i: None if i % 17 == 0 else rng.choice(["hot"] * 6 + ["a", "é", "z", "b2", "Ω", ""])
    return [(i, " ".join(["w"] * int(rng.paretovariate(0.9) * 4 % 3000)), source(i), "x") for i in range(n)]


def test_sources_come_near_their_targets(spark, monkeypatch):
    docs = made_up(3000, 1) + [(5000, None, "hot", None), (None, " \t\n", "only blank", None), (None, "one two", None, None)] * 2
    table = spark.createDataFrame(docs, SCHEMA).repartition(7, "doc_id")
    rows = mixing.mix(table).collect()
    wanted, taken = check(rows, docs)
    assert all(abs(taken[s] - wanted[s]) < 0.01 * wanted[s] for s in ("hot", "a"))
    again = mixing.mix(table.repartition(3, "text")).collect()
    assert sorted((r["doc_id"] or -1, r["taken"]) for r in rows) == sorted((r["doc_id"] or -1, r["taken"]) for r in again)
    monkeypatch.setattr(mixing, "LAST", 20)  # the cut is then found in several steps
    monkeypatch.setattr(mixing, "STEP_BITS", 5)
    check(mixing.mix(table).collect(), docs)


def test_repeated_rows_are_sampled_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LAST", 50)
    docs = [(7, "one two three four", "a", "")] * 2000 + [(8, "x " * 4000, "b", ""), (9, "y", "b", "")]
    check(mixing.mix(spark.createDataFrame(docs, SCHEMA)).collect(), docs)


def test_preferred_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    rows = mixing.mix(docs, share=0.5, preference=F.when(F.col("doc_id") < 2000, 4.0)).groupBy((F.col("doc_id") < 2000).alias("liked")).agg(F.sum("taken"))
    liked, others = (dict(rows.collect())[k] for k in (True, False))
    assert liked > 1.3 * others


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mixing.mix(spark.createDataFrame([(1, None, None, None)], SCHEMA)).first()["taken"] == 0
