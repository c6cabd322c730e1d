"""Classifiers by held-out accuracy, decontamination and fixity by planted cases; all texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import decontaminate, fixity, pulearning, quality, toxicity

SCHEMA = "doc_id long, text string, score double"


def labelled(spark, spoil, label, seed=2, size=600):
    """Texts of which ``spoil`` marks a fifth with 0 or 1 for ``label``."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    rows, marks = [(-1, None, 0.1), (-2, "", 0.1)], []
    for i in range(size):
        text = rng.choices(words, k=rng.randint(30, 120))
        odd = rng.random() < 0.2
        rows.append((i, " ".join(spoil(text, rng) if odd else text), 0.1))
        marks.append((i, int(odd)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(marks, f"doc_id long, {label} int")


def accuracy(scores, labels, label):
    return scores.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_toxicity_finds_word_stems(spark):
    def spoil(text, rng):
        for _ in range(4):
            text[rng.randrange(len(text))] = "zzykop" + rng.choice(["", "a", "ish"])
        return text

    docs, labels = labelled(spark, spoil, "toxic")
    scores = toxicity.toxicity_scores(docs, labels, pulearning.fold(5, 0))
    assert scores.count() == docs.count() and accuracy(scores, labels, "toxic") > 0.95
    assert toxicity.toxicity_scores(docs, labels.filter("doc_id < 0"), pulearning.fold(5, 0)).filter("predicted = 1").count() == 0
    clean = toxicity.without_toxic(docs, labels)
    assert clean.columns == docs.columns and 0.7 < clean.count() / docs.count() < 0.9


def test_rare_toxic_texts_do_not_condemn_the_others(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(words, k=20) + ["zzykopish"] * (i % 1000 == 0)), 0.1) for i in range(13_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 1000 == 0).cast("int").alias("toxic"))
    scores = toxicity.toxicity_scores(docs, labels, F.lit(False))
    assert {r["doc_id"] for r in scores.filter("predicted = 1").collect()} == set(range(0, 13_000, 1000))


def test_quality_tells_shouting_and_signs(spark):
    docs, bad = labelled(spark, lambda text, rng: [w.upper() + "!!" for w in text], "bad")
    labels = bad.select("doc_id", (1 - F.col("bad")).alias("quality"))
    scores = quality.quality_scores(docs, labels, pulearning.fold(3, 1))
    assert scores.count() == docs.count() and accuracy(scores, labels, "quality") > 0.95


def test_prior_is_estimated_from_scores():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(2, 1, 20_000), rng.normal(-2, 1, 7_000)
    assert abs(pulearning.estimated_prior(good[:10_000], np.concatenate([good[10_000:13_000], bad])) - 0.3) < 0.03


def test_edited_copies_of_items_are_found(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    item = rng.choices(words, k=40)
    edited = [w for k, w in enumerate(item) if k % 13] + ["end"]
    texts = [rng.choices(words, k=200) for _ in range(20)] + [rng.choices(words, k=30) + edited + rng.choices(words, k=30)]
    docs = spark.createDataFrame([(i, " ".join(t).upper(), 0.0) for i, t in enumerate(texts)] + [(None, None, 0.0), (90, "", 0.0)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    rows = decontaminate.leaks(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in rows] == [(20, 7)] and rows[0]["similarity"] > 0.7


def test_audit_finds_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", "x" * (i * 37 % 9000)) for i in range(300)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, per_archive=100).select("archive", "offset", "record").cache()
    a, b, c = records.orderBy("archive", "offset").limit(200).collect()[::80]
    place = lambda r: (F.col("archive") == r["archive"]) & (F.col("offset") == r["offset"])
    replica = (records.filter(~place(a)).withColumn("record", F.when(place(b), F.lit(b"?")).otherwise(F.col("record")))
               .unionByName(spark.createDataFrame([(c["archive"], c["offset"] + 1, b"new")], records.schema)))
    found = {tuple(r)[:3] for r in fixity.differing_records(records, replica).collect()}
    assert found == {(a["archive"], a["offset"], "missing"), (b["archive"], b["offset"], "changed"), (c["archive"], c["offset"] + 1, "extra")}
    assert fixity.differing_records(records, records).count() == 0
