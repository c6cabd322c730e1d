"""Clusters against a plain comparison of every vector with every centroid."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import clustering


def order():
    return F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)


def plain(rows, count, rounds):
    rows = [(i, np.floor(1024 * np.array(v, dtype=np.float64)).astype(np.int64)) for i, v in rows]
    rows.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    x = np.array([v for _, v in rows])
    c = x[:count].copy()
    for last in range(rounds + 1):
        d = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        mine = d.argmin(axis=1)
        if last < rounds:
            for k in range(count):
                if (mine == k).any():
                    c[k] = x[mine == k].sum(axis=0) // (mine == k).sum()
    near = d.min(axis=1)
    return sorted((i, int(k), int(dist), int(near[mine == k].sum()), int(near.sum()), hashlib.sha256(",".join(map(str, c[k])).encode()).hexdigest())
                  for (i, _), k, dist in zip(rows, mine, near))


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_clusters_equal_a_plain_comparison(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(0, spread, 64)).astype(np.float32).tolist()) for i in range(700)]
    rows += [(900 + i, rows[0][1]) for i in range(5)] + [(800, [0.0] * 64), (800, [0.0] * 64)]
    odd = [(1001, None), (1002, []), (1003, [0.5] * 63), (1004, [0.5] * 63 + [None]), (1005, [float("nan")] * 64), (1006, [0.5] * 63 + [float("inf")])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(5)
    assert sorted(map(tuple, clustering.clusters(table, order()).collect())) == plain(rows, 8, 10)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 64), (2, [2.0] * 64), (None, [2.0] * 64)], "vec_id long, embedding array<double>")
    found = {(r["vec_id"], r["distance"]) for r in clustering.clusters(table, order()).collect()}
    assert found == {(1, 0), (2, 0), (None, 0)}
    assert clustering.clusters(table.filter("vec_id = 3"), order()).count() == 0
    with pytest.raises(Exception, match="too large"):
        clustering.clusters(table.select("vec_id", F.transform("embedding", lambda x: x * 1e30).alias("embedding")), order())


def test_loosening_holds_for_vectors_of_the_sphere():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        before = np_rng.normal(0, 10, (4, 3))
        after = before + np_rng.normal(0, rng.choice([0.1, 2, 20]), (4, 3))
        radii = np_rng.uniform(0, 12, 4)
        loose = clustering.loosening(before, after, radii)
        full = np.linalg.norm(after - before, axis=1)
        tighter += (loose < 0.9 * full).sum()
        for i in range(4):
            way = np_rng.normal(0, 1, (200, 3))
            x = before[i] + way / np.linalg.norm(way, axis=1)[:, None] * radii[i] * np_rng.uniform(0.5, 1, 200)[:, None]
            nearer = np.linalg.norm(x[:, None] - before, axis=2) - np.linalg.norm(x[:, None] - after, axis=2)
            assert (nearer <= loose[i] + 1e-9).all()
    assert tighter > 1000
