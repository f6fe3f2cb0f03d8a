"""Clusters of small vector tables against a plain loop over Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm import centroids
from metrolens.llm.centroids import clustered

SCHEMA = "vec_id int, embedding array<float>, cluster string"


def by_hand(rows, dimensions, clusters, rounds):
    """vec_id, cluster, distance, cluster's inertia and centroid, one vector at a time."""
    good = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if good(v)]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centres = [p for _, p in first[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [min(range(len(centres)), key=lambda c: (square(p, centres[c]), c)) for _, p in points]
    for _ in range(rounds):
        found = nearest()
        for c in range(len(centres)):
            if mine := [p for (_, p), f in zip(points, found) if f == c]:
                centres[c] = [sum(column) // len(mine) for column in zip(*mine)]
    found = nearest()
    far = [square(p, centres[f]) for (_, p), f in zip(points, found)]
    inertia = [sum(d for d, f in zip(far, found) if f == c) for c in range(len(centres))]
    return sorted((i, f, d, inertia[f], sum(far), centres[f]) for (i, _), f, d in zip(points, found, far))


def result(df):
    return sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in df.collect())


@pytest.mark.parametrize("dimensions, clusters", [(20, 5), (3, 40)])
def test_equals_a_plain_loop(spark, dimensions, clusters):
    rng = np.random.default_rng(dimensions)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=dimensions)]) for i in range(60)]
    rows += [(100, rows[0][1]), (0, rows[0][1]), (101, None), (102, []), (103, rows[1][1][:-1]),
             (104, [None] * dimensions), (105, [float("nan")] * dimensions), (106, [float("inf")] * dimensions)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    assert result(clustered(table, dimensions=dimensions, clusters=clusters, rounds=3)) == by_hand(
        rows, dimensions, clusters, 3)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(x), 300_000.0 - x, -400_000.0]) for i, x in enumerate((0, 7, 500, 90_001, 300_000))]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert result(clustered(table, dimensions=3, clusters=2, rounds=2)) == by_hand(rows, 3, 2, 2)


def test_several_chunks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_VECTORS", 4)
    rows = [(i, [float(i % 3), 0.0]) for i in range(30)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).coalesce(1)
    assert result(clustered(table, dimensions=2, clusters=6, rounds=2)) == by_hand(rows, 2, 6, 2)


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("distance", F.lit(1))
    assert clustered(table).collect() == []
