"""Clusters of vectors against a plain version in Python's whole numbers, on rows made up here."""

import hashlib
import math

import numpy as np
import pytest
from cartlens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters=8, rounds=10):
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [kept[i] for i in sorted(kept, key=lambda i: digest(f"3:{i}"))[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for k in range(rounds + 1):
        found = {i: min((apart(v, c), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
        if k < rounds:
            held = [[kept[i] for i in kept if found[i][1] == n] for n in range(len(centroids))]
            centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(held, centroids)]
    inertia = [sum(d for d, n in found.values() if n == k) for k in range(len(centroids))]
    return {i: (n, d, inertia[n], sum(inertia), digest(",".join(map(str, centroids[n])))) for i, (d, n) in found.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Vectors around ten points, copies of one, and rows that can't be used."""
    r = np.random.default_rng(3)
    centres = r.normal(0, 1, (10, 64))
    vectors = [[float(np.float32(x)) for x in centres[k % 10] + r.normal(0, 0.3, 64)] for k in range(700)]
    vectors += [vectors[0]] * 200
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
    rows = [(3 * k, v, "own column") for k, v in enumerate(vectors + odd)]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return path, rows


def test_clusters_are_those_of_plain_k_means(spark, folder):
    path, rows = folder
    found = {r["vec_id"]: tuple(r)[1:] for r in clustering.embedding_clusters(spark, path).collect()}
    assert found == plain(rows)


def test_few_equal_and_no_vectors(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert clustering.cluster_vectors(make([])).count() == 0
    found = clustering.cluster_vectors(make([(k, [0.5] * 64) for k in (1, 2, 2, None)])).collect()
    assert len(found) == 4 and {(r["cluster"], r["distance"], r["inertia"]) for r in found} == {(0, 0, 0)}


def test_bounds_never_rule_out_the_nearest():
    r = np.random.default_rng(5)
    for scale in (3, 1000, 1 << 26):
        vectors, centroids, pivots = (r.integers(-scale, scale, (n, 64)) for n in (500, 8, 16))
        table = np.sqrt(np.stack([clustering.squares(vectors, p) for p in pivots], 1).astype(float))
        every = np.stack([clustering.squares(vectors, c) for c in centroids], 1)
        cluster, distance = clustering.nearest(vectors, table, centroids, pivots)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
