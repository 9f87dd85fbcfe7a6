"""Clustering by bit planes against plain arithmetic."""

import hashlib
import math
import os

import numpy as np

from eddy.llm import bit_plane_clusters as B


def test_planes_give_products_and_come_back():
    rng = np.random.default_rng(2)
    for size in (1, 3, 60, 5_000):
        a, b = rng.integers(-size, size, (50, 64)), rng.integers(-3 * size, 2, (7, 64))
        assert (B.from_planes(B.to_planes(a)) == a).all()
        wanted = ((a[:, None] - b[None]) ** 2).sum(axis=2)
        assert (B.squared_distances(B.to_planes(a), B.to_planes(b)) == wanted).all()


def plain_clusters(vectors):
    """The same clustering in plain Python, for ``{vec_id: vector}``."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:16]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(3):
        groups = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = [sum(d for d, own in found.values() if own == i) for i in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, own, d, inertia[own], sum(inertia), digests[own]) for i, (d, own) in found.items()}


def test_clusters_equal_plain_python(spark, scratch_dir):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.4, (300, 64)).astype(np.float32)
    vectors[100:140] = vectors[0]  # equal vectors leave some clusters empty
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.5] * 63, "x"), (902, [0.5] * 63 + [None], "x"), (903, [0.5] * 63 + [math.inf], "x"), (904, [math.nan] * 64, "x"), (905, [], None)]
    for name, own in (("some", [*rows, *odd]), ("few", [*rows[:5], *odd]), ("none", odd)):
        folder = os.path.join(scratch_dir, name)
        spark.createDataFrame(own, "vec_id long, embedding array<float>, cluster string").write.parquet(f"{folder}/embeddings.parquet")
        kept = {i: [math.floor(64 * x) for x in v] for i, v, _ in own if i < 900}
        assert {tuple(row) for row in B.embedding_clusters(spark, folder).collect()} == (plain_clusters(kept) if kept else set())
