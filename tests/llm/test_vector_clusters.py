"""Clustering of vectors against a plain version. All vectors are made up."""

import hashlib

import numpy as np
import pytest

from revlens.llm.vector_clusters import candidates, cluster_vectors, hilbert_keys, squared_distances

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, k, rounds, seed=2):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) and abs(x) < 2**18 for x in v)]
    points = [[int(np.floor(x * 256)) for x in v] for _, v in kept]
    order = sorted(range(len(kept)), key=lambda n: (hashlib.sha256(f"{seed}:{'' if kept[n][0] is None else kept[n][0]}".encode()).hexdigest(), points[n]))
    centroids = [list(points[n]) for n in order[:k]]

    def assign():
        costs = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]
        return [(min(range(len(c)), key=c.__getitem__), min(c)) for c in costs]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [p for p, (cluster, _) in zip(points, found) if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, sum(e for o, e in found if o == c), sum(e for _, e in found), digest[c]) for (i, _), (c, d) in zip(kept, found)]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, *r[:3]) if r[0] is not None else (False, -1, *r[1:3]))


@pytest.mark.parametrize("clusters,rounds", [(5, 3), (200, 1)])
def test_clusters_equal_a_plain_search(spark, clusters, rounds):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 2, (4, 4))
    rows = [(int(2**60 + i), (middles[i % 4] + rng.normal(0, 0.3, 4)).tolist()) for i in range(300)]
    rows += [(7, [1.0, 1.0, 1.0, 1.0])] * 60 + [(1, None), (2, []), (3, [1.0] * 5), (4, [1.0, None, 1.0, 1.0]), (5, [float("nan")] * 4), (6, [float("inf")] * 4)]
    rows += [(None, [0.5, -0.5, 0.0, 0.25]), (8, [200_000.3, -200_000.9, 0.0, 1.0]), (9, [300_000.0] * 4)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA).repartition(4)
    found = cluster_vectors(table, dimensions=4, clusters=clusters, rounds=rounds)
    assert in_order(map(tuple, found.collect())) == in_order(plain(rows, clusters, rounds))


def test_no_usable_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, [1.0], "")], SCHEMA)).count() == 0
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = sorted(range(len(grid)), key=lambda i: hilbert_keys(grid, 3)[i].tobytes())
    assert set(np.abs(np.diff(grid[order], axis=0)).sum(axis=1).tolist()) == {1}


def test_boxes_rule_out_most_centroids_of_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (40, 16))
    points = centroids[np.repeat(np.arange(40), 100)] + rng.integers(-20, 20, (4000, 16))
    left = []
    for block in points.reshape(40, 100, 16):
        chosen = candidates(block.min(axis=0), block.max(axis=0), centroids)
        assert set(squared_distances(block, centroids).argmin(axis=1).tolist()) <= set(chosen.tolist())
        left.append(len(chosen))
    assert np.mean(left) < 4
