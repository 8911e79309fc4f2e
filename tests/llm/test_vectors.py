import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.llm.vector_clusters import Bisectors, cluster_vectors
from hostlens.llm.vector_duplicates import encode, highest_cosines, link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, key string, ball long, cluster string"


@pytest.fixture(scope="module")
def made():
    """Made-up vectors: strangers, pairs, a tight and a loose group, exact copies, and ones that can't be compared."""
    rng = np.random.default_rng(4)
    near = lambda centre, cosine, n: [cosine * centre + math.sqrt(1 - cosine ** 2) * x / np.linalg.norm(x)
                                      for x in (y - (y @ centre) * centre for y in rng.normal(size=(n, 64)))]
    units = rng.normal(size=(300, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    good = [*units, *near(units[0], 0.96, 1), *near(units[1], 0.85, 1), *near(units[2], 0.995, 150), *near(units[3], 0.952, 150),
            units[4], units[4], 3 * units[5], 1e-30 * units[6]]
    rows = [[float(np.float32(x)) for x in v] for v in good]
    bad = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    return [(1000 - i, v) for i, v in enumerate(rows + bad + [rows[0][:32], [1e20] * 64])] + [(1000, rows[0]), (None, rows[9])]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, "x", 3, "y") for i, v in rows], SCHEMA).repartition(3)


def test_links_equal_brute_force(spark, made):
    usable = [(i, np.array(v, float)) for i, v in made if v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in usable])
    linked = units @ units.T >= 0.9
    component = [i if i is not None else 10 ** 9 for i, _ in usable]
    for _ in usable:
        component = [min(component[j] for j in np.flatnonzero(row)) for row in linked]
    expected = [(i, int(row.sum()) - 1, c) for (i, _), row, c in zip(usable, linked, component)]
    expected += [(i, 0, i) for i, v in made if not (v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v))]
    found = [tuple(r) for r in link_vectors(frame(spark, made)).select("vec_id", "n_links", "component_id").collect()]
    order = lambda rows: sorted(rows, key=str)
    assert order(found) == order(expected)
    assert max(n for _, n, _ in expected) > 140


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert link_vectors(none).count() == cluster_vectors(none, F.col("vec_id")).count() == 0


def test_bounds_hold_the_cosine():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 64)) + 0.8 * rng.normal(size=64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    high, exact = highest_cosines(*encode(x)), x @ x.T
    assert (high < exact)[np.triu_indices(400, 1)].mean() < 1e-3
    middle = highest_cosines(*encode(x), spread=0)
    assert abs((middle - exact)[np.triu_indices(400, 1)].mean()) < 0.01


def test_clusters_equal_plain_k_means(spark, made):
    kept = [(i, v) for i, v in made if v and len(v) == 64 and None not in v and np.isfinite(v).all() and max(v) < 1e9]
    x = np.floor(256 * np.array([v for _, v in kept])).astype(np.int64)
    name = lambda i: hashlib.sha256(str(i).encode()).hexdigest() if i is not None else "z"
    first = sorted(range(len(kept)), key=lambda k: (name(kept[k][0]), x[k].tolist()))[:7]
    centroids = x[first]
    for step in range(4):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(2)
        nearest = apart.argmin(1)
        if step < 3:
            centroids = np.array([x[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(7)])
    least = apart.min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(kept[k][0], int(nearest[k]), int(least[k]), int(least[nearest == nearest[k]].sum()), int(least.sum()), digest[nearest[k]])
                for k in range(len(kept))]
    found = cluster_vectors(frame(spark, made), F.sha2(F.col("vec_id").cast("string").cast("binary"), 256), k=7, rounds=3)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[0, 0], [4, 0], [0, 0], [2, 2]])
    best, distance = Bisectors(centroids).nearest(np.array([[2, 0], [0, 0], [4, 0], [2, 1], [-1, 5]]))
    assert best.tolist() == [0, 0, 1, 3, 3] and distance.tolist() == [4, 0, 0, 1, 18]
