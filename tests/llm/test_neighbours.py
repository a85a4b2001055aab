"""Nearest vectors against a search through all of them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickforge.llm import neighbours

ROWS = "vec_id long, embedding array<float>, id int, part string, vector int, score float"


def search(spark, rows, **options):
    df = spark.createDataFrame([(i, v, 1, "p", 2, 0.5) for i, v in rows], ROWS).repartition(4)
    found = {}
    for r in neighbours.nearest(spark, df, "vec_id", "embedding", F.col("vec_id") % 20 == 0, **options).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return {q: sorted(x) for q, x in found.items()}


def every(rows, k):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    width = max(len(v) for _, v in good)
    good = [(i, np.pad(v, (0, width - len(v)))) for i, v in good]
    ids, all_vectors = np.array([i for i, _ in good]), np.array([v for _, v in good])
    found = {}
    for i, v in good:
        if i % 20 == 0:
            scores = (all_vectors * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            found[i] = [(r + 1, int(ids[j]), scores[j]) for r, j in enumerate(order)]
    return found


@pytest.mark.parametrize("spread", ["even", "clusters"])
def test_recall_and_exact_scores(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 24))
    if spread == "clusters":
        vectors = vectors * 0.2 + rng.standard_normal((40, 24))[rng.integers(0, 40, 6000)]
    vectors *= rng.uniform(0.5, 2, (6000, 1))
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(20_000)[:6000], vectors)]
    found, best = search(spark, rows, k=20, unit_bytes=200_000), every(rows, 20)
    assert found.keys() == best.keys()
    hits = sum(len({i for _, i, _ in found[q]} & {i for _, i, _ in best[q]}) for q in best)
    assert hits >= 0.9 * 20 * len(best)
    vector = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    for q, results in found.items():
        assert [r for r, *_ in results] == list(range(1, 21))
        assert all(abs(s - vector[q] @ vector[i]) < 1e-12 for _, i, s in results)
        assert results == sorted(results, key=lambda x: (-x[2], x[1]))


def test_copies_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(0, 90)] + [(i, [2.0, 1.0]) for i in range(100, 130)]
    rows += [(200, None), (220, []), (240, [0.0, 0.0]), (260, [float("nan"), 1.0]), (280, [None, 1.0]), (300, [float("inf"), 1.0])]
    rows += [(320, [3.0]), (340, [-1.0, -1.0, 5.0])]
    found, best = search(spark, rows, k=5), every(rows, 5)
    assert {q: [(r, i) for r, i, _ in x] for q, x in found.items()} == {q: [(r, i) for r, i, _ in x] for q, x in best.items()}


def test_few_rows(spark):
    assert search(spark, []) == {} and search(spark, [(20, [1.0])]) == {}
    assert search(spark, [(20, [1.0]), (21, [2.0])]) == {20: [(1, 21, 2.0)]}
    assert search(spark, [(21, [2.0])]) == {}
