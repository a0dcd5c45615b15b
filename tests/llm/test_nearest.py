"""Top-k search against all inner products of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inspecta.llm import nearest


def plain_top(rows, k, is_query):
    kept = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v:
            kept[i] = min(kept.get(i, v), v)
    out = []
    for q, x in kept.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in kept.items() if i != q) if is_query(q) else []
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, k=5, every=3, parts=5):
    table = spark.createDataFrame(rows, "vec_id long, values array<long>").repartition(parts)
    return sorted(map(tuple, nearest.top_k(table, F.col("vec_id") % every == 0, k).collect()))


def clusters(n, seed, spread=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 300, (12, 8))
    return [(i, [int(v) for v in centres[rng.integers(12)] + rng.normal(0, spread, 8)]) for i in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_inner_products(spark, monkeypatch, small):
    if small:  # several groups, parts and tasks
        monkeypatch.setattr(nearest, "PIVOTS", 15)
        monkeypatch.setattr(nearest, "GROUP_QUERIES", 40)
        monkeypatch.setattr(nearest, "TASK_VECTORS", 150)
    rows = clusters(600, 1) + [(1000 + i, [3, -200, 5, 0, 0, 0, 0, 1]) for i in range(300)]
    assert search(spark, rows) == plain_top(rows, 5, lambda i: i % 3 == 0)


def test_few_vectors_are_sent_where_cells_are_far_apart():
    points = np.array([[0.0, 0.0], [1000.0, 0.0]])
    rings = np.array([[5, 0], [5, 0]])
    assert nearest.bounds(points, rings, 10.0, np.array([2.0, 3.0]), 5).tolist() == [12, 13]
    assert nearest.bounds(points, rings, 10.0, np.array([2.0, 3.0]), 6).tolist() == [1012, 1013]
    assert np.isinf(nearest.bounds(points, rings, 10.0, np.array([2.0, 3.0]), 11)).all()


def test_nulls_repeated_ids_short_and_large_vectors(spark):
    rows = [(None, [1, 2]), (0, None), (3, [1, None]), (6, [2, 1]), (6, [1, 9]), (7, [5]), (8, [5, 0]), (9, []), (10, [2**40, 3]), (12, [2**20, -1])]
    assert search(spark, rows) == plain_top([(i, v and v + [0] * (2 - len(v))) for i, v in rows], 5, lambda i: i % 3 == 0)
    assert search(spark, []) == search(spark, [(1, [1]), (2, [2])]) == []
    assert search(spark, [(3, [1])]) == []


def test_components_are_taken_in_steps(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [0.25, 0.999]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [1.0, None])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in nearest.similar_vectors(spark, str(tmp_path)).collect()] == [(0, 1, 1, 128 * 64 - 255)]
