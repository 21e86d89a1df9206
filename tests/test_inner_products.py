import numpy as np
import pytest

from rivulet.operators.inner_products import Balls, largest_products


def brute(rows, items, k):
    out = {}
    for key, vector, skip in rows:
        scored = [(-float(np.dot(np.float64(vector), np.float64(v))), i) for i, v in items if i not in skip]
        out[key] = [(i, pytest.approx(-s, abs=1e-6)) for s, i in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("n,block", [(300, 1000), (300, 70), (3, 1000), (1, 1)])
def test_best_items_equal_brute_force(spark, n, block):
    rng = np.random.default_rng(n + block)
    # whole numbers: many ties, and sums without rounding
    items = [(i, [float(x) for x in rng.integers(-4, 5, 3)]) for i in range(n)]
    rows = [(f"r{j}", [float(x) for x in rng.integers(-3, 4, 3)], [int(i) for i in rng.choice(n, min(n, j % 7), replace=False)]) for j in range(60)]
    rows += [("all skipped", [1.0, 0.0, 0.0], list(range(n))), ("zero", [0.0, 0.0, 0.0], [])]
    found = largest_products(spark.createDataFrame(rows, "key string, vector array<float>, skip array<int>"),
                             spark.createDataFrame(items, "id int, vector array<float>"), 5, block)
    assert {r.key: list(zip(r.ids, r.scores)) for r in found.collect()} == brute(rows, items, 5)


def test_most_items_are_never_scored():
    rng = np.random.default_rng(1)
    vectors, rows = rng.normal(size=(20_000, 5)), rng.normal(size=(200, 5))
    ids, scores = np.full((200, 10), -1), np.full((200, 10), -np.inf)
    products = Balls(np.arange(20_000), vectors).search(rows, np.empty(0, np.int64), ids, scores)
    assert products < 0.1 * len(rows) * len(vectors)
    np.testing.assert_allclose(scores, -np.sort(-(rows @ vectors.T), axis=1)[:, :10])
