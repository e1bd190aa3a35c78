import math
import random

import numpy as np
import pytest

from telemetra.llm import whitening as W

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def check(found, vectors, count):
    """Compare with a plain computation in which every number is a Python integer or numpy's own."""
    steps = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, sums = len(steps), [sum(column) for column in zip(*steps)]
    away = np.array([[n * x - s for x, s in zip(row, sums)] for row in steps], object)
    rows = {(r.vec_id, r.component): r for r in found}
    assert len(rows) == len(found) == n * count
    projected = np.array([[rows[i, k + 1].whitened for k in range(count)] for i in range(n)])
    centred = away.astype(float) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances = variances[::-1][:count]
    assert np.allclose(projected.T @ projected / n, np.eye(count), atol=1e-9)
    # Along unit directions of those variances the vectors lie where the result says.
    own = directions[:, ::-1][:, :count]
    agreed = np.abs((centred @ own).T @ projected / n)
    if len(set(variances.round(6))) == count:
        assert np.allclose(agreed, np.diag(np.sqrt(variances)), atol=1e-6 * np.sqrt(variances[0]))
    for r in found:
        assert r.n == n and int(r.deviation) == sum(int(a) ** 2 for a in away[r.vec_id])
        assert r.explained == pytest.approx(variances[r.component - 1] / centred.var(axis=0).sum(), rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("scale", [1, 1e6, 1e30])
def test_components_equal_a_plain_decomposition(spark, scale):
    rng = random.Random(4)
    vectors = [[scale * (k + 1) * rng.gauss(0, 1) for k in range(6)] for _ in range(40)]
    if scale > 1e20:
        found = W.whitened_vectors(table(spark, vectors), 3).collect()
        assert len(found) == 120 and found[0].deviation is None and found[0].identity_error < 1e-9
    else:
        check(W.whitened_vectors(table(spark, vectors), 4).collect(), vectors, 4)


def test_equal_variances_share_a_plane(spark):
    corners = [[x, y, z / 4] for x in (-1.0, 1.0) for y in (-1.0, 1.0) for z in (-1.0, 1.0)]
    check(W.whitened_vectors(table(spark, corners), 8).collect(), corners, 3)


def test_flat_directions_give_no_component(spark):
    flat = [[float(k), 2.0 * k, 7.0] for k in range(5)]
    assert {r.component for r in W.whitened_vectors(table(spark, flat)).collect()} == {1}
    assert W.whitened_vectors(table(spark, [[1.0, 2.0]] * 3)).count() == 0


def test_unusable_vectors_take_no_part(spark):
    good = [[0.5, 1.0], [1.0, -1.0], [2.0, 0.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0], [1e300, 0.0], [1.0, 2.0, 3.0]]
    found = W.whitened_vectors(table(spark, good + odd)).collect()
    assert {r.vec_id for r in found} == {0, 1, 2}
    check(found, good, 2)
    assert W.whitened_vectors(table(spark, odd[:4])).count() == 0
    assert W.whitened_vectors(table(spark, [])).count() == 0


def test_polynomials_equal_exact_determinants():
    rng = random.Random(2)
    for size in (1, 2, 5):
        matrix = np.array([[rng.choice([0, 0, rng.randrange(-50, 50)]) for _ in range(size)] for _ in range(size)], object)
        prime = W.primes_below(1 << 31, 1)[0]
        found = W.polynomial_modulo(matrix, prime)
        for x in range(4):
            value = round(np.linalg.det((x * np.eye(size) - matrix.astype(float))))
            assert sum(int(c) * x**k for k, c in enumerate(found)) % prime == value % prime


def test_roots_are_counted_exactly():
    # (x - 1)(x - 2)²(x - 5)
    polynomial = [20, -44, 33, -10, 1]
    assert [W.roots_above(polynomial, b) for b in (0, 1, 2, 4, 5)] == [4, 3, 1, 1, 0]
    assert [root / 2**128 for root in W.largest_roots(polynomial, 4)] == [5, 2, 2, 1]
