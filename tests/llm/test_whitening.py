import math

import numpy as np

from salesmart.llm.whitening import covariance, scatter, whiten


def expected(rows, scale=256):
    """Counts, deviations and whitened values from Python's own integers."""
    x = {k: tuple(math.floor(c * scale) for c in v) for k, v in rows}
    fit = np.array(sorted(set(x.values())), dtype=object)
    n, sums = len(fit), fit.sum(0)
    off = {k: n * np.array(v, dtype=object) - sums for k, v in x.items()}
    centred = (n * fit - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, {k: int((v * v).sum()) for k, v in off.items()}, {k: v.astype(float) / n @ axes[:, ::-1] / np.sqrt(values[::-1]) for k, v in off.items()}, values[::-1] / values.sum()


def test_components_equal_those_of_plain_integers(spark):
    draw = np.random.default_rng(1)
    good = [(k, [float(np.float32(c)) for c in v]) for k, v in enumerate(draw.normal(0, [3, 2, 1, .5, .2, .1], (200, 6)))]
    good += [(200 + k, good[7][1]) for k in range(40)] + [(300, [0.0] * 6), (301, [-0.0] * 6)]
    odd = [(400, None), (401, [None] + [1.0] * 5), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, [1.0] * 5), (406, [1e30] * 6)]
    rows = spark.createDataFrame([(k, v, "row") for k, v in good + odd + good[:1]], "vec_id long, embedding array<float>, n string").repartition(5)
    found = whiten(rows).collect()
    n, deviation, whitened, explained = expected(good)
    assert len(found) == 4 * (len(good) + 1) and {r.vec_id for r in found} == {k for k, _ in good}
    sign = {}
    for r in found:
        want = whitened[r.vec_id][r.component - 1]
        if abs(want) > 1e-3:
            sign.setdefault(r.component, np.sign(want * r.whitened))
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert math.isclose(r.whitened, want * sign.get(r.component, 1), abs_tol=1e-9) and math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_bit_planes_give_exact_products():
    draw = np.random.default_rng(2)
    for high in (2, 300, 1 << 40):
        rows = draw.integers(0, high, (130, 3))
        bits = np.full(3, (high - 1).bit_length())
        parts = scatter(rows, bits, 3)
        whole = sum(p.astype(object) * (1 << 3 * k) for k, p in enumerate(parts))
        plain = rows.astype(object)
        assert (whole == plain.T @ plain).all()
        mean = plain - np.array([sum(c) for c in plain.T], dtype=object) / len(plain)
        assert np.allclose(covariance(len(plain), list(plain.sum(0)), whole), (mean.T @ mean / len(plain)).astype(float))


def test_huge_sums_stay_exact(spark):
    rows = [(k, [float(2 ** 28 * (k % 3)), float(k)]) for k in range(50)]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == expected(rows)[1]


def test_no_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], kind)).count() == 0
    assert {r.component for r in whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], kind)).collect()} == {1}
