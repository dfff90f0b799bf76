import numpy as np

from tessera.operators import bootstrap as bs


def make(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    y = 1.0 + 2.0 * x[:, 0] - x[:, 1] + rng.normal(size=n) * 0.1
    yb = (rng.uniform(size=n) < 1 / (1 + np.exp(-(0.5 + x[:, 0])))).astype(float)
    rows = [(i * 7 + 3, float(a), float(b), float(c), float(d)) for i, (a, b, c, d) in
            enumerate(zip(x[:, 0], x[:, 1], y, yb))]
    df = spark.createDataFrame(rows, "key long, a double, b double, y double, yb double").repartition(3)
    return df, np.array([r[0] for r in rows]), x, y, yb


def test_poisson_weights_have_unit_mean_and_depend_only_on_key():
    w = bs.poisson_weights(np.arange(20000), 50, 7)
    assert abs(w.mean() - 1.0) < 0.02 and abs(w.var() - 1.0) < 0.05
    assert np.array_equal(bs.poisson_weights(np.array([5, 9]), 50, 7), w[[5, 9]])


def test_bootstrap_linear_equals_weighted_least_squares(spark):
    df, keys, x, y, _ = make(spark)
    coefs = bs.bootstrap_linear(df, "key", ["a", "b"], "y", replicates=20, seed=3)
    w = bs.poisson_weights(keys, 20, 3)
    xd = np.column_stack([np.ones(len(x)), x])
    for r in range(20):
        sw = np.sqrt(w[:, r])
        beta, *_ = np.linalg.lstsq(xd * sw[:, None], y * sw, rcond=None)
        assert np.allclose(coefs[r], beta, atol=1e-9)


def test_bootstrap_logistic_solves_penalized_score_equations(spark):
    df, keys, x, _, yb = make(spark)
    coefs = bs.bootstrap_logistic(df, "key", ["a", "b"], "yb", replicates=5, seed=4)
    w = bs.poisson_weights(keys, 5, 4)
    xd = np.column_stack([np.ones(len(x)), x])
    for r in range(5):
        p = 1 / (1 + np.exp(-(xd @ coefs[r])))
        grad = xd.T @ (w[:, r] * (p - yb)) + np.r_[0.0, coefs[r][1:]]
        assert np.abs(grad).max() < 1e-6
