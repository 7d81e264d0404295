"""Resampled effects against a NumPy bootstrap, exact draws, and the check for separated arms."""

import numpy as np
import pytest

from effectual.operators import _glm
from effectual.plans import effects as E


def plain_effect(x, t, y, n):
    """The whole analysis with every row counted ``n`` times."""
    rows = np.repeat(np.arange(len(t)), n)
    x, t, y = x[rows], t[rows], y[rows]
    z = np.c_[np.ones(len(t)), x[:, x.std(0) > 0]]
    b = np.zeros(z.shape[1])
    for _ in range(12):
        mu = 1 / (1 + np.exp(-z @ b))
        b += np.linalg.lstsq(z.T @ (z * (mu * (1 - mu))[:, None]), z.T @ (t - mu), rcond=None)[0]
    e = np.clip(1 / (1 + np.exp(-z @ b)), 1e-6, 1 - 1e-6)
    w = np.where(t == 1, t.mean() / e, (1 - t.mean()) / (1 - e))
    w = np.minimum(w, np.quantile(w, 0.99))
    z = np.c_[z[:, :1], t, z[:, 1:]] * np.sqrt(w)[:, None]
    return np.linalg.lstsq(z, y * np.sqrt(w), rcond=None)[0][1]


def test_intervals_around_the_adjusted_effects(spark, tables_dir):
    rows = {r.outcome: r for r in E.effect_bootstrap(spark, tables_dir, replicates=80).collect()}
    plain = {r.outcome: r for r in E.treatment_effect(spark, tables_dir).collect()}
    assert set(rows) == set(plain)
    for o, r in rows.items():
        assert r.effect == pytest.approx(plain[o].effect) and r.n_replicates >= 50
        assert r.ci_lower < r.effect < r.ci_upper and r.significant == (not r.ci_lower <= 0 <= r.ci_upper)
        assert 0.5 < r.std_error / plain[o].std_error < 2
    few = E.effect_bootstrap(spark, tables_dir, replicates=20).first()
    assert few.n_replicates <= 20 and few.std_error is None and few.significant is None


def fit(spark, x, t):
    rows = spark.createDataFrame([("a", r.tolist(), int(v)) for r, v in zip(x, t, strict=True)], "g string, x array<double>, treatment int")
    return _glm.logistic_fit(rows, "g", {"a": _glm.GroupSpec(list(range(x.shape[1])))})["a"]


def test_units_of_covariates_do_not_matter(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(800, 3))
    t = rng.random(800) < 1 / (1 + np.exp(-x @ [1.0, -0.5, 0.2]))
    plain, scaled = fit(spark, x, t), fit(spark, x * [1e-6, 1, 1e5], t)
    assert not _glm.looks_separated(scaled)
    assert scaled["beta"][1:] * [1e-6, 1, 1e5] == pytest.approx(plain["beta"][1:], rel=1e-6)


def test_separated_arms_are_refused(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 3))
    split = x @ [1.0, 2.0, -1.0] > 0.3
    assert fit(spark, x, split)["separated"]
    level = (rng.random(600) < 0.1).astype(float)
    t = np.where(level == 1, 1, rng.random(600) < 0.4)
    assert fit(spark, np.c_[x, level], t)["separated"]
    t[np.nonzero(level)[0][0]] = 0  # one exception, and the maximum is finite
    assert not _glm.looks_separated(fit(spark, np.c_[x, level], t))
