import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck_for
from effectual.plans import effects as E
from effectual.study import Study


def test_trim_weights_matches_reference_sql(spark, tables_dir, duck):
    assert_same(E.trim_weights(spark, tables_dir), duck, E.TRIM_WEIGHTS_SQL, ["id"])


def test_trim_weights_on_odd_rows(spark, odd_dir):
    assert_same(E.trim_weights(spark, odd_dir), duck_for(odd_dir), E.TRIM_WEIGHTS_SQL, ["id"])


@pytest.fixture(scope="module")
def efficacy(spark, tables_dir):
    """Dense NumPy inputs for the efficacy analysis, built from the job's own design rows."""
    pw = E.prepare_weights(spark, tables_dir).toPandas().sort_values("id")
    return pw


def _numpy_effect(pw):
    X = np.c_[np.ones(len(pw)), pw.treatment.to_numpy(float), np.vstack(pw.features.to_numpy())]
    t = pw.treatment.to_numpy(float)
    # propensity by Newton on the same design without treatment
    Z = np.c_[np.ones(len(pw)), np.vstack(pw.features.to_numpy())]
    b = np.zeros(Z.shape[1])
    for _ in range(30):
        mu = 1 / (1 + np.exp(-Z @ b))
        b += np.linalg.solve(Z.T @ (Z * (mu * (1 - mu))[:, None]), Z.T @ (t - mu))
    e = np.clip(1 / (1 + np.exp(-Z @ b)), 1e-6, 1 - 1e-6)
    p1 = t.mean()
    w = np.where(t == 1, p1 / e, (1 - p1) / (1 - e))
    w = np.minimum(w, np.quantile(w, 0.99))
    y = pw.y.to_numpy(float)
    B = X.T @ (X * w[:, None])
    beta = np.linalg.solve(B, X.T @ (w * y))
    r = y - X @ beta
    U = X * (w * r)[:, None]
    g = pw.team_id.to_numpy()
    meat = np.zeros((X.shape[1], X.shape[1]))
    for k in np.unique(g):
        u = U[g == k].sum(0)
        meat += np.outer(u, u)
    inv = np.linalg.inv(B)
    cov = inv @ meat @ inv
    return beta[1], np.sqrt(cov[1, 1]), e, w


def test_treatment_effect_against_numpy(spark, tables_dir, efficacy):
    eff, se, e, w = _numpy_effect(efficacy)
    pw = efficacy
    assert pw.score.to_numpy() == pytest.approx(e, rel=1e-6, abs=1e-9)
    assert pw.weight.to_numpy() == pytest.approx(w, rel=1e-6)
    r = {x["outcome"]: x for x in E.treatment_effect(spark, tables_dir).collect()}["manager_efficacy_index"]
    assert r["effect"] == pytest.approx(eff, rel=1e-6)
    assert r["std_error"] == pytest.approx(se, rel=1e-6)
    assert r["ess"] == pytest.approx(w.sum() ** 2 / (w ** 2).sum(), rel=1e-9)
    g = {x["term"]: x for x in E.weighted_gee_gaussian(spark, tables_dir).collect()}
    assert g["treatment"]["estimate"] == pytest.approx(eff, rel=1e-6)


def test_fit_propensity_score_equation(spark, tables_dir, efficacy):
    pw = efficacy
    assert abs((pw.score - pw.treatment).sum()) < 1e-8 * len(pw) * 100
    terms = {r["term"] for r in E.fit_propensity(spark, tables_dir).collect()}
    assert "intercept" in terms and "baseline_manager_efficacy" in terms


def test_effect_summary_and_balance(spark, tables_dir):
    es = {r["outcome"]: r for r in E.effect_summary(spark, tables_dir).collect()}
    ps = sorted(r["p_value"] for r in es.values())
    adj = sorted(r["p_adjusted"] for r in es.values())
    assert adj[0] == pytest.approx(min(1, min(3 * ps[0], 1.5 * ps[1], ps[2])))
    bal = E.balance_table(spark, tables_dir).toPandas()
    assert set(bal.type) <= {"binary", "continuous"}
    assert (bal.smd_after.abs().mean() < bal.smd_before.abs().mean())
    chk = E.balance_check(spark, tables_dir).toPandas()
    assert (chk.groupby("outcome").n_imbalanced.nunique() == 1).all()


def test_histogram_by_arm(spark, tables_dir):
    h = E.histogram_by_arm(spark, tables_dir).toPandas()
    n = E.iptw_weights(spark, tables_dir).groupBy("treatment").count().toPandas()
    assert h.groupby("arm").bin.count().eq(50).all()
    assert h["count"].sum() == n["count"].sum()


def _weighted_fit(x, y, w, teams, logistic):
    """Treatment coefficient (second column) and its team-clustered error, dense."""
    b = np.zeros(x.shape[1])
    for _ in range(40 if logistic else 1):
        m = 1 / (1 + np.exp(-x @ b)) if logistic else x @ b
        bread = np.linalg.inv(x.T @ (x * (w * (m * (1 - m) if logistic else 1))[:, None]))
        b = b + bread @ x.T @ (w * (y - m))
    m = 1 / (1 + np.exp(-x @ b)) if logistic else x @ b
    u = x * (w * (y - m))[:, None]
    sums = np.array([u[teams == t].sum(0) for t in np.unique(teams)])
    return b[1], np.sqrt((bread @ sums.T @ sums @ bread)[1, 1])


def test_compare_estimands(spark, tables_dir, efficacy):
    rows = {(r["outcome"], r["estimand"]): r for r in E.compare_estimands(spark, tables_dir).collect()}
    assert len(rows) == 8
    t, e = efficacy.treatment.to_numpy(float), efficacy.score.to_numpy()
    w = np.where(t == 1, 1.0, t.mean() * e / (1 - e))
    w = np.minimum(w, np.quantile(w, 0.99))
    x = np.c_[np.ones(len(t)), t, np.vstack(efficacy.features)]
    effect, error = _weighted_fit(x, efficacy.y.to_numpy(), w, efficacy.team_id.to_numpy(), logistic=False)
    r = rows["manager_efficacy_index", "ATT"]
    assert (r["effect"], r["std_error"]) == pytest.approx((effect, error), rel=1e-6)
    assert r["ess"] == pytest.approx(w.sum() ** 2 / (w**2).sum(), rel=1e-9)
    for r in E.treatment_effect(spark, tables_dir).collect():
        same = rows[r["outcome"], "ATE"]
        assert (same["effect"], same["std_error"], same["ess"]) == pytest.approx((r["effect"], r["std_error"], r["ess"]), rel=1e-6)
        assert same["gap"] == pytest.approx(rows[r["outcome"], "ATT"]["effect"] - r["effect"])
    left = {r["term"]: r for r in E.weighted_gee_binomial(spark, tables_dir).collect()}["treatment"]
    r = rows["departed", "ATE"]
    assert (r["effect"], r["std_error"]) == pytest.approx((left["estimate"], left["std_error"]), rel=1e-5)
    assert r["scale"] == "log_odds" and left["odds_ratio"] == pytest.approx(np.exp(r["effect"]), rel=1e-5)


def test_binary_outcome(spark, tables_dir, efficacy, tmp_path):
    """A score cut at its median as a 0/1 outcome, with the same covariates."""
    cut = float(np.median(efficacy.y))
    units = spark.read.parquet(f"{tables_dir}/study_units.parquet")
    score = F.nanvl("manager_efficacy_index", F.lit(None).cast("double"))
    units.withColumn("manager_efficacy_index", (score > cut).cast("double")).write.parquet(f"{tmp_path}/study_units.parquet")
    study = Study(baselines=(("manager_efficacy_index", "baseline_manager_efficacy"),), binary_outcomes=("manager_efficacy_index",))
    r = E.treatment_effect(spark, str(tmp_path), study).first()
    x = np.c_[np.ones(len(efficacy)), efficacy.treatment, np.vstack(efficacy.features)]
    want = _weighted_fit(x, (efficacy.y > cut).to_numpy(float), efficacy.weight.to_numpy(), efficacy.team_id.to_numpy(), logistic=True)
    assert (r["effect"], r["std_error"]) == pytest.approx(want, rel=1e-5)


def test_weight_diagnostics_and_effect_sizes(spark, tables_dir, efficacy):
    w, t, y = efficacy.weight.to_numpy(), efficacy.treatment.to_numpy(), efficacy.y.to_numpy()
    d = {r["outcome"]: r for r in E.weight_diagnostics(spark, tables_dir).collect()}["manager_efficacy_index"]
    assert (d["n"], d["ess"], d["mean"], d["sd"], d["max"], d["p95"], d["p99"]) == pytest.approx(
        (len(w), w.sum() ** 2 / (w**2).sum(), w.mean(), w.std(ddof=1), w.max(), np.quantile(w, 0.95), np.quantile(w, 0.99)), rel=1e-6)
    m1, m0 = (np.average(y[t == a], weights=w[t == a]) for a in (1, 0))
    v1, v0 = (np.average((y[t == a] - m) ** 2, weights=w[t == a]) for a, m in ((1, m1), (0, m0)))
    s = {r["outcome"]: r for r in E.weighted_effect_size(spark, tables_dir).collect()}["manager_efficacy_index"]
    assert (s["mean_treated"], s["mean_control"], s["cohens_d"], s["pct_change"]) == pytest.approx(
        (m1, m0, (m1 - m0) / np.sqrt((v1 + v0) / 2), 100 * (m1 - m0) / m0), rel=1e-6)


def test_score_summary(spark, tables_dir, efficacy):
    rows = {r["group"]: r for r in E.score_summary(spark, tables_dir).collect()}
    for group, arms in (("Treated", (1,)), ("Control", (0,)), ("Overall", (0, 1))):
        e, r = efficacy.score[efficacy.treatment.isin(arms)].to_numpy(), rows[group]
        assert (r["n"], r["mean"], r["sd"], r["min"], r["p25"], r["median"], r["p75"], r["max"]) == pytest.approx(
            (len(e), e.mean(), e.std(), e.min(), *np.quantile(e, [0.25, 0.5, 0.75]), e.max()), rel=1e-6)
