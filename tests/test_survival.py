import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck_for
from effectual.plans import survival as SU

ORACLE = [
    ("time_to_event", SU.time_to_event, SU.TIME_TO_EVENT_SQL, ["id"]),
    ("person_period", SU.person_period, SU.PERSON_PERIOD_SQL, ["id", "period_index"]),
    ("event_date_audit", SU.event_date_audit, SU.EVENT_DATE_AUDIT_SQL, ["n_units"]),
    ("event_summary", SU.event_summary, SU.EVENT_SUMMARY_SQL, ["departure_quarter", "arm"]),
    ("retention_at_horizons", SU.retention_at_horizons, SU.RETENTION_AT_HORIZONS_SQL, ["horizon_days"]),
    ("period_turnover", SU.period_turnover, SU.PERIOD_TURNOVER_SQL, ["period_index"]),
    ("crude_odds_ratio", SU.crude_odds_ratio, SU.CRUDE_ODDS_RATIO_SQL, ["a"]),
    ("daily_retention", SU.daily_retention, SU.DAILY_RETENTION_SQL, ["arm", "day"]),
]


@pytest.mark.parametrize("name,fn,sql,key", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, tables_dir, duck, name, fn, sql, key):
    assert_same(fn(spark, tables_dir), duck, sql, key)


@pytest.mark.parametrize("name,fn,sql,key", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, fn, sql, key):
    assert_same(fn(spark, odd_dir), duck_for(odd_dir), sql, key)


def _km_numpy(time, event, w):
    out = {}
    s = 1.0
    for t in np.unique(time):
        at = w[time >= t].sum()
        ev = w[(time == t) & (event == 1)].sum()
        s *= 1 - ev / at
        out[int(t)] = (at, ev, s)
    return out


def test_weighted_km_monotone(spark, tables_dir):
    km = SU.weighted_km(spark, tables_dir).toPandas()
    for _, g in km.groupby("arm"):
        s = g.sort_values("t").survival.to_numpy()
        assert (np.diff(s) <= 1e-12).all() and s[0] <= 1


def test_rmst_and_snapshots_agree_with_curve(spark, tables_dir):
    km = SU.weighted_km(spark, tables_dir).toPandas()
    r = SU.rmst(spark, tables_dir).first()
    for arm, col in (("Treated", "rmst_treated"), ("Control", "rmst_control")):
        g = km[km.arm == arm].sort_values("t")
        t = np.r_[0, g.t.to_numpy(), 365]
        s = np.r_[1.0, g.survival.to_numpy()]
        assert r[col] == pytest.approx(np.sum(np.diff(t) * s))
    snaps = {x["day"]: x for x in SU.survival_snapshots(spark, tables_dir).collect()}
    assert snaps[90]["label"] == "3mo" and snaps[365]["label"] == "365d"


def test_risk_table_zero_after_censoring(spark, tables_dir):
    rows = {(r["day"], r["arm"]): r for r in SU.risk_table(spark, tables_dir).collect()}
    assert rows[(365, "Treated")]["at_risk"] == 0
    assert rows[(0, "Control")]["n_at_risk"] > 0


def test_rmst_bootstrap_interval(spark, tables_dir):
    r = SU.rmst_bootstrap(spark, tables_dir, replicates=60, min_replicates=50).first()
    assert r["n_replicates"] >= 50
    assert r["ci_lower"] < r["difference"] < r["ci_upper"]


def test_empty_arm_gives_null_rates(spark, tables_dir, tmp_path):
    units = spark.read.parquet(f"{tables_dir}/study_units.parquet")
    # Made-up study in which every treated manager left on the tenth day.
    gone = units.withColumn("exit_date", F.when(F.col("treatment") == 1, "2026-01-11").otherwise(F.col("exit_date")))
    gone.write.parquet(f"{tmp_path}/study_units.parquet")
    late = {r["period_index"]: r for r in SU.period_turnover(spark, str(tmp_path)).collect()}
    assert late[max(late)]["rate_treated"] is None and late[max(late)]["chi2"] == 0 and late[max(late)]["p_value"] == 1
    units.where("treatment = 0").write.parquet(f"{tmp_path}/controls/study_units.parquet")
    for r in SU.retention_at_horizons(spark, f"{tmp_path}/controls").collect():
        assert r["rate_treated"] is None and r["chi2"] is None and r["p_value"] is None
