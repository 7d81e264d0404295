import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck_for
from effectual.plans import describe as D

ORACLE = [
    ("read_study", D.read_study, D.READ_STUDY_SQL, ["id"]),
    ("restrict_population", D.restrict_population, D.RESTRICT_POPULATION_SQL, ["treatment"]),
    ("complete_cases", D.complete_cases, D.COMPLETE_CASES_SQL, ["outcome", "id"]),
    ("describe_by_arm", D.describe_by_arm, D.DESCRIBE_BY_ARM_SQL, ["variable", "group"]),
    ("treatment_rates", D.treatment_rates, D.TREATMENT_RATES_SQL, ["variable", "level"]),
    ("subgroup_effects", D.subgroup_effects, D.SUBGROUP_EFFECTS_SQL, ["subgroup", "outcome"]),
    ("pre_post_means", D.pre_post_means, D.PRE_POST_MEANS_SQL, ["outcome", "arm"]),
    ("impute_covariates", D.impute_covariates, D.IMPUTE_COVARIATES_SQL, ["id", "column_name"]),
]


@pytest.mark.parametrize("name,fn,sql,key", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, tables_dir, duck, name, fn, sql, key):
    assert_same(fn(spark, tables_dir), duck, sql, key)


@pytest.mark.parametrize("name,fn,sql,key", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, fn, sql, key):
    assert_same(fn(spark, odd_dir), duck_for(odd_dir), sql, key)


def test_read_study_drops_score_and_nan(spark, tables_dir):
    df = D.read_study(spark, tables_dir)
    assert "propensity_score" not in df.columns
    n = df.count()
    assert n == df.select("id").distinct().count()
    assert df.where(F.isnan("baseline_workload")).count() == 0


def test_compare_outcomes_t_test(spark, tables_dir):
    import math

    rows = {r["outcome"]: r for r in D.compare_outcomes(spark, tables_dir).collect()}
    assert set(rows) == {"manager_efficacy_index", "workload_index_mgr", "stay_intention_index_mgr"}
    r = rows["manager_efficacy_index"]
    n1, n0 = r["n_treated"], r["n_control"]
    sp = math.sqrt(((n1 - 1) * r["sd_treated"] ** 2 + (n0 - 1) * r["sd_control"] ** 2) / (n1 + n0 - 2))
    assert r["cohens_d"] == pytest.approx((r["mean_treated"] - r["mean_control"]) / sp)
    assert 0 <= r["p_value"] <= 1


def test_compare_covariates_welch_against_numpy(spark, tables_dir):
    import numpy as np

    p = D.prepared(spark, tables_dir).select("treatment", "age").where(F.col("age").isNotNull()).toPandas()
    a = p[p.treatment == 1].age.to_numpy(float)
    b = p[p.treatment == 0].age.to_numpy(float)
    se = np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    t = (a.mean() - b.mean()) / se
    r = [x for x in D.compare_covariates(spark, tables_dir).collect() if x["variable"] == "age"][0]
    assert r["t_stat"] == pytest.approx(t)
    lv = [x for x in D.compare_covariates(spark, tables_dir).collect() if x["variable"].startswith("gender=")]
    assert len(lv) >= 2


def test_compare_categories_chi2(spark, tables_dir):
    rows = D.compare_categories(spark, tables_dir).where(F.col("variable") == "gender").collect()
    assert len(rows) == 3
    assert len({r["chi2"] for r in rows}) == 1
    assert sum(r["pct_treated"] for r in rows) == pytest.approx(100.0)


def test_profile_columns(spark, tables_dir):
    rows = {r["column_name"]: r for r in D.profile_columns(spark, tables_dir).collect()}
    assert "id" not in rows and len(rows) == 20
    assert rows["age"]["p25"] <= rows["age"]["median"] <= rows["age"]["p75"]
    assert rows["organization"]["top_value"] is not None and rows["age"]["top_value"] is None
    assert sorted(r["rank"] for r in rows.values()) == list(range(1, 21))


def test_infer_column_kinds(spark, tables_dir):
    rows = {r["column_name"]: r for r in D.infer_column_kinds(spark, tables_dir).collect()}
    assert rows["treatment"]["kind"] == "binary"
    assert rows["region"]["kind"] == "categorical"
    assert rows["age"]["kind"] == "numeric"
    assert rows["team_id"]["in_model"] is False
    assert "propensity_score" not in rows and "id" not in rows


def test_validate_study(spark, tables_dir):
    rows = {(r["scope"], r["rule"]): r for r in D.validate_study(spark, tables_dir).collect()}
    assert rows[("manager_efficacy_index", "rows")]["passed"]
    assert rows[("input", "bad_treatment")]["observed"] > 0


def test_bin_dose_right_closed(spark, tables_dir):
    df = D.bin_dose(spark, tables_dir).toPandas()
    assert df.dose_bin.min() == 1
    assert (df.bin_lower <= df.bin_upper).all()


def test_assign_folds_keeps_teams_whole(spark, tables_dir):
    a = D.assign_folds(spark, tables_dir)
    assert a.groupBy("team_id").agg(F.count_distinct("fold").alias("k")).where("k > 1").count() == 0
    b = D.assign_folds(spark, tables_dir).repartition(3)
    assert a.exceptAll(b).count() == 0


def test_encode_design_drops_first_level(spark, tables_dir):
    df = D.encode_design(spark, tables_dir)
    feats = {r["feature"] for r in df.select("feature").distinct().collect()}
    assert "treatment" in feats and "baseline_manager_efficacy" in feats
    first = df.sparkSession.read.parquet(f"{tables_dir}/study_units.parquet").agg({"region": "min"}).first()[0]
    assert f"region={first}" not in feats and any(f.startswith("region=") for f in feats)
    per_unit = df.groupBy("id").count().select("count").distinct().count()
    assert per_unit == 1
