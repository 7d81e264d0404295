import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck_for
from effectual.plans import describe as D
from effectual.plans import overlap as OV
from effectual.sources import units as U
from effectual.study import DEFAULT_STUDY

ORACLE = [
    ("smd_continuous", OV.smd_continuous, OV.SMD_CONTINUOUS_SQL, ["variable"]),
    ("smd_binary", OV.smd_binary, OV.SMD_BINARY_SQL, ["variable"]),
    ("pearson_pairs", OV.pearson_pairs, OV.PEARSON_PAIRS_SQL, ["var1", "var2"]),
    ("cramers_v_pairs", OV.cramers_v_pairs, OV.CRAMERS_V_PAIRS_SQL, ["var1", "var2"]),
    ("eta_pairs", OV.eta_pairs, OV.ETA_PAIRS_SQL, ["categorical", "numeric"]),
    ("sparse_cells", OV.sparse_cells, OV.SPARSE_CELLS_SQL, ["variable", "level", "treatment"]),
    ("density_by_arm", OV.density_by_arm, OV.DENSITY_BY_ARM_SQL, ["variable", "arm", "x"]),
]


@pytest.mark.parametrize("name,fn,sql,key", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, tables_dir, duck, name, fn, sql, key):
    assert_same(fn(spark, tables_dir), duck, sql, key)


@pytest.mark.parametrize("name,fn,sql,key", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, fn, sql, key):
    assert_same(fn(spark, odd_dir), duck_for(odd_dir), sql, key)


def test_categorical_overlap_and_imbalance(spark, tables_dir):
    co = {r["variable"]: r for r in OV.categorical_overlap(spark, tables_dir).collect()}
    sb = OV.smd_binary(spark, tables_dir).toPandas()
    for var, r in co.items():
        sub = sb[sb.variable.str.startswith(var + "=")]
        assert r["smd"] == pytest.approx(sub.smd.loc[sub.smd.abs().idxmax()])
        assert 0 <= r["p_value"] <= 1
    imb = OV.imbalance_summary(spark, tables_dir).first()
    assert imb["n_variables"] == 7 + 5
    assert imb["n_ok"] + imb["n_minor"] + imb["n_moderate"] + imb["n_severe"] == imb["n_variables"]


def test_vif_against_numpy(spark, tables_dir):
    rows = {r["variable"]: r for r in OV.vif(spark, tables_dir).collect()}
    enc = D.encode_design(spark, tables_dir).where(F.col("in_propensity")).toPandas()
    wide = enc.pivot(index="id", columns="feature", values="value")
    R = np.corrcoef(wide.to_numpy().T)
    inv = np.linalg.inv(R)
    cols = list(wide.columns)
    j = cols.index("age")
    assert rows["age"]["vif"] == pytest.approx(inv[j, j], rel=1e-6)
    J = [i for i, c in enumerate(cols) if c.startswith("region=")]
    rest = [i for i in range(len(cols)) if i not in J]
    g = np.linalg.det(R[np.ix_(J, J)]) * np.linalg.det(R[np.ix_(rest, rest)]) / np.linalg.det(R)
    assert rows["region"]["vif"] == pytest.approx(g, rel=1e-6)
    assert rows["region"]["df"] == len(J)


def test_support_auc_and_feasibility(spark, tables_dir):
    a = OV.separability_auc(spark, tables_dir).first()
    assert 0.5 < a["auc"] < 1
    s = OV.common_support(spark, tables_dir).first()
    assert s["lower"] < s["upper"] and 0 < s["pct_treated"] <= 100
    f = OV.estimand_feasibility(spark, tables_dir).first()
    assert f["recommendation"] in {"PROCEED", "ATE_WITH_CAUTION", "ATT_FEASIBLE", "ATT_WITH_TRIMMING",
                                   "SERIOUS_CONCERNS"}
    assert f["n_problems"] == len(f["problems"])


def test_overlap_by_outcome(spark, tables_dir):
    rows = OV.overlap_by_outcome(spark, tables_dir).collect()
    assert len(rows) == 3 and len({r["overall"] for r in rows}) == 1
    assert all(len(r["top_imbalanced"]) == 5 for r in rows)


def test_dose_sparse_cells(spark, tables_dir):
    bins = D.bin_dose(spark, tables_dir).toPandas()[["id", "dose_bin"]]
    units = U.prepared_units(U.read_units(spark, tables_dir), DEFAULT_STUDY).toPandas().merge(bins, on="id")
    want = set()
    for c in DEFAULT_STUDY.categorical:
        level = units[c].where(units[c].notna(), None).map(lambda v: "(null)" if v is None else v)
        shares = units.groupby(level).size()
        for b in units.dose_bin.unique():
            n = units[units.dose_bin == b].groupby(level[units.dose_bin == b]).size().reindex(shares.index, fill_value=0)
            want |= {(c, k, b) for k, s in (n / shares).items() if s < 0.05}
    df = OV.dose_sparse_cells(spark, tables_dir).fillna({"level": "(null)"})
    assert {(r.variable, r.level, r.dose_bin) for r in df.collect()} == want


def test_full_check_agrees_with_its_parts(spark, tables_dir):
    row = OV.check_overlap(spark, tables_dir).first()
    auc, support = OV.separability_auc(spark, tables_dir).first(), OV.common_support(spark, tables_dir).first()
    assert (row["auc"], row["lower"], row["pct_treated"]) == pytest.approx((auc["auc"], support["lower"], support["pct_treated"]), rel=1e-9)
    units = U.complete_cases(U.prepared_units(U.read_units(spark, tables_dir)), DEFAULT_STUDY, "manager_efficacy_index").toPandas()
    one, none = units[units.treatment == 1].age.astype(float), units[units.treatment == 0].age.astype(float)
    age = next(x for x in row["continuous_smds"] if x["variable"] == "age")
    assert abs(age["smd"]) == pytest.approx(abs(one.mean() - none.mean()) / np.sqrt((one.var() + none.var()) / 2), rel=1e-2)
    assert {r["treatment"]: r["n"] for r in row["scores_by_arm"]} == {0: len(none), 1: len(one)}
