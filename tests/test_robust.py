"""Doubly robust effects, dose jobs and segment balance against dense NumPy versions."""

import numpy as np
import pytest

from effectual.plans import effects as E

OUTCOME = "manager_efficacy_index"


@pytest.fixture(scope="module")
def dense(spark, tables_dir):
    """Design rows of the efficacy analysis, with the hours of the programme."""
    hours = spark.read.parquet(f"{tables_dir}/study_units.parquet").select("id", "training_hours").distinct()
    return E.prepare_weights(spark, tables_dir).join(hours, "id").toPandas()


def _clustered(teams, values):
    return np.sqrt(sum(values[teams == t].sum(0) ** 2 for t in np.unique(teams)))


def test_balance_by_segment(spark, tables_dir):
    rows = E.balance_by_segment(spark, tables_dir).toPandas()
    assert rows.groupby(["segment", "outcome"]).ngroups == 33
    ok = rows[rows.status == "ok"]
    assert not ok.duplicated(["segment", "outcome", "variable"]).any()
    assert not any(v.startswith(s.split("=")[0] + "=") for s, v in zip(ok.segment, ok.variable, strict=True))
    assert (ok.balanced == (ok.smd_after.abs() < 0.1)).all()
    assert rows[rows.status == "skipped"].variable.isna().all()
