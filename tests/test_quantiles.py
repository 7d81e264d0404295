import numpy as np
import pytest
from pyspark.sql import functions as F

from effectual.functions import quantiles
from effectual.functions.frames import small_frame
from effectual.functions.quantiles import exact_percentiles


def test_target_between_two_repeated_values(spark):
    df = spark.range(300_000).select((F.col("id") % 2 + 8).alias("v"))
    assert exact_percentiles(df, "v", [0.5]).first()["value"] == 8.5


@pytest.mark.parametrize("n", [1, 2, 3, 50, 30_000])
def test_percentiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = np.concatenate([rng.normal(size=n), rng.integers(0, 4, n)]).tolist()
    rows = [(None if i % 3 else "g", float(v)) for i, v in enumerate(values)] + [("g", None), ("g", float("nan")), ("empty", None)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    df = spark.createDataFrame(rows, "grp string, v double")
    got = {(r.grp, r.prob): r.value for r in exact_percentiles(df, "v", probs, by=["grp"]).collect()}
    for g in {r[0] for r in rows[: 2 * n]}:
        own = [v for k, v in rows[: 2 * n] if k == g]
        assert [got.pop((g, p)) for p in probs] == pytest.approx(np.quantile(own, probs).tolist(), abs=1e-12)
    assert not got


def test_rows_of_a_group_do_not_meet_in_one_task(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return small_frame(df)

    monkeypatch.setattr(quantiles, "small_frame", kept)
    df = spark.range(30_000).select((F.col("id") % 2).alias("grp"), F.sqrt("id").alias("v"))
    assert exact_percentiles(df, "v", [0.5], by=["grp"]).count() == 2
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
