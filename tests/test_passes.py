"""Repeated passes over many units: what they hold and send, and that the sums stay the same."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from effectual.operators import weighting as W
from effectual.operators._moments import PACKED, cluster_sums, collect_sums, packed_rows
from effectual.sources import units as U
from effectual.study import Study

STUDY = Study(categorical=("region",), continuous=("age",))


@pytest.fixture(scope="module")
def cases(spark):
    """Invented complete cases of two outcomes."""
    def part(name, n):
        return F.pmod(F.xxhash64(F.lit(name), "outcome", "id"), F.lit(n))

    rows = spark.range(800).select("id", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("outcome"))
    rows = rows.withColumns({"cluster": part("team", 60), "treatment": (part("arm", 3) == 0).cast("int"), "age": 25.0 + part("age", 35),
                             "region": F.concat(F.lit("r"), part("region", 3)), "baseline": part("base", 400) / 100})
    return rows.withColumn("y", 0.3 * F.col("treatment") + 0.5 * F.col("baseline") + part("noise", 100) / 50)


def test_packed_rows_give_the_same_sums_in_less_room(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("g"), F.col("id") % 3)).alias("g"), (F.col("id") % 7 / 10).alias("y"),
        F.array(*[(F.col("id") % k == 0).cast("double") for k in range(2, 32)], F.when(F.col("id") % 5 > 0, F.col("id") * 1.5).otherwise(float("nan"))).alias("x"))
    packed = packed_rows(rows, ["g"], ["x", "y"])
    assert packed.select(F.sum(F.length(PACKED))).first()[0] < 5000 * 8 * 32 / 4

    def sums(_key, c):
        return np.concatenate([[len(c["y"])], np.nansum(c["x"], axis=0), c["y"] @ np.nan_to_num(c["x"])])

    plain, found = (collect_sums(df, ["g"], ["x", "y"], sums) for df in (rows, packed))
    assert set(found) == set(plain) == {(None,), ("g1",), ("g2",)}
    for key in plain:
        assert found[key] == pytest.approx(plain[key])


def test_weighted_units_do_not_hold_the_design(cases):
    wu = W.weight_units(cases, STUDY)
    try:
        assert wu.held.is_cached and "x" not in wu.held.columns
        r = wu.frame.where("outcome = 'a'").toPandas()
        spec, beta = wu.specs["a"], wu.fits["a"]["beta"]
        eta = beta[0] + np.vstack(r.x)[:, spec.active] @ beta[1:]
        assert r.score.to_numpy() == pytest.approx(1 / (1 + np.exp(-eta)))
    finally:
        wu.release()


def test_many_clusters_are_added_up_without_sorting_their_rows(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 > 0, 'a', 'b') AS g", "id DIV 6 AS cluster", "CAST(id AS double) AS n")
    rows = rows.withColumn("v", F.when(F.col("g") == "a", F.array("n", F.col("n") * 2)).otherwise(F.array("n")))
    sums = cluster_sums(rows, ["g", "cluster"], 2)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    first = {r["g"]: r["v"] for r in sums.where("cluster = 1").collect()}
    assert first == {"a": [7.0 + 8 + 10 + 11, 2 * (7.0 + 8 + 10 + 11)], "b": [6.0 + 9, None]}


def test_copies_are_removed_without_sorting_what_a_task_has_read(spark):
    rows = spark.range(300).selectExpr("id % 100 AS id", "concat('r', id % 100) AS region", "IF(id % 100 = 7, double('nan'), id % 100) AS age", "1.0 AS propensity_score")
    units = U.read_study(rows, STUDY)
    plan = units._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert "REPARTITION_BY_NUM" in plan  # parts that Spark does not join into larger ones
    assert units.columns == ["id", "region", "age"]
    assert sorted(units.collect()) == [(i, f"r{i}", None if i == 7 else float(i)) for i in range(100)]
