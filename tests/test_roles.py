"""Columns that follow from the treatment enter the outcome regression alone."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectual.plans import describe, effects
from effectual.study import DEFAULT_STUDY

OUTCOME = "manager_efficacy_index"


def test_a_treatment_product_enters_only_the_outcome_model(spark, tables_dir, tmp_path):
    units = spark.read.parquet(f"{tables_dir}/study_units.parquet")
    units.withColumn("enrolled_age", F.col("treatment") * (F.col("age") - 45.0)).write.parquet(f"{tmp_path}/study_units.parquet")
    study = replace(DEFAULT_STUDY, outcome_only=("enrolled_age",))
    with_product, plain = (
        effects.prepare_weights(spark, str(tmp_path), s, OUTCOME).orderBy("id").toPandas() for s in (study, DEFAULT_STUDY))
    assert (with_product.id == plain.id).all()
    assert with_product.weight.to_numpy() == pytest.approx(plain.weight.to_numpy(), rel=1e-9)
    balanced = effects.balance_table(spark, str(tmp_path), study)
    assert balanced.where("variable = 'enrolled_age'").count() == 0 < balanced.count()
    roles = {r.feature: r.in_propensity for r in describe.encode_design(spark, str(tmp_path), study).select("feature", "in_propensity").distinct().collect()}
    assert {f for f, used in roles.items() if not used} == {"enrolled_age", "treatment"}

    ages = dict(units.select("id", "age").distinct().collect())
    t, w = plain.treatment.to_numpy(float), plain.weight.to_numpy()
    product = t * (np.array([ages[i] for i in plain.id], float) - 45)
    z = np.c_[t, product, np.ones(len(t)), np.vstack(plain.features)]
    want = np.linalg.solve(z.T @ (z * w[:, None]), z.T @ (w * plain.y.to_numpy()))[0]
    found = {r.outcome: r.effect for r in effects.treatment_effect(spark, str(tmp_path), study).collect()}[OUTCOME]
    assert found == pytest.approx(want, rel=1e-6)
    assert found != pytest.approx({r.outcome: r.effect for r in effects.treatment_effect(spark, str(tmp_path)).collect()}[OUTCOME], rel=1e-6)
