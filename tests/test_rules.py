"""Input rules, convergence checks and tied departures."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from effectual.operators.weighting import ValidationError
from effectual.plans import describe


@pytest.fixture(scope="module")
def no_treated_departures(spark, tables_dir, tmp_path_factory):
    """A copy of the units in which nobody treated left and one outcome is missing throughout."""
    units = spark.read.parquet(f"{tables_dir}/study_units.parquet")
    units = units.withColumn("exit_date", F.when(F.col("treatment") == 0, F.col("exit_date")))
    folder = str(tmp_path_factory.mktemp("units"))
    units.withColumn("workload_index_mgr", F.lit(None).cast("double")).write.parquet(f"{folder}/study_units.parquet")
    return folder


def test_every_scope_has_its_rules(spark, no_treated_departures):
    rows = {(r["scope"], r["rule"]): r for r in describe.validate_study(spark, no_treated_departures).collect()}
    assert len(rows) == 14
    assert rows["workload_index_mgr", "rows"]["observed"] == 0 and not rows["workload_index_mgr", "rows"]["passed"]
    assert not rows["survival", "treated_events"]["passed"] and rows["survival", "control_events"]["passed"]
