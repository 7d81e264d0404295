import numpy as np
import math

import pytest
from pyspark.sql import functions as F


def _brute(p, method):
    """Straightforward sorted-array corrections to check the window versions."""
    p = np.asarray(p, float)
    m = len(p)
    o = np.argsort(p, kind="stable")
    s = p[o]
    i = np.arange(1, m + 1)
    if method == "bonferroni":
        a = np.minimum(1, m * s)
    elif method == "sidak":
        a = 1 - (1 - s) ** m
    elif method == "holm":
        a = np.minimum(1, np.maximum.accumulate((m - i + 1) * s))
    elif method == "holm_sidak":
        a = np.maximum.accumulate(1 - (1 - s) ** (m - i + 1))
    elif method == "hochberg":
        a = np.minimum(1, np.minimum.accumulate(((m - i + 1) * s)[::-1])[::-1])
    elif method == "fdr_bh":
        a = np.minimum(1, np.minimum.accumulate((m * s / i)[::-1])[::-1])
    elif method == "fdr_by":
        c = np.sum(1.0 / i)
        a = np.minimum(1, np.minimum.accumulate((m * s / i * c)[::-1])[::-1])
    else:
        a = s
    out = np.empty(m)
    out[o] = a
    return out


def test_evalue_known_values(spark, tables_dir):
    from effectual.operators import evalue as EV

    df = spark.createDataFrame([("rr", 2.0, 1.5, 3.0, False), ("rr", 0.5, 0.3, 1.2, False),
                                ("d", 0.5, -0.1, 1.0, False), ("or", 4.0, 2.0, 8.0, True),
                                ("diff", 1.0, 0.5, 1.5, False)],
                               "t string, x double, lo double, hi double, rare boolean")
    r = df.select(EV.evalue_of_rr(EV.to_rr(F.col("x"), F.col("t"), F.col("rare"))).alias("e"),
                  EV.evalue_of_interval(EV.to_rr(F.col("lo"), F.col("t"), F.col("rare")),
                                        EV.to_rr(F.col("hi"), F.col("t"), F.col("rare"))).alias("c")).collect()
    assert r[0]["e"] == pytest.approx(2 + np.sqrt(2))
    assert r[0]["c"] == pytest.approx(1.5 + np.sqrt(1.5 * 0.5))
    assert r[1]["e"] == pytest.approx(2 + np.sqrt(2)) and r[1]["c"] == 1.0
    assert r[2]["c"] == 1.0
    assert r[3]["e"] == pytest.approx(4 + np.sqrt(12))
    assert r[4]["e"] is None
