"""Column expressions for test statistics and their tail probabilities.

Spark SQL has no ``erf`` or incomplete beta/gamma functions, but the JVM it
runs on bundles Apache Commons Math, whose static special functions are
reachable through the ``reflect`` SQL function.  These helpers keep p-values
on the executors, inside the plan, and null-safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal critical value.
Z95 = 1.959963984540054

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def normal_p_two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; null when z is null or NaN."""
    z = z.cast("double")
    arg = F.abs(z) / F.lit(math.sqrt(2.0))
    return F.when(_finite(z), _reflect(_ERF, "erfc", arg)).when(
        F.abs(z) == F.lit(float("inf")), F.lit(0.0)
    )


def t_p_two_sided(t: Column, df: Column) -> Column:
    """Two-sided Student t tail probability with ``df`` degrees of freedom."""
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    ok = _finite(t) & _finite(df) & (df > 0)
    return F.when(ok, _reflect(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5)))


def chi2_sf(x: Column, df: Column) -> Column:
    """Upper tail P(X >= x) of a chi-square variable with ``df`` degrees of freedom."""
    x = x.cast("double")
    df = df.cast("double")
    ok = _finite(x) & _finite(df) & (df > 0)
    return F.when(ok & (x <= 0), F.lit(1.0)).when(
        ok, _reflect(_GAMMA, "regularizedGammaQ", df / 2.0, x / 2.0)
    )


def smd_band(smd: Column) -> Column:
    """Severity of an absolute standardised mean difference."""
    a = F.abs(smd)
    return (
        F.when(a.isNull(), F.lit(None))
        .when(a >= 0.5, "severe")
        .when(a >= 0.25, "moderate")
        .when(a >= 0.1, "minor")
        .otherwise("ok")
    )


def stars(p: Column) -> Column:
    return (
        F.when(p.isNull(), F.lit(None))
        .when(p < 0.001, "***")
        .when(p < 0.01, "**")
        .when(p < 0.05, "*")
        .otherwise("")
    )


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def bias_corrected_skewness(n: Column, m2: Column, m3: Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1 from central moment sums."""
    n = n.cast("double")
    g1 = (m3 / n) / F.pow(m2 / n, 1.5)
    return F.when((n > 2) & (m2 > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def bias_corrected_kurtosis(n: Column, m2: Column, m4: Column) -> Column:
    """Excess kurtosis G2 with the usual small-sample correction."""
    n = n.cast("double")
    g2 = (m4 / n) / F.pow(m2 / n, 2) - 3.0
    return F.when(
        (n > 3) & (m2 > 0), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    )


def normal_p_py(z: float | None) -> float | None:
    """Driver-side two-sided normal p-value for a scalar."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))
