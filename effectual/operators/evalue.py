"""E-values (VanderWeele and Ding): how strong unmeasured confounding would
have to be to explain away an estimate, as column expressions.

Every conversion is a projection, so E-values of any number of stored
estimates are computed in the scan that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cohen's d to log risk ratio (VanderWeele 2017, the 0.91 approximation).
D_TO_LOG_RR = 0.91


def to_rr(x: Column, effect_type: Column, rare: Column) -> Column:
    """An estimate (or bound) on its own scale -> risk-ratio scale; null for mean differences."""
    odds = F.when(effect_type == "log_or", F.exp(x)).when(effect_type == "or", x)
    from_odds = F.when(F.coalesce(rare, F.lit(False)), odds).otherwise(F.when(odds >= 0, F.sqrt(odds)))
    return (
        F.when(effect_type.isin("rr", "hr"), x)
        .when(effect_type.isin("or", "log_or"), from_odds)
        .when(effect_type == "d", F.exp(F.lit(D_TO_LOG_RR) * x))
    )


def evalue_of_rr(rr: Column) -> Column:
    """RR + sqrt(RR (RR - 1)) after inverting a protective RR; null unless RR > 0."""
    r = F.when(rr >= 1, rr).when(rr > 0, 1.0 / rr)
    return r + F.sqrt(r * (r - 1.0))


def evalue_of_interval(lo_rr: Column, hi_rr: Column) -> Column:
    """E-value of the bound nearest the null; 1 when the interval holds the null."""
    lo = F.least(lo_rr, hi_rr)
    hi = F.greatest(lo_rr, hi_rr)
    return (
        F.when(lo_rr.isNull() | hi_rr.isNull(), F.lit(None))
        .when((lo <= 1.0) & (hi >= 1.0), F.lit(1.0))
        .when(lo > 1.0, evalue_of_rr(lo))
        .otherwise(evalue_of_rr(hi))
    )


def band(e: Column) -> Column:
    """Robustness band of an E-value."""
    return (F.when(e.isNull(), F.lit(None)).when(e >= 3, "strong").when(e >= 2, "moderate").when(e >= 1.5, "weak")
            .otherwise("fragile"))
