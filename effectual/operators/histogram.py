"""Equal-width histograms per group, with empty bins present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    """(by..., bin, bin_lower, bin_upper, count, density) over each group's range.

    Bin b in 1..bins covers [lo, hi); the group maximum goes to the last bin.
    Ranges come from one aggregate; bin counts from a second one.  The
    complete bin grid is generated per group from its range row (a few rows
    per group), so the left join that fills empty bins never touches unit rows.
    """
    by = list(by)
    x = F.col(value).cast("double")
    rng = df.where(x.isNotNull()).groupBy(*by).agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                                                  F.count(F.lit(1)).alias("n_group"))
    width = (F.col("hi") - F.col("lo")) / bins
    j = df.where(x.isNotNull()).join(F.broadcast(rng), by)
    raw = F.floor((x - F.col("lo")) / width).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    counts = j.select(*by, b.alias("bin")).groupBy(*by, "bin").count()
    grid = rng.select(*by, "lo", "hi", "n_group", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    out = grid.join(counts, by + ["bin"], "left").select(
        *by, F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("bin_upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.when(w > 0, F.coalesce(F.col("count"), F.lit(0)) / (F.col("n_group") * w)).alias("density"),
    )
    return out
