"""Exact percentiles with linear interpolation, without holding a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectual.functions.frames import small_frame


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      accuracy: int = 10_000) -> DataFrame:
    """``(by..., prob, value)`` with the interpolated order statistics that pandas and ``quantile_cont`` give.

    Spark's exact ``percentile`` gathers every distinct value of a group in one
    task.  Here an approximate percentile on either side of each target, with
    twice its guaranteed rank error to spare, encloses the target ranks.  One
    more pass counts what lies below and the distinct values inside: a share of
    ``8 / accuracy`` of the group, or one row if the ranks fall among repeats of
    a value.  A running count over those finds the ranks.

    Nulls and NaN are ignored; groups without values are absent.  The result has
    a row per group and probability and is computed at once.
    """
    by, probs = list(by), [float(p) for p in probs]
    key = F.to_json(F.struct(*by)) if by else F.lit("")
    base = df.select(*by, key.alias("__key"), F.col(value).cast("double").alias("__v"))
    base = base.where(F.col("__v").isNotNull() & ~F.isnan("__v"))

    margin = 4.0 / accuracy
    sides = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    stats = base.groupBy("__key", *by).agg(F.count("*").alias("__n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
                                           F.percentile_approx("__v", sides, accuracy).alias("__q"))
    few = F.col("__n") <= accuracy  # the margin is less than a rank: take the whole group
    targets = F.array(*[F.struct(
        F.lit(p).alias("prob"), (F.lit(p) * (F.col("__n") - 1)).alias("__pos"),
        F.when(few | F.lit(p <= margin), F.col("__min")).otherwise(F.col("__q")[i]).alias("__lo"),
        F.when(few | F.lit(p >= 1 - margin), F.col("__max")).otherwise(F.col("__q")[i + len(probs)]).alias("__hi"))
        for i, p in enumerate(probs)])
    brackets = small_frame(stats.select("__key", *by, "__n", F.inline(targets)))

    # The brackets go to the rows: joined by a shuffle, all rows of a group would meet in one task.
    rows = base.select("__key", "__v").join(F.broadcast(brackets.select("__key", "prob", "__lo", "__hi")), "__key")
    group = ["__key", "prob"]
    # Everything below a bracket falls into one row, so one aggregation counts both.
    counts = (rows.where("__v <= __hi").withColumn("__v", F.when(F.col("__v") >= F.col("__lo"), F.col("__v")))
              .groupBy(*group, "__v").agg(F.count("*").alias("__c")))
    upto = F.sum("__c").over(Window.partitionBy(*group).orderBy(F.col("__v").asc_nulls_first()))
    ranked = counts.withColumn("__upto", upto).join(F.broadcast(brackets), group)
    low, high = F.floor("__pos"), F.least(F.floor("__pos") + 1, F.col("__n") - 1)

    def at(rank):
        return F.max(F.when((rank < F.col("__upto")) & (rank >= F.col("__upto") - F.col("__c")), F.col("__v")))

    found = ranked.groupBy(*group, *by).agg(at(low).alias("a"), at(high).alias("b"), F.max(F.col("__pos") - low).alias("f"))
    return small_frame(found.select(*by, "prob", (F.col("a") + (F.col("b") - F.col("a")) * F.col("f")).alias("value")))
