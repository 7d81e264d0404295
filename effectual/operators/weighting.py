"""Propensity scores, inverse-probability weights, trimming and balance.

``weight_units`` is the shared front half of the effect jobs: it encodes the
covariates, validates each model group, fits one logistic propensity model
per group in shared Newton passes, turns scores into stabilised ATE or ATT
weights and caps them at a pooled quantile.  The result is persisted once
and reused by every later step (outcome models, balance, diagnostics).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectual.functions.quantiles import exact_percentiles
from effectual.operators import _glm
from effectual.operators._moments import packed_rows
from effectual.operators.design import Design, active_columns, design_column, encode, linear_predictor
from effectual.study import Study

SCORE_CLIP = 1e-6
#: Least rows of a model, units of an arm (or its departures) and departures of a survival model.
MIN_ROWS, MIN_ARM, MIN_EVENTS = 20, 5, 10


class ValidationError(RuntimeError):
    """The input breaks a rule the analysis needs (arm sizes, treatment coding)."""


@dataclass
class WeightedUnits:
    frame: DataFrame
    design: Design
    stats: dict
    specs: dict
    fits: dict
    status: dict
    p1: dict
    caps: dict
    group_col: str
    estimand: str
    #: The persisted rows that ``frame`` reads.
    held: DataFrame
    #: Columns of a group's outcome regression that its propensity model lacks.
    outcome_only: dict = field(default_factory=dict)

    def outcome_columns(self, group: str) -> list[int]:
        return [*self.specs[group].active, *self.outcome_only.get(group, [])]

    def ok_groups(self) -> list:
        return sorted(g for g, s in self.status.items() if s == "ok")

    def release(self) -> None:
        self.held.unpersist()


def weight_units(
    cases: DataFrame,
    study: Study,
    group_col: str = "outcome",
    estimand: str = "ATE",
    trim: float | None = 0.99,
    stabilize: bool = True,
    with_baseline: bool = True,
    excluded: Callable[[str], list[str]] | None = None,
    strict: bool = True,
    min_rows: int = MIN_ROWS,
    min_arm: int = MIN_ARM,
) -> WeightedUnits:
    """Fit propensity models per group and attach score, raw and trimmed weights.

    ``cases`` has one row per (group, unit) with columns group_col, id,
    cluster, treatment, the covariates and, optionally, y and baseline.
    With ``strict`` a failing group raises; otherwise it is marked
    'invalid' or 'separated' and left without weights.
    """
    late = [c for c in study.outcome_only if c in cases.columns]
    cases = cases.persist(StorageLevel.MEMORY_AND_DISK)
    # The wide design column is made as it is read: held, it would take several times the room of what it is made from.
    enc, design = encode(cases, study, [*study.continuous, *late], "baseline" if with_baseline else None)
    packed = packed_rows(enc, [group_col], ["x", "treatment"]).persist(StorageLevel.MEMORY_AND_DISK)
    stats = _glm.group_stats(packed, group_col, design.width)
    specs = _glm.propensity_specs(design, stats, lambda g: [*(excluded(g) if excluded else []), *late])
    others = [p for p in dict.fromkeys(design.parents) if p not in late]
    added = {g: active_columns(design, s.n, s.sum_x, s.sum_x2, others) for g, s in stats.items()} if late else {}
    status = {}
    for g, s in stats.items():
        if s.n < min_rows or s.n_treated < min_arm or s.n - s.n_treated < min_arm:
            status[g] = "invalid"
        elif _glm.level_separates(design, s, specs[g]):
            status[g] = "separated"
        else:
            status[g] = "ok"
    fit_specs = {g: specs[g] for g in specs if status[g] == "ok"}
    fits = _glm.logistic_fit(packed, group_col, fit_specs) if fit_specs else {}
    packed.unpersist()
    for g, f in fits.items():
        if _glm.looks_separated(f):
            status[g] = "separated"
    if strict:
        bad = {g: s for g, s in status.items() if s != "ok"}
        if bad:
            cases.unpersist()
            g, s = sorted(bad.items())[0]
            if s == "separated":
                raise _glm.SeparationError(f"propensity model for {g} separates the arms")
            raise ValidationError(f"{g} fails the arm-size rules")
    ok = [g for g in status if status[g] == "ok"]
    p1 = {g: stats[g].n_treated / stats[g].n for g in ok}
    coefficients = cases.sparkSession.createDataFrame([(g, specs[g].spread(fits[g]["beta"], design)) for g in ok],
                                                      T.StructType([cases.schema[group_col], T.StructField("__b", T.ArrayType(T.DoubleType()))]))
    chance = 1 / (1 + F.exp(-linear_predictor(design, F.col("__b"))))
    scored = cases.join(F.broadcast(coefficients), group_col).select(
        *cases.columns, F.least(F.greatest(chance, F.lit(SCORE_CLIP)), F.lit(1 - SCORE_CLIP)).alias("score"))
    held, frame, caps = _weigh(scored, design, group_col, p1, estimand, trim, stabilize)
    cases.unpersist()
    return WeightedUnits(frame, design, stats, specs, fits, status, p1, caps, group_col, estimand, held, added)


def _raw_weight(share: Column, estimand: str, stabilize: bool) -> Column:
    """Inverse-probability weight from the ``score``; ``share`` is the treated part of the group."""
    e, treated = F.col("score"), F.col("treatment") == 1
    p1, p0 = (share, 1 - share) if stabilize else (F.lit(1.0), F.lit(1.0))
    if estimand == "ATE":
        return F.when(treated, p1 / e).otherwise(p0 / (1 - e))
    if estimand == "ATT":
        return F.when(treated, F.lit(1.0)).otherwise(p1 * e / (1 - e))
    raise ValueError(f"unknown estimand {estimand}")


def _weigh(scored: DataFrame, design: Design, group_col: str, p1: dict, estimand: str, trim: float | None,
           stabilize: bool) -> tuple[DataFrame, DataFrame, dict]:
    """``scored`` with raw weights (persisted); the same with capped weights and the design column; the cap of each group."""
    share = _lookup([group_col], {(g,): v for g, v in p1.items()}).cast("double")
    held = scored.withColumn("raw_weight", _raw_weight(share, estimand, stabilize)).persist(StorageLevel.MEMORY_AND_DISK)
    held.count()
    caps = {}
    if trim is not None and p1:
        caps = {r[group_col]: r["value"] for r in exact_percentiles(held, "raw_weight", [trim], by=[group_col]).collect()}
    cap = _lookup([group_col], {(g,): v for g, v in caps.items()}).cast("double")
    return held, held.withColumns({"weight": F.least("raw_weight", cap), "x": design_column(design)}), caps


def reweigh(wu: WeightedUnits, estimand: str, trim: float | None = 0.99, stabilize: bool = True) -> WeightedUnits:
    """The same units and scores (persisted anew) with the weights of another estimand."""
    held, frame, caps = _weigh(wu.held.drop("raw_weight"), wu.design, wu.group_col, wu.p1, estimand, trim, stabilize)
    return replace(wu, frame=frame, held=held, caps=caps, estimand=estimand)


def propensity_table(wu: WeightedUnits, group: str, rename: dict | None = None):
    """Coefficient rows (term, estimate, std_error, z, p_value) of one group's model.

    Standard errors are model-based, from the inverse information at the MLE.
    """
    fit = wu.fits[group]
    spec = wu.specs[group]
    cov = np.linalg.inv(fit["info"])
    rename = rename or {}
    terms = ["intercept"] + [rename.get(wu.design.names[j], wu.design.names[j]) for j in spec.active]
    rows = []
    for i, term in enumerate(terms):
        est = float(fit["beta"][i])
        se = float(math.sqrt(cov[i, i])) if cov[i, i] > 0 else None
        z = est / se if se else None
        p = math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None
        rows.append((term, est, se, z, p))
    return rows


def diagnostics(wu: WeightedUnits) -> DataFrame:
    """Weight summary per group: ESS, spread, extremes and instability flags."""
    g = wu.group_col
    f = wu.frame
    agg = f.groupBy(g).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("weight").alias("sw"),
        F.sum(F.col("weight") * F.col("weight")).alias("sw2"),
        F.avg("weight").alias("mean"),
        F.stddev_samp("weight").alias("sd"),
        F.max("weight").alias("max"),
        F.count_if(F.col("score") < 0.01).alias("n_low_score"),
        F.count_if(F.col("score") > 0.99).alias("n_high_score"),
    )
    q = exact_percentiles(f, "weight", [0.95, 0.99], by=[g])
    qp = q.groupBy(g).agg(F.max(F.when(F.col("prob") == 0.95, F.col("value"))).alias("p95"),
                          F.max(F.when(F.col("prob") == 0.99, F.col("value"))).alias("p99"))
    ess = (F.col("sw") * F.col("sw")) / F.col("sw2")
    return agg.join(qp, g, "left").select(
        F.col(g),
        F.col("n"),
        ess.alias("ess"),
        (ess / F.col("n")).alias("ess_ratio"),
        "mean",
        "sd",
        "max",
        "p95",
        "p99",
        (F.col("max") > 10).alias("flag_max"),
        ((ess / F.col("n")) < 0.5).alias("flag_ess"),
        "n_low_score",
        "n_high_score",
    )


def balance(wu: WeightedUnits, baseline_names: dict | None = None) -> DataFrame:
    """Arm means and SMDs of each design column before and after weighting.

    One pass over the weighted units gives, per group and arm, the weighted
    and unweighted sums of x and x squared; SMDs follow on the driver-sized
    result.  0/1 columns use sqrt(pbar(1-pbar)); others the population
    variances; a zero denominator becomes 1.
    """
    from effectual.operators._moments import collect_sums

    g = wu.group_col

    def fn(_k, c):
        x = c["x"]
        w = c["weight"].astype(float)
        return np.concatenate([[len(w), w.sum()], x.sum(0), (x * x).sum(0), w @ x, w @ (x * x)])

    sums = collect_sums(wu.frame, [g, "treatment"], ["x", "weight"], fn)
    p = wu.design.width
    rows = []
    for grp in wu.ok_groups():
        spec = wu.specs[grp]
        arms = {}
        for a in (0, 1):
            v = sums.get((grp, a))
            n, sw = v[0], v[1]
            sx, sx2, swx, swx2 = (v[2 + k * p:2 + (k + 1) * p] for k in range(4))
            arms[a] = (n, sw, sx, sx2, swx, swx2)
        for j in spec.active:
            name = wu.design.display(j, (baseline_names or {}).get(grp))
            binary = wu.design.kinds[j] == "indicator"
            n1, sw1, sx1, sxx1, swx1, swxx1 = arms[1]
            n0, sw0, sx0, sxx0, swx0, swxx0 = arms[0]
            mb1, mb0 = sx1[j] / n1, sx0[j] / n0
            vb1, vb0 = sxx1[j] / n1 - mb1 ** 2, sxx0[j] / n0 - mb0 ** 2
            ma1, ma0 = swx1[j] / sw1, swx0[j] / sw0
            va1, va0 = swxx1[j] / sw1 - ma1 ** 2, swxx0[j] / sw0 - ma0 ** 2
            if not binary:
                # Exact 0/1 continuous columns are also treated as binary.
                binary = _is_binary(sx1[j], sxx1[j]) and _is_binary(sx0[j], sxx0[j])
            rows.append((grp, name, "binary" if binary else "continuous", float(mb1), float(mb0),
                         float(_smd(mb1, mb0, vb1, vb0, binary)), float(ma1), float(ma0),
                         float(_smd(ma1, ma0, va1, va0, binary))))
    schema = T.StructType([
        T.StructField(g, T.StringType()), T.StructField("variable", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("mean_treated_before", T.DoubleType()),
        T.StructField("mean_control_before", T.DoubleType()),
        T.StructField("smd_before", T.DoubleType()),
        T.StructField("mean_treated_after", T.DoubleType()),
        T.StructField("mean_control_after", T.DoubleType()),
        T.StructField("smd_after", T.DoubleType()),
    ])
    return wu.frame.sparkSession.createDataFrame(rows, schema)


def _is_binary(s, s2) -> bool:
    return abs(s - s2) < 1e-9


def _smd(m1, m0, v1, v0, binary: bool) -> float:
    if binary:
        pbar = (m1 + m0) / 2.0
        den = math.sqrt(max(pbar * (1 - pbar), 0.0))
    else:
        den = math.sqrt(max((v1 + v0) / 2.0, 0.0))
    if den == 0:
        den = 1.0
    return (m1 - m0) / den


def balance_check(bal: DataFrame, group_col: str = "outcome", threshold: float = 0.1) -> DataFrame:
    from pyspark.sql import Window

    balanced = F.coalesce(F.abs(F.col("smd_after")) < threshold, F.lit(False))
    w = Window.partitionBy(group_col)
    return bal.select(
        group_col,
        "variable",
        "smd_before",
        "smd_after",
        (F.abs(F.col("smd_before")) - F.abs(F.col("smd_after"))).alias("improvement"),
        balanced.alias("balanced"),
    ).withColumn("n_imbalanced", F.sum(F.when(~F.col("balanced"), 1).otherwise(0)).over(w).cast("int"))


def _lookup(by: Sequence[str], table: dict):
    """Column expression mapping group values (driver dict, small) to a number."""
    if not by:
        return F.lit(table.get((), None))
    expr = None
    for key, val in table.items():
        cond = F.lit(True)
        for c, v in zip(by, key):
            cond = cond & (F.col(c).isNull() if v is None else F.col(c) == F.lit(v))
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    return expr if expr is not None else F.lit(None)


def trim_column(df: DataFrame, col: str, q: float = 0.99, by: Sequence[str] = ()) -> DataFrame:
    """Cap ``col`` at its ``q`` quantile (pooled within ``by``), upper side only.

    Adds ``trimmed``, ``cap`` and ``n_capped``; null weights stay null and no
    row is dropped.  Caps and counts are one small row per group, attached as
    literals.
    """
    by = list(by)
    caps = {tuple(r[c] for c in by): r["value"] for r in exact_percentiles(df, col, [q], by=by).collect()}
    out = df.withColumn("cap", _lookup(by, caps).cast("double"))
    counts = {
        tuple(r[c] for c in by): r["n"]
        for r in out.groupBy(*by).agg(F.count_if(F.col(col) > F.col("cap")).alias("n")).collect()
    }
    return out.withColumn(
        "trimmed", F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.least(F.col(col), F.col("cap")))
    ).withColumn("n_capped", F.coalesce(_lookup(by, counts).cast("long"), F.lit(0).cast("long")))
