"""Adjusted-effect jobs: propensity weighting, balance and weighted outcome models.

The shared front half (``weighted``) encodes the covariates once, fits one
logistic propensity model per outcome in shared Newton passes (each pass is
one aggregation of model-sized sums), and attaches scores and capped
stabilised weights.  That frame is persisted and reused by every later step,
so an outcome model, its balance table and its diagnostics cost one extra
pass each.  Results are small (a row per outcome or term) and are
materialised before the persisted units are released.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectual.functions.dates import survival_columns
from effectual.functions.frames import small_frame
from effectual.operators import bootstrap
from effectual.operators import multitest as MT
from effectual.operators import outcome as O
from effectual.operators import weighting as W
from effectual.plans._sql import PREPARED_CTE
from effectual.session import settled
from effectual.sources import units as U
from effectual.study import DEFAULT_STUDY, Study

DEFAULT_OUTCOME = "manager_efficacy_index"
SEGMENT_COLUMNS = ("region", "organization")


def weighted(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcomes=None, estimand: str = "ATE",
    trim: float | None = 0.99,
) -> W.WeightedUnits:
    """Complete cases of each outcome with propensity scores and weights (persisted)."""
    p = U.prepared_units(U.read_units(spark, tables_dir), study)
    cases = U.stacked_cases(p, study, outcomes)
    wu = W.weight_units(cases, study, "outcome", estimand=estimand, trim=trim)
    absent = sorted(set(outcomes or study.outcomes) - set(wu.status))
    if absent:
        wu.release()
        raise W.ValidationError(f"{absent[0]} has no complete cases")
    return wu


_materialise = small_frame


def treatment_effect(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, estimand: str = "ATE") -> DataFrame:
    """Adjusted effect of the programme on each follow-up score.

    Stabilised weights for the average effect on all units (``ATE``) or on the
    treated (``ATT``), capped at the pooled 0.99 quantile, then weighted least
    squares of the score on treatment and covariates with errors clustered on
    team.  The study's binary outcomes get a logistic model instead.
    """
    wu = weighted(spark, tables_dir, study, estimand=estimand)
    try:
        return _materialise(O.treatment_effects(wu, study.binary_outcomes))
    finally:
        wu.release()


def departure_cases(prepared: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Units followed up after the origin with complete covariates, and whether they left within the year as ``y``."""
    sv = survival_columns(study)
    need = [study.treatment_col, study.cluster_col, *study.categorical, *study.continuous]
    return prepared.where((sv["days_observed"] > 0) & U.complete_filter(need)).select(
        F.lit("departed").alias("outcome"), F.col(study.id_col).alias("id"), F.col(study.cluster_col).alias("cluster"),
        F.col(study.treatment_col).cast("int").alias("treatment"), sv["departed"].cast("double").alias("y"),
        *study.categorical, *[F.col(c).cast("double").alias(c) for c in study.continuous])


def effect_bootstrap(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, replicates: int = 500, seed: int = 42) -> DataFrame:
    """Adjusted effects with intervals that include the uncertainty of the propensity model.

    Whole teams are drawn with replacement, as many as there are, and every replicate repeats the analysis from the propensity model to
    the outcome regression.  ``std_error`` is the spread of the replicates' effects, the interval their 2.5th to 97.5th percentile; all are null if fewer
    than 50 replicates could be fitted.
    """
    wu = weighted(spark, tables_dir, study)
    try:
        point = {r["outcome"]: r["effect"] for r in O.treatment_effects(wu).collect()}
        found = bootstrap.effects(wu, replicates, seed)
    finally:
        wu.release()
    rows = []
    for outcome, effect in sorted(point.items()):
        drawn = found.get(outcome, np.empty(0))
        spread = (None, None, None, None)
        if len(drawn) >= 50:
            low, high = (float(x) for x in np.quantile(drawn, [0.025, 0.975]))
            spread = (float(drawn.std(ddof=1)), low, high, not low <= 0 <= high)
        rows.append((outcome, effect, *spread, len(drawn)))
    return spark.createDataFrame(rows, "outcome string, effect double, std_error double, ci_lower double, ci_upper double, significant boolean, n_replicates int")


def compare_estimands(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Effect on all units and on the treated, for every follow-up score and for leaving within the year.

    All four propensity models are fitted in the same passes and serve both estimands.  ``gap`` is the effect on the
    treated less the one on all.
    """
    p = U.prepared_units(U.read_units(spark, tables_dir), study)
    # Without a baseline of its own, departure gets a constant one, which no model takes in.
    cases = U.stacked_cases(p, study).unionByName(departure_cases(p, study).withColumn("baseline", F.lit(0.0)))
    binary = ("departed", *study.binary_outcomes)
    on_all = W.weight_units(cases, study, "outcome")
    found = {}
    try:
        absent = sorted({*study.outcomes, "departed"} - set(on_all.status))
        if absent:
            raise W.ValidationError(f"{absent[0]} has no complete cases")
        found["ATE"] = O.treatment_effects(on_all, binary).collect()
        on_treated = W.reweigh(on_all, "ATT")
        try:
            found["ATT"] = O.treatment_effects(on_treated, binary).collect()
        finally:
            on_treated.release()
    finally:
        on_all.release()
    effect = {(r["outcome"], e): r["effect"] for e, rows in found.items() for r in rows}
    rows = [(r["outcome"], e, "log_odds" if r["outcome"] in binary else "difference", r["effect"], r["std_error"], r["ci_lower"],
             r["ci_upper"], r["p_value"], r["mean_treated"], r["mean_control"], r["n_units"], r["ess"],
             effect[r["outcome"], "ATT"] - effect[r["outcome"], "ATE"]) for e, rows in found.items() for r in rows]
    return spark.createDataFrame(rows, "outcome string, estimand string, scale string, effect double, std_error double, "
                                       "ci_lower double, ci_upper double, p_value double, mean_treated double, "
                                       "mean_control double, n_units bigint, ess double, gap double")


def effect_summary(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Adjusted effects with Benjamini-Hochberg p-values across outcomes and stars."""
    te = treatment_effect(spark, tables_dir, study).withColumn("family", F.lit(1))
    a = MT.adjust(te, "p_value", ["family"], "fdr_bh", tie_col="outcome")
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.col("p_value").asc_nulls_last(), "outcome"))
    return a.select(
        "outcome", "effect", "std_error", "ci_lower", "ci_upper", "p_value", "p_adjusted",
        MT.stars(F.col("p_adjusted")).alias("significance"), "cohens_d", "pct_change", "mean_treated",
        "mean_control", "n_units", "ess", rank.alias("rank"),
    )


def fit_propensity(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = DEFAULT_OUTCOME
) -> DataFrame:
    """Coefficient table of the unpenalised logistic propensity model for one outcome."""
    wu = weighted(spark, tables_dir, study, [outcome])
    try:
        rows = W.propensity_table(wu, outcome, {"baseline": study.baseline_of(outcome)})
    finally:
        wu.release()
    schema = "term string, estimate double, std_error double, z double, p_value double"
    return spark.createDataFrame(rows, schema)


def iptw_weights(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = DEFAULT_OUTCOME,
    estimand: str = "ATE", trim: float | None = 0.99,
) -> DataFrame:
    """Per unit: score, stabilised weight and the weight capped at the pooled quantile."""
    wu = weighted(spark, tables_dir, study, [outcome], estimand=estimand, trim=trim)
    found = settled(wu.frame.select("id", "treatment", "score", "raw_weight", "weight"))
    wu.release()
    return found


def trim_weights(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, q: float = 0.99) -> DataFrame:
    """Cap a positive weight column (dose + 1) at its pooled quantile, keeping all rows."""
    p = U.prepared_units(U.read_units(spark, tables_dir), study).where(F.col(study.dose_col).isNotNull())
    w = p.select(F.col(study.id_col).alias("id"), (F.col(study.dose_col) + 1.0).alias("weight"))
    return W.trim_column(w, "weight", q).select("id", "weight", "trimmed", "cap", "n_capped")


TRIM_WEIGHTS_SQL = f"""WITH {PREPARED_CTE},
w AS (SELECT id, training_hours + 1.0 AS weight FROM prepared WHERE training_hours IS NOT NULL),
c AS (SELECT quantile_cont(weight, 0.99) AS cap FROM w)
SELECT id, weight, least(weight, cap) AS trimmed, cap,
  (SELECT count(*) FROM w, c WHERE weight > cap) AS n_capped
FROM w, c"""


def weight_diagnostics(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """ESS, spread, extremes and instability flags of the weights, per outcome."""
    wu = weighted(spark, tables_dir, study)
    try:
        return _materialise(W.diagnostics(wu))
    finally:
        wu.release()


def balance_table(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Arm means and SMDs of every design column before and after weighting, per outcome."""
    wu = weighted(spark, tables_dir, study)
    try:
        return _materialise(W.balance(wu, {o: study.baseline_of(o) for o in study.outcomes}))
    finally:
        wu.release()


def balance_check(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Improvement and balanced flag per covariate, and imbalanced count per outcome."""
    return W.balance_check(balance_table(spark, tables_dir, study), "outcome")


def prepare_weights(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = DEFAULT_OUTCOME,
    estimand: str = "ATE", trim: float | None = 0.99,
) -> DataFrame:
    """Weighted units of one outcome: design values (sorted by feature name), score and weight."""
    wu = weighted(spark, tables_dir, study, [outcome], estimand=estimand, trim=trim)
    spec = wu.specs[outcome]
    names = [(wu.design.display(j, study.baseline_of(outcome)), j) for j in spec.active]
    names.sort()
    feats = F.array(*[F.col("x")[j] for _, j in names])
    found = settled(wu.frame.select(
        "id", F.col("cluster").alias("team_id"), "treatment", "y", feats.alias("features"), "score", "weight"))
    wu.release()
    return found


def _coef_frame(spark, rows, with_alpha=False, with_or=False) -> DataFrame:
    fields = [T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
              T.StructField("std_error", T.DoubleType())]
    if with_alpha:
        fields.append(T.StructField("z", T.DoubleType()))
    fields += [T.StructField("ci_lower", T.DoubleType()), T.StructField("ci_upper", T.DoubleType()),
               T.StructField("p_value", T.DoubleType())]
    if with_alpha:
        fields.append(T.StructField("alpha", T.DoubleType()))
    if with_or:
        fields.append(T.StructField("odds_ratio", T.DoubleType()))
    return spark.createDataFrame(rows, T.StructType(fields))


def weighted_gee_gaussian(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = DEFAULT_OUTCOME
) -> DataFrame:
    """Weighted least squares of one score with team-clustered sandwich errors, per term."""
    wu = weighted(spark, tables_dir, study, [outcome])
    try:
        fit = O.fit_outcome(wu, "gaussian")[outcome]
    finally:
        wu.release()
    base = study.baseline_of(outcome)
    rows = []
    for term, est, se, z, lo, hi, p in O.coefficient_rows(fit, lambda t: base if t == "baseline" else t):
        rows.append((term, est, se, z, lo, hi, p, 0.05))
    return _coef_frame(spark, rows, with_alpha=True)


def weighted_gee_binomial(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Weighted logistic model of departure within the year, team-clustered errors.

    Rows are prepared units with a positive survival time and complete
    covariates (no baseline); the propensity model uses the same covariates.
    """
    cases = departure_cases(U.prepared_units(U.read_units(spark, tables_dir), study), study)
    wu = W.weight_units(cases, study, "outcome", with_baseline=False)
    try:
        fit = O.fit_outcome(wu, "binomial")["departed"]
    finally:
        wu.release()
    rows = [(t, e, s, lo, hi, pv, math.exp(e)) for t, e, s, _z, lo, hi, pv in O.coefficient_rows(fit)]
    return _coef_frame(spark, rows, with_or=True)


def weighted_effect_size(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Weighted arm means, difference, Cohen's d and percent change per outcome."""
    wu = weighted(spark, tables_dir, study)
    try:
        es = O.effect_sizes(O.arm_moments(wu), "outcome")
        return _materialise(es.select("outcome", "mean_treated", "mean_control", "difference", "cohens_d",
                                      "pct_change"))
    finally:
        wu.release()


def score_summary(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = DEFAULT_OUTCOME
) -> DataFrame:
    """Count, mean, population SD, range and quartiles of the fitted score by arm and overall."""
    from effectual.functions.quantiles import exact_percentiles

    wu = weighted(spark, tables_dir, study, [outcome])
    try:
        f = wu.frame.select(F.when(F.col("treatment") == 1, "Treated").otherwise("Control").alias("arm"), "score")
        mom = f.rollup("arm").agg(
            F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd"),
            F.min("score").alias("min"), F.max("score").alias("max"))
        mom = mom.withColumn("group", F.coalesce(F.col("arm"), F.lit("Overall"))).drop("arm")
        qa = exact_percentiles(f, "score", [0.25, 0.5, 0.75], by=["arm"]).withColumnRenamed("arm", "group")
        qo = exact_percentiles(f, "score", [0.25, 0.5, 0.75]).withColumn("group", F.lit("Overall"))
        q = qa.unionByName(qo).groupBy("group").agg(
            *[F.max(F.when(F.col("prob") == pr, F.col("value"))).alias(nm)
              for pr, nm in ((0.25, "p25"), (0.5, "median"), (0.75, "p75"))])
        out = mom.join(q, "group").select("group", F.col("n").cast("long"), "mean", "sd", "min", "p25", "median",
                                          "p75", "max")
        return _materialise(out)
    finally:
        wu.release()


def histogram_by_arm(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = DEFAULT_OUTCOME,
    bins: int = 50,
) -> DataFrame:
    """Equal-width histogram of the capped weights per arm, empty bins included."""
    from effectual.operators.histogram import histogram

    wu = weighted(spark, tables_dir, study, [outcome])
    try:
        f = wu.frame.select(F.when(F.col("treatment") == 1, "Treated").otherwise("Control").alias("arm"), "weight")
        return _materialise(histogram(f, "weight", ["arm"], bins))
    finally:
        wu.release()


def _segment_weights(spark: SparkSession, tables_dir: str, study: Study) -> tuple[W.WeightedUnits, list[str]]:
    """Weighted units of every (segment, outcome) pair as one model group each, and all segments.

    The stacked frame holds a row per unit, outcome and segment it belongs to, and every Newton pass fits
    all groups at once.  The segment's own column leaves its covariates.
    """
    p = U.prepared_units(U.read_units(spark, tables_dir), study)
    p = U.with_segments(p, SEGMENT_COLUMNS)
    cases = U.stacked_cases(p, study, keep=["segment", "segcol"])
    cases = cases.withColumn("group", F.concat_ws("|", "segment", "outcome"))
    wu = W.weight_units(cases, study, "group", strict=False, excluded=lambda g: [g.split("=")[0]])
    return wu, [r["segment"] for r in p.select("segment").distinct().collect()]


def balance_by_segment(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Balance table of every region and organization for all outcomes, with weights fitted inside the segment.

    A segment and outcome without enough units, or whose covariates separate the arms, has one row marked 'skipped'.
    """
    wu, segments = _segment_weights(spark, tables_dir, study)
    try:
        table = W.balance(wu, {f"{s}|{o}": study.baseline_of(o) for s in segments for o in study.outcomes})
        checked = W.balance_check(table, "group").select("group", "variable", "balanced", "n_imbalanced")
        found = table.join(checked, ["group", "variable"]).withColumn("status", F.lit("ok"))
        pairs = spark.createDataFrame([(f"{s}|{o}", s, o) for s in segments for o in study.outcomes],
                                      "group string, segment string, outcome string")
        out = pairs.join(found, "group", "left").withColumn("status", F.coalesce("status", F.lit("skipped")))
        return _materialise(out.select(
            "segment", "outcome", "variable", "status", "type", "mean_treated_before", "mean_control_before", "smd_before",
            "mean_treated_after", "mean_control_after", "smd_after", "balanced", "n_imbalanced"))
    finally:
        wu.release()


def effect_by_segment(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """treatment_effect inside every region and organization, for all outcomes, in shared passes."""
    wu, segments = _segment_weights(spark, tables_dir, study)
    try:
        ok = wu.ok_groups()
        if ok:
            fits = O.treatment_effects(wu).collect()
        else:
            fits = []
    finally:
        wu.release()
    res = {r["group"]: r for r in fits}
    rows = []
    for g in sorted(f"{s}|{o}" for s in segments for o in study.outcomes):
        segment, outcome = g.rsplit("|", 1)
        r = res.get(g)
        if r is None:
            rows.append((segment, outcome, "skipped") + (None,) * 9)
        else:
            rows.append((segment, outcome, "ok", r["effect"], r["std_error"], r["ci_lower"], r["ci_upper"],
                         r["p_value"], r["cohens_d"], r["n_units"], r["n_clusters"], r["ess"]))
    schema = ("segment string, outcome string, status string, effect double, std_error double, ci_lower double, "
              "ci_upper double, p_value double, cohens_d double, n_units bigint, n_clusters bigint, ess double")
    return spark.createDataFrame(rows, schema)


def write_results(spark: SparkSession, tables_dir: str, out_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Write effects, balance and weight diagnostics as Parquet tables under ``out_dir``.

    All three appear at once, as a new version of the folder, after every write
    has succeeded; a failed run leaves the tables of the run before.
    ``read_published`` reads the newest.
    """
    wu = weighted(spark, tables_dir, study)
    try:
        te = O.treatment_effects(wu).withColumn("family", F.lit(1))
        bal = W.balance(wu, {o: study.baseline_of(o) for o in study.outcomes})
        diag = W.diagnostics(wu)
        te_rows = _materialise(te)
        tables = {"balance": _materialise(bal), "weights": _materialise(diag)}
    finally:
        wu.release()
    from pyspark.sql import Window

    a = MT.adjust(te_rows, "p_value", ["family"], "fdr_bh", tie_col="outcome")
    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.col("p_value").asc_nulls_last(), "outcome"))
    tables["effects"] = a.select(
        "outcome", "effect", "std_error", "ci_lower", "ci_upper", "p_value", "p_adjusted",
        MT.stars(F.col("p_adjusted")).alias("significance"), "cohens_d", "pct_change", "mean_treated",
        "mean_control", "n_units", "ess", rank.alias("rank"))
    from effectual.sources.sink import publish_tables

    counts = publish_tables(spark, tables, out_dir, run_id=uuid.uuid4().hex)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows_written bigint")

