"""Survival jobs: exit dates to follow-up times, turnover tables and weighted curves.

Follow-up is in whole days from the study origin, censored at the study
length.  Unweighted tables are single aggregations over unit rows (with
conditional sums for several horizons at once); weighted curves use ATT
weights from a propensity model on the survival units and then work on the
per-day grid (see ``effectual.operators.survival``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectual.functions import stats as S
from effectual.functions.frames import small_frame
from effectual.functions.dates import exit_parsed, survival_columns
from effectual.functions.quantiles import exact_percentiles
from effectual.operators import survival as SV
from effectual.operators import weighting as W
from effectual.plans._sql import PARSED_DATE, PREPARED_CTE, SURVIVAL_CTE
from effectual.sources import units as U
from effectual.study import DEFAULT_STUDY, QUARTER_BREAKS, SNAPSHOT_DAYS, Study

ARMS = {1: "Treated", 0: "Control"}


def _arm(t: Column) -> Column:
    return F.when(t == 1, F.lit("Treated")).when(t == 0, F.lit("Control"))


def follow_up(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Prepared units with days_observed, departed and departure_quarter."""
    p = U.prepared_units(U.read_units(spark, tables_dir), study)
    cols = survival_columns(study)
    return p.select("*", *[c.alias(n) for n, c in cols.items()])


def time_to_event(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Days observed, departure flag and departure quarter per prepared unit."""
    return follow_up(spark, tables_dir, study).select(
        F.col(study.id_col).alias("id"), "days_observed", "departed", "departure_quarter")


_QUARTER_SQL = """CASE WHEN departed = 0 THEN 'Censored' WHEN days_observed <= 90 THEN 'Q1 (Jan-Mar)'
  WHEN days_observed <= 180 THEN 'Q2 (Apr-Jun)' WHEN days_observed <= 270 THEN 'Q3 (Jul-Sep)'
  ELSE 'Q4 (Oct-Dec)' END"""

TIME_TO_EVENT_SQL = f"""WITH {SURVIVAL_CTE}
SELECT id, days_observed, departed, {_QUARTER_SQL} AS departure_quarter FROM tte"""


def person_period(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, breaks=QUARTER_BREAKS
) -> DataFrame:
    """One row per unit and quarter period it was at risk in, (start, stop] with the event flag."""
    f = follow_up(spark, tables_dir, study).where(F.col("days_observed") > 0)
    return split_periods(f.select(F.col(study.id_col).alias("id"), "days_observed", "departed"), breaks)


def split_periods(df: DataFrame, breaks, time: str = "days_observed", event: str = "departed") -> DataFrame:
    """Explode follow-up into (start, stop] periods entered (time > start)."""
    periods = F.array(*[
        F.struct(F.lit(i + 1).alias("period_index"), F.lit(int(a)).alias("start"), F.lit(int(b)).alias("stop"),
                 F.lit(f"{int(a)}d-{int(b)}d").alias("period"))
        for i, (a, b) in enumerate(zip(breaks[:-1], breaks[1:]))])
    x = df.select("*", F.explode(F.filter(periods, lambda p: F.col(time) > p["start"])).alias("p"))
    d = F.col(time)
    return x.select(
        "id", F.col("p.period").alias("period"), F.col("p.period_index").alias("period_index"),
        F.col("p.start").alias("start"), F.col("p.stop").alias("stop"),
        F.least(d, F.col("p.stop")).cast("int").alias("exit_time"),
        F.when((F.col(event) == 1) & (d > F.col("p.start")) & (d <= F.col("p.stop")), 1).otherwise(0).alias("event"),
        *[c for c in df.columns if c not in ("id", time, event)],
    )


_PP_CTE = SURVIVAL_CTE + """,
periods AS (SELECT * FROM (VALUES (1, 0, 90), (2, 90, 180), (3, 180, 270), (4, 270, 365)) v(period_index, start, stop)),
pp AS (
  SELECT id, treatment, start::VARCHAR || 'd-' || stop::VARCHAR || 'd' AS period, period_index, start, stop,
    least(days_observed, stop) AS exit_time,
    CASE WHEN departed = 1 AND days_observed > start AND days_observed <= stop THEN 1 ELSE 0 END AS event
  FROM tte JOIN periods ON days_observed > start WHERE days_observed > 0)"""

PERSON_PERIOD_SQL = f"WITH {_PP_CTE}\nSELECT id, period, period_index, start, stop, exit_time, event FROM pp"


def event_date_audit(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Range and counts of blank, unparsed, early, day-zero and late exit dates (drops nothing)."""
    p = U.prepared_units(U.read_units(spark, tables_dir), study)
    raw = F.trim(F.col(study.exit_date_col))
    d = exit_parsed(study)
    blank = raw.isNull() | (F.length(raw) == 0)
    days = survival_columns(study)["days_observed"]
    dep = survival_columns(study)["departed"]
    return p.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(~blank & d.isNull()).alias("n_unparsed"),
        F.min(d).alias("min_date"), F.max(d).alias("max_date"),
        F.count_if(d < F.lit(study.origin)).alias("n_before_origin"),
        F.count_if(d == F.lit(study.origin)).alias("n_on_origin"),
        F.count_if(d > F.lit(study.end)).alias("n_after_end"),
        F.count_if((dep == 1) & (days <= 0)).alias("n_nonpositive"),
    )


EVENT_DATE_AUDIT_SQL = f"""WITH {PREPARED_CTE},
d AS (SELECT exit_date, {PARSED_DATE} AS parsed FROM prepared)
SELECT count(*) AS n_units,
  count(*) FILTER (WHERE exit_date IS NULL OR length(trim(exit_date)) = 0) AS n_blank,
  count(*) FILTER (WHERE exit_date IS NOT NULL AND length(trim(exit_date)) > 0 AND parsed IS NULL) AS n_unparsed,
  min(parsed) AS min_date, max(parsed) AS max_date,
  count(*) FILTER (WHERE parsed < DATE '2026-01-01') AS n_before_origin,
  count(*) FILTER (WHERE parsed = DATE '2026-01-01') AS n_on_origin,
  count(*) FILTER (WHERE parsed > DATE '2026-12-31') AS n_after_end,
  count(*) FILTER (WHERE parsed <= DATE '2026-01-01') AS n_nonpositive
FROM d"""


def event_summary(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Quarter x arm counts with margins, percent of arm, departures and median days."""
    f = follow_up(spark, tables_dir, study).select(
        "departure_quarter", _arm(F.col(study.treatment_col)).alias("arm"), "departed", "days_observed")
    cells = f.cube("departure_quarter", "arm").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("departed") == 1).alias("departed"),
        F.count_if(F.col("departed") == 0).alias("censored"))
    cells = cells.select(F.coalesce("departure_quarter", F.lit("All")).alias("departure_quarter"),
                         F.coalesce("arm", F.lit("All")).alias("arm"), "count", "departed", "censored")
    arm_size = cells.where(F.col("departure_quarter") == "All").select("arm", F.col("count").alias("arm_n"))
    dep = f.where(F.col("departed") == 1).select(
        F.explode(F.array(
            F.struct(F.col("departure_quarter").alias("q"), F.col("arm").alias("a")),
            F.struct(F.lit("All").alias("q"), F.col("arm").alias("a")),
            F.struct(F.col("departure_quarter").alias("q"), F.lit("All").alias("a")),
            F.struct(F.lit("All").alias("q"), F.lit("All").alias("a")))).alias("c"), "days_observed")
    dep = dep.select(F.col("c.q").alias("departure_quarter"), F.col("c.a").alias("arm"), "days_observed")
    med = exact_percentiles(dep, "days_observed", [0.5], by=["departure_quarter", "arm"]).select(
        "departure_quarter", "arm", F.col("value").alias("median_days"))
    return cells.join(F.broadcast(arm_size), "arm").join(F.broadcast(med), ["departure_quarter", "arm"], "left").select(
        "departure_quarter", "arm", "count", (100.0 * F.col("count") / F.col("arm_n")).alias("pct_of_arm"),
        "departed", "censored", "median_days")


EVENT_SUMMARY_SQL = f"""WITH {SURVIVAL_CTE},
q AS (SELECT {_QUARTER_SQL} AS departure_quarter,
        CASE WHEN treatment = 1 THEN 'Treated' ELSE 'Control' END AS arm, departed, days_observed FROM tte),
c AS (
  SELECT coalesce(departure_quarter, 'All') AS departure_quarter, coalesce(arm, 'All') AS arm, count(*) AS count,
    count(*) FILTER (WHERE departed = 1) AS departed, count(*) FILTER (WHERE departed = 0) AS censored,
    quantile_cont(days_observed, 0.5) FILTER (WHERE departed = 1) AS median_days
  FROM q GROUP BY CUBE (departure_quarter, arm)),
a AS (SELECT arm, count AS arm_n FROM c WHERE departure_quarter = 'All')
SELECT departure_quarter, arm, count, 100.0 * count / arm_n AS pct_of_arm, departed, censored, median_days
FROM c JOIN a USING (arm)"""


def _chi2_2x2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected Pearson chi-square of [[a, b], [c, d]]; null if a margin is 0."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    dev = F.greatest(F.abs(a * d - b * c) / n - 0.5, F.lit(0.0))
    inv = 1.0 / (r1 * c1 / n) + 1.0 / (r1 * c2 / n) + 1.0 / (r2 * c1 / n) + 1.0 / (r2 * c2 / n)
    ok = (r1 > 0) & (r2 > 0) & (c1 > 0) & (c2 > 0)
    return F.when(ok, dev * dev * inv)


HORIZONS = (90, 180, 270, 364)


def retention_at_horizons(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, horizons=HORIZONS
) -> DataFrame:
    """Retained and lost per arm at each horizon, the rate gap and a 2x2 chi-square test (one pass)."""
    f = follow_up(spark, tables_dir, study)
    t = F.col(study.treatment_col)
    aggs = [F.count_if(t == 1).alias("n1"), F.count_if(t == 0).alias("n0")]
    for h in horizons:
        lost = (F.col("departed") == 1) & (F.col("days_observed") <= h)
        aggs += [F.count_if(lost & (t == 1)).alias(f"l1_{h}"), F.count_if(lost & (t == 0)).alias(f"l0_{h}")]
    wide = f.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.col(f"l1_{h}").alias("l1"),
                              F.col(f"l0_{h}").alias("l0")) for h in horizons])
    x = wide.select("n1", "n0", F.inline(rows))
    r1 = F.col("n1") - F.col("l1")
    r0 = F.col("n0") - F.col("l0")
    rate1 = F.try_divide(100.0 * r1, F.col("n1"))
    rate0 = F.try_divide(100.0 * r0, F.col("n0"))
    chi2 = _chi2_2x2(F.col("l1"), r1, F.col("l0"), r0)
    return x.select(
        "horizon_days", r1.alias("retained_treated"), F.col("l1").alias("lost_treated"),
        r0.alias("retained_control"), F.col("l0").alias("lost_control"), rate1.alias("rate_treated"),
        rate0.alias("rate_control"), (rate1 - rate0).alias("rate_gap"), chi2.alias("chi2"),
        S.chi2_sf(chi2, F.lit(1)).alias("p_value"))


def _chi2_sql(a, b, c, d) -> str:
    a, b, c, d = (f"({x})" for x in (a, b, c, d))
    n = f"({a} + {b} + {c} + {d})::DOUBLE"
    r1, r2, c1, c2 = f"({a} + {b})", f"({c} + {d})", f"({a} + {c})", f"({b} + {d})"
    dev = f"greatest(abs({a}::DOUBLE * {d} - {b}::DOUBLE * {c}) / {n} - 0.5, 0)"
    inv = (f"(1.0 / ({r1} * {c1} / {n}) + 1.0 / ({r1} * {c2} / {n}) + 1.0 / ({r2} * {c1} / {n}) "
           f"+ 1.0 / ({r2} * {c2} / {n}))")
    return f"CASE WHEN {r1} > 0 AND {r2} > 0 AND {c1} > 0 AND {c2} > 0 THEN {dev} * {dev} * {inv} END"


RETENTION_AT_HORIZONS_SQL = f"""WITH {SURVIVAL_CTE},
h AS (SELECT * FROM (VALUES (90), (180), (270), (364)) v(horizon_days)),
c AS (
  SELECT horizon_days,
    count(*) FILTER (WHERE treatment = 1 AND NOT (departed = 1 AND days_observed <= horizon_days)) AS r1,
    count(*) FILTER (WHERE treatment = 1 AND departed = 1 AND days_observed <= horizon_days) AS l1,
    count(*) FILTER (WHERE treatment = 0 AND NOT (departed = 1 AND days_observed <= horizon_days)) AS r0,
    count(*) FILTER (WHERE treatment = 0 AND departed = 1 AND days_observed <= horizon_days) AS l0
  FROM tte, h GROUP BY horizon_days)
SELECT horizon_days, r1 AS retained_treated, l1 AS lost_treated, r0 AS retained_control, l0 AS lost_control,
  100.0 * r1 / (r1 + l1) AS rate_treated, 100.0 * r0 / (r0 + l0) AS rate_control,
  100.0 * r1 / (r1 + l1) - 100.0 * r0 / (r0 + l0) AS rate_gap, {_chi2_sql('l1', 'r1', 'l0', 'r0')} AS chi2
FROM c"""


def period_turnover(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """At risk, lost and conditional turnover per quarter and arm, with a 2x2 test per quarter."""
    f = follow_up(spark, tables_dir, study).where(F.col("days_observed") > 0)
    pp = split_periods(f.select(F.col(study.id_col).alias("id"), "days_observed", "departed",
                                F.col(study.treatment_col).alias("t")), QUARTER_BREAKS)
    t = F.col("t")
    g = pp.groupBy("period", "period_index").agg(
        F.count_if(t == 1).alias("n1"), F.count_if((t == 1) & (F.col("event") == 1)).alias("l1"),
        F.count_if(t == 0).alias("n0"), F.count_if((t == 0) & (F.col("event") == 1)).alias("l0"))
    rate1 = F.try_divide(100.0 * F.col("l1"), F.col("n1"))
    rate0 = F.try_divide(100.0 * F.col("l0"), F.col("n0"))
    chi2 = F.coalesce(_chi2_2x2(F.col("l1"), F.col("n1") - F.col("l1"), F.col("l0"), F.col("n0") - F.col("l0")),
                      F.lit(0.0))
    p = F.when(chi2 > 0, S.chi2_sf(chi2, F.lit(1))).otherwise(F.lit(1.0))
    return g.select("period", "period_index", F.col("n1").alias("at_risk_treated"), F.col("l1").alias("lost_treated"),
                    F.col("n0").alias("at_risk_control"), F.col("l0").alias("lost_control"),
                    rate1.alias("rate_treated"), rate0.alias("rate_control"), (rate0 - rate1).alias("gap"),
                    chi2.alias("chi2"), p.alias("p_value"))


PERIOD_TURNOVER_SQL = f"""WITH {_PP_CTE},
g AS (SELECT period, period_index, count(*) FILTER (WHERE treatment = 1) AS n1,
        count(*) FILTER (WHERE treatment = 1 AND event = 1) AS l1, count(*) FILTER (WHERE treatment = 0) AS n0,
        count(*) FILTER (WHERE treatment = 0 AND event = 1) AS l0 FROM pp GROUP BY ALL)
SELECT period, period_index, n1 AS at_risk_treated, l1 AS lost_treated, n0 AS at_risk_control, l0 AS lost_control,
  100.0 * l1 / n1 AS rate_treated, 100.0 * l0 / n0 AS rate_control, 100.0 * l0 / n0 - 100.0 * l1 / n1 AS gap,
  coalesce({_chi2_sql('l1', 'n1 - l1', 'l0', 'n0 - l0')}, 0) AS chi2
FROM g"""


def crude_odds_ratio(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Unadjusted odds ratio of departure within the study year, treated versus control."""
    f = follow_up(spark, tables_dir, study)
    t, dep = F.col(study.treatment_col), F.col("departed")
    c = f.agg(F.count_if((t == 1) & (dep == 1)).alias("a"), F.count_if((t == 1) & (dep == 0)).alias("b"),
              F.count_if((t == 0) & (dep == 1)).alias("c"), F.count_if((t == 0) & (dep == 0)).alias("d"))
    orr = F.when(F.col("b") * F.col("c") > 0,
                 (F.col("a").cast("double") * F.col("d")) / (F.col("b").cast("double") * F.col("c")))
    return c.select("a", "b", "c", "d", orr.alias("odds_ratio")).withColumn(
        "log_odds_ratio", F.when(F.col("odds_ratio") > 0, F.log(F.col("odds_ratio"))))


CRUDE_ODDS_RATIO_SQL = f"""WITH {SURVIVAL_CTE},
c AS (SELECT count(*) FILTER (WHERE treatment = 1 AND departed = 1) AS a,
        count(*) FILTER (WHERE treatment = 1 AND departed = 0) AS b,
        count(*) FILTER (WHERE treatment = 0 AND departed = 1) AS c,
        count(*) FILTER (WHERE treatment = 0 AND departed = 0) AS d FROM tte)
SELECT a, b, c, d, CASE WHEN b * c > 0 THEN a::DOUBLE * d / (b::DOUBLE * c) END AS odds_ratio,
  CASE WHEN b * c > 0 AND a * d > 0 THEN ln(a::DOUBLE * d / (b::DOUBLE * c)) END AS log_odds_ratio FROM c"""


def daily_retention(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Daily retention per arm from its first to its last departure date, gaps filled forward.

    Daily exit counts are one small aggregate; the calendar spine is generated
    per arm from its date range (at most a year of rows) and joined to it.
    """
    f = follow_up(spark, tables_dir, study).select(_arm(F.col(study.treatment_col)).alias("arm"), "days_observed",
                                                   "departed")
    size = f.groupBy("arm").agg(F.count(F.lit(1)).alias("arm_n"))
    ex = f.where((F.col("departed") == 1) & (F.col("days_observed") >= 1)).select(
        "arm", F.date_add(F.lit(study.origin), F.col("days_observed")).alias("day"))
    daily = ex.groupBy("arm", "day").agg(F.count(F.lit(1)).alias("exits"))
    spine = daily.groupBy("arm").agg(F.min("day").alias("d0"), F.max("day").alias("d1")).select(
        "arm", F.explode(F.sequence("d0", "d1")).alias("day"))
    j = spine.join(daily, ["arm", "day"], "left").join(F.broadcast(size), "arm")
    w = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exits = F.coalesce(F.col("exits"), F.lit(0)).cast("long")
    cum = F.sum(exits).over(w)
    return j.select("arm", "day", exits.alias("exits"), cum.alias("cumulative_exits"),
                    (100.0 * (1.0 - cum / F.col("arm_n"))).alias("retention_pct"))


DAILY_RETENTION_SQL = f"""WITH {SURVIVAL_CTE},
f AS (SELECT CASE WHEN treatment = 1 THEN 'Treated' ELSE 'Control' END AS arm, days_observed, departed FROM tte),
size AS (SELECT arm, count(*) AS arm_n FROM f GROUP BY arm),
ex AS (SELECT arm, (DATE '2026-01-01' + days_observed)::DATE AS day FROM f WHERE departed = 1 AND days_observed >= 1),
daily AS (SELECT arm, day, count(*) AS exits FROM ex GROUP BY ALL),
spine AS (SELECT arm, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY arm)
SELECT s.arm, s.day, coalesce(d.exits, 0) AS exits,
  sum(coalesce(d.exits, 0)) OVER (PARTITION BY s.arm ORDER BY s.day) AS cumulative_exits,
  100.0 * (1 - sum(coalesce(d.exits, 0)) OVER (PARTITION BY s.arm ORDER BY s.day) / z.arm_n) AS retention_pct
FROM spine s LEFT JOIN daily d USING (arm, day) JOIN size z USING (arm)"""


# --------------------------------------------------------------------------- weighted curves


def survival_units(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Prepared units with positive follow-up and complete covariates, in the stacked layout."""
    return as_survival_units(follow_up(spark, tables_dir, study), study)


def as_survival_units(followed: DataFrame, study: Study, group: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with positive follow-up and complete covariates, and the columns ``keep``.

    ``outcome`` is the model group, one for all by default.
    """
    f = followed.where(F.col("days_observed") > 0)
    need = [study.treatment_col, study.cluster_col] + list(study.categorical) + list(study.continuous)
    return f.where(U.complete_filter(need)).select(
        (F.lit("survival") if group is None else group).alias("outcome"), F.col(study.id_col).alias("id"),
        F.col(study.cluster_col).alias("cluster"), F.col(study.treatment_col).cast("int").alias("treatment"),
        F.col("days_observed").alias("time"), F.col("departed").alias("event"), *keep,
        *[F.col(c) for c in study.categorical], *[F.col(c).cast("double").alias(c) for c in study.continuous])


def weighted_survival_units(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, estimand: str = "ATT", trim=0.99
) -> W.WeightedUnits:
    """Survival units with ATT weights from a propensity model on the covariates (persisted)."""
    return weigh_follow_up(survival_units(spark, tables_dir, study), study, estimand, trim)


def weigh_follow_up(units: DataFrame, study: Study, estimand: str = "ATT", trim=0.99) -> W.WeightedUnits:
    """Survival units with weights (persisted); refuses too few departures to compare the arms."""
    wu = W.weight_units(units, study, "outcome", estimand=estimand, trim=trim, with_baseline=False)
    left = F.col("event") == 1
    n = wu.frame.agg(F.count_if(left).alias("all"), F.count_if(left & (F.col("treatment") == 1)).alias("treated")).first()
    if n["all"] < W.MIN_EVENTS or min(n["treated"], n["all"] - n["treated"]) < W.MIN_ARM:
        wu.release()
        raise W.ValidationError(f"too few departures: {n['treated']} treated, {n['all'] - n['treated']} control")
    return wu


def _curves(wu: W.WeightedUnits) -> DataFrame:
    f = wu.frame.select(_arm(F.col("treatment")).alias("arm"), "time", "event", "weight")
    return SV.km_grid(f, "time", "event", "weight", ["arm"])


_small = small_frame


def weighted_km(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """ATT-weighted Kaplan-Meier curve per arm: one row per distinct time in the arm."""
    wu = weighted_survival_units(spark, tables_dir, study)
    try:
        return _small(_curves(wu).select("arm", "t", "at_risk", "events", "censored", "survival"))
    finally:
        wu.release()


def _snapshot_table(curve: DataFrame, days) -> DataFrame:
    s = SV.snapshots(curve, ["arm"], days)
    g = s.groupBy("day").agg(F.max(F.when(F.col("arm") == "Treated", F.col("survival"))).alias("survival_treated"),
                             F.max(F.when(F.col("arm") == "Control", F.col("survival"))).alias("survival_control"))
    return g.select("day", SV.snapshot_label(F.col("day")).alias("label"), "survival_treated", "survival_control",
                    (F.col("survival_treated") - F.col("survival_control")).alias("difference"))


def survival_snapshots(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, days=SNAPSHOT_DAYS
) -> DataFrame:
    """Weighted retention per arm at 3, 6, 9 and 12 months and the gap."""
    wu = weighted_survival_units(spark, tables_dir, study)
    try:
        return _small(_snapshot_table(_curves(wu), days))
    finally:
        wu.release()


RISK_DAYS = (0, 90, 180, 270, 365)


def risk_table(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, days=RISK_DAYS) -> DataFrame:
    """Weighted and unweighted number at risk per arm at each snapshot day (one pass)."""
    wu = weighted_survival_units(spark, tables_dir, study)
    try:
        f = wu.frame
        aggs = []
        for d in days:
            at = F.col("time") >= d
            aggs += [F.coalesce(F.sum(F.when(at, F.col("weight"))), F.lit(0.0)).alias(f"w{d}"),
                     F.count_if(at).alias(f"n{d}")]
        g = f.groupBy(_arm(F.col("treatment")).alias("arm")).agg(*aggs)
        rows = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"w{d}").alias("at_risk"),
                                  F.col(f"n{d}").alias("n_at_risk")) for d in days])
        return _small(g.select("arm", F.inline(rows)).select("day", "arm", "at_risk", "n_at_risk"))
    finally:
        wu.release()


def _rmst_row(curve: DataFrame, horizon: int, rule: str) -> DataFrame:
    a = SV.rmst_area(curve, ["arm"], horizon, rule)
    return a.agg(F.max(F.when(F.col("arm") == "Treated", F.col("rmst"))).alias("rmst_treated"),
                 F.max(F.when(F.col("arm") == "Control", F.col("rmst"))).alias("rmst_control")).select(
        F.lit(horizon).alias("horizon"), F.lit(rule).alias("rule"), "rmst_treated", "rmst_control",
        (F.col("rmst_treated") - F.col("rmst_control")).alias("difference"))


def mean_survival(wu: W.WeightedUnits, horizon: int = 365, rule: str = "step") -> DataFrame:
    """Restricted mean survival time per arm and their difference, as one row."""
    return _rmst_row(_curves(wu), horizon, rule)


def rmst(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, horizon: int = 365,
         rule: str = "step") -> DataFrame:
    """Restricted mean survival time to the horizon per arm and the difference."""
    wu = weighted_survival_units(spark, tables_dir, study)
    try:
        return _small(mean_survival(wu, horizon, rule))
    finally:
        wu.release()


def rmst_bootstrap(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, **options) -> DataFrame:
    """Percentile interval of the RMST difference; ``options`` are those of ``bootstrap_rmst``."""
    wu = weighted_survival_units(spark, tables_dir, study)
    try:
        return bootstrap_rmst(wu, study, **options)
    finally:
        wu.release()


def bootstrap_rmst(
    wu: W.WeightedUnits, study: Study, horizon: int = 365, replicates: int = 500, seed: int = 42,
    by_team: bool = False, min_arm: int = 5, min_replicates: int = 50,
) -> DataFrame:
    """Percentile interval of the RMST difference from resampled units, weights held fixed.

    Resampling uses Poisson(1) counts per unit (or per team with
    ``by_team``) hashed from the key, replicate and seed.  All replicates'
    curves are computed together on the (replicate, arm, day) grid.
    """
    point = _rmst_row(_curves(wu), horizon, "step").first()["difference"]
    grid = SV.bootstrap_grid(wu.frame, "cluster" if by_team else "id", "treatment", "time", "event", "weight", replicates,
                             seed, max(horizon, study.study_days))
    sizes = grid.groupBy("replicate", "g").agg(F.sum("n").alias("n_arm"))
    area = SV.rmst_area(SV.km_from_grid(grid, ["replicate", "g"]), ["replicate", "g"], horizon, "step")
    per = area.join(sizes, ["replicate", "g"]).groupBy("replicate").agg(
        F.max(F.when(F.col("g") == 1, F.col("rmst"))).alias("r1"),
        F.max(F.when(F.col("g") == 0, F.col("rmst"))).alias("r0"),
        F.min("n_arm").alias("n_min"), F.count(F.lit(1)).alias("arms"))
    ok = per.where((F.col("arms") == 2) & (F.col("n_min") >= min_arm)).select((F.col("r1") - F.col("r0")).alias("diff"))
    stats = ok.agg(F.count(F.lit(1)).alias("n"), F.percentile("diff", [0.025, 0.975]).alias("q")).first()
    n = int(stats["n"])
    lo, hi = (stats["q"][0], stats["q"][1]) if n >= min_replicates else (None, None)
    sig = None if lo is None else bool(lo > 0 or hi < 0)
    return wu.frame.sparkSession.createDataFrame(
        [(float(point), lo, hi, sig, n)],
        "difference double, ci_lower double, ci_upper double, significant boolean, n_replicates int")
