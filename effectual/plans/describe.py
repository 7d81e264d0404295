"""Descriptive jobs: loading, population rules, profiles and unadjusted comparisons.

Every job reads ``study_units`` from a folder and returns a DataFrame.  The
heavy work is one scan and one partial-then-final hash aggregation per job;
wide comparisons are expressed as an ``unpivot`` to (variable, arm, value)
rows followed by a single ``groupBy``, so the number of variables never
multiplies the number of passes.  Test statistics (t, chi-square) are column
expressions on the small aggregated result, evaluated on the executors.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectual.functions import stats as S
from effectual.functions.frames import small_frame
from effectual.functions.quantiles import exact_percentiles
from effectual.operators.weighting import MIN_ARM, MIN_EVENTS, MIN_ROWS
from effectual.plans._sql import PREPARED_CTE, UNITS_CTE
from effectual.sources import units as U
from effectual.sources.csv_units import read_csv_units
from effectual.sources.sink import publish_tables
from effectual.study import DEFAULT_STUDY, Study


def _arm_label(t: Column) -> Column:
    return F.when(t == 1, F.lit("Treated")).when(t == 0, F.lit("Control"))


def _numeric_vars(study: Study) -> list[str]:
    return list(study.continuous) + list(study.baseline_cols)


def _long(df: DataFrame, cols, keep=(), name: str = "variable", value: str = "value") -> DataFrame:
    """Stack numeric columns into (keep..., variable, value) rows, nulls dropped."""
    stacked = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    ids = stacked.columns[: len(keep)]
    return stacked.unpivot(ids, list(cols), name, value).where(F.col(value).isNotNull())


# --------------------------------------------------------------------------- loading


def read_study(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One typed row per unit id, NaN read as null, the leaked score dropped."""
    return U.read_study(U.read_units(spark, tables_dir), study)


READ_STUDY_SQL = f"""WITH {UNITS_CTE}
SELECT id, team_id, treatment, region, organization_raw AS organization, job_family, performance_rating,
  gender, age, tenure_months, num_direct_reports, tot_span_of_control, baseline_manager_efficacy,
  baseline_workload, baseline_stay_intention, exit_date, manager_efficacy_index, workload_index_mgr,
  stay_intention_index_mgr, training_hours
FROM raw_units"""


def import_csv(spark: SparkSession, path: str, out_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """``read_study`` for an export in CSV files; records that do not fit go to the table ``rejected_units`` in ``out_dir``."""
    good, rejected = read_csv_units(spark, path)
    publish_tables(spark, {"rejected_units": rejected}, out_dir, run_id=uuid4().hex)
    return U.read_study(good, study)


def prepared(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    return U.prepared_units(U.read_units(spark, tables_dir), study)


def restrict_population(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Drop units in never-treated levels of any categorical column; count arms.

    Levels are found and looked up by aggregation and join, so their number
    does not matter.
    """
    base = U.with_canonical(U.read_study(U.read_units(spark, tables_dir), study), study)
    base = base.where(U.binary_treatment(study))
    t = F.col(study.treatment_col).cast("int").alias("treatment")
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in study.categorical])
    held = base.select(study.id_col, t, F.explode(pairs).alias("s")).select(study.id_col, "treatment", "s.*").where("level IS NOT NULL")
    never = held.groupBy("variable", "level").agg(F.max("treatment").alias("ever")).where("ever = 0").drop("ever")
    dropped = held.join(never, ["variable", "level"]).select(study.id_col).distinct().withColumn("dropped", F.lit(1))
    flagged = base.select(study.id_col, t).join(dropped, study.id_col, "left")
    return flagged.groupBy("treatment").agg(
        F.count_if(F.col("dropped").isNull()).alias("n_units"), F.count("dropped").alias("removed"))


RESTRICT_POPULATION_SQL = f"""WITH {UNITS_CTE},
b AS (SELECT * FROM raw_units WHERE treatment IN (0, 1)),
lv AS (
  SELECT 'region' v, region l, treatment FROM b UNION ALL SELECT 'organization', organization, treatment FROM b
  UNION ALL SELECT 'job_family', job_family, treatment FROM b
  UNION ALL SELECT 'performance_rating', performance_rating, treatment FROM b
  UNION ALL SELECT 'gender', gender, treatment FROM b),
never AS (SELECT v, l FROM lv WHERE l IS NOT NULL GROUP BY v, l HAVING max(treatment) = 0),
flag AS (
  SELECT treatment, EXISTS (SELECT 1 FROM never n WHERE
      (n.v = 'region' AND n.l = b.region) OR (n.v = 'organization' AND n.l = b.organization)
      OR (n.v = 'job_family' AND n.l = b.job_family)
      OR (n.v = 'performance_rating' AND n.l = b.performance_rating)
      OR (n.v = 'gender' AND n.l = b.gender)) AS dropped
  FROM b)
SELECT treatment, count(*) FILTER (WHERE NOT dropped) AS n_units, count(*) FILTER (WHERE dropped) AS removed
FROM flag GROUP BY treatment"""


def complete_cases(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """(outcome, id) for every prepared unit complete on that outcome's roles."""
    p = prepared(spark, tables_dir, study)
    parts = [U.complete_cases(p, study, o).select(F.lit(o).alias("outcome"), F.col(study.id_col).alias("id"))
             for o in study.outcomes]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _complete_sql(outcome: str, baseline: str) -> str:
    cols = ["treatment", "team_id", "region", "organization", "job_family", "performance_rating", "gender",
            "age", "tenure_months", "num_direct_reports", "tot_span_of_control", outcome, baseline]
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"SELECT '{outcome}' AS outcome, id FROM prepared WHERE {cond}"


_OUTCOMES = (
    ("manager_efficacy_index", "baseline_manager_efficacy"),
    ("workload_index_mgr", "baseline_workload"),
    ("stay_intention_index_mgr", "baseline_stay_intention"),
)
COMPLETE_CASES_CTE = PREPARED_CTE + ",\ncomplete AS (" + " UNION ALL ".join(
    _complete_sql(o, b) for o, b in _OUTCOMES) + ")"
COMPLETE_CASES_SQL = f"WITH {COMPLETE_CASES_CTE}\nSELECT outcome, id FROM complete"


def validate_study(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each input rule as (scope, rule, observed, required, passed).

    Every scope has its rows, also an outcome without any complete case.  The
    estimating jobs apply the same rules and raise if one of theirs fails.
    """
    from effectual.functions.dates import survival_columns

    units = U.read_study(U.read_units(spark, tables_dir), study)
    p = U.prepared_units(U.read_units(spark, tables_dir), study)
    t = F.col(study.treatment_col)
    rules = []
    for o in study.outcomes:
        complete = U.complete_filter([o, study.treatment_col, study.cluster_col, *U.covariates_of(study, o)])
        rules += [(o, "rows", complete, MIN_ROWS), (o, "treated", complete & (t == 1), MIN_ARM), (o, "control", complete & (t == 0), MIN_ARM)]
    sv = survival_columns(study)
    left = (sv["departed"] == 1) & (sv["days_observed"] > 0)
    rules += [("survival", "events", left, MIN_EVENTS), ("survival", "treated_events", left & (t == 1), MIN_ARM),
              ("survival", "control_events", left & (t == 0), MIN_ARM), ("survival", "nonpositive_times", sv["days_observed"] <= 0, 0)]

    def observed(rows: DataFrame, rules: list) -> DataFrame:
        """One scan: a count per rule, then a row per rule."""
        counts = rows.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"n{i}") for i, (_, _, c, _) in enumerate(rules)])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(scope).alias("scope"), F.lit(rule).alias("rule"), F.col(f"n{i}").alias("observed"),
                     F.lit(least).cast("long").alias("required")) for i, (scope, rule, _, least) in enumerate(rules)])))

    bad = ("input", "bad_treatment", ~F.coalesce(U.binary_treatment(study), F.lit(False)), 0)
    return observed(units, [bad]).unionByName(observed(p, rules)).withColumn(
        "passed", F.when(F.col("required") == 0, F.col("observed") == 0).otherwise(F.col("observed") >= F.col("required")))


def infer_column_kinds(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """numeric / binary / categorical / constant per unit column, from one aggregate."""
    p = prepared(spark, tables_dir, study)
    cols = [c for c in p.columns if c != study.id_col]
    numeric = {f.name for f in p.schema.fields if f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "byte", "decimal")}
    aggs = []
    for c in cols:
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
        if c in numeric:
            aggs.append(F.bool_and(F.when(F.col(c).isNotNull(), F.col(c).isin(0, 1))).alias(f"b_{c}"))
    agg = p.agg(*aggs)
    structs = []
    not_model = {study.id_col, study.cluster_col, study.exit_date_col}
    for c in cols:
        nd = F.col(f"d_{c}")
        if c in numeric:
            kind = F.when(nd <= 1, "constant").when(F.coalesce(F.col(f"b_{c}"), F.lit(False)), "binary").otherwise(
                "numeric")
        else:
            kind = F.when(nd <= 1, "constant").otherwise("categorical")
        in_model = F.lit(False) if c in not_model else (nd > 1)
        structs.append(F.struct(F.lit(c).alias("column_name"), kind.alias("kind"),
                                nd.cast("long").alias("n_distinct"), in_model.alias("in_model")))
    return agg.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------- profiles


def profile_columns(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per column: presence, spread or top level, ranked by missingness.

    Numeric moments come from one wide aggregate; quartiles from the exact
    percentile helper over a stacked (column, value) frame; string top levels
    from one (column, value) count aggregate.
    """
    raw = U.one_per_key(U.read_units(spark, tables_dir), study.id_col)
    raw = U.nan_to_null(raw)
    cols = [c for c in raw.columns if c != study.id_col]
    numeric = [f.name for f in raw.schema.fields if f.name in cols and f.dataType.typeName() in
               ("integer", "long", "double", "float", "short", "byte")]
    strings = [c for c in cols if c not in numeric]
    raw = raw.persist()
    n_rows = F.count(F.lit(1))
    aggs = [n_rows.alias("rows")]
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}"), F.min(x).alias(f"lo_{c}"),
                 F.max(x).alias(f"hi_{c}")]
    wide = raw.agg(*aggs)
    structs = []
    for c in cols:
        isnum = c in numeric
        nul = F.lit(None).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{c}").alias("n_present"),
            (F.col("rows") - F.col(f"n_{c}")).alias("n_missing"),
            (100.0 * (F.col("rows") - F.col(f"n_{c}")) / F.col("rows")).alias("pct_missing"),
            (F.col(f"m_{c}") if isnum else nul).alias("mean"),
            (F.col(f"s_{c}") if isnum else nul).alias("sd"),
            (F.col(f"lo_{c}") if isnum else nul).alias("min"),
            (F.col(f"hi_{c}") if isnum else nul).alias("max"),
        ))
    base = wide.select(F.inline(F.array(*structs)))
    q = exact_percentiles(_long(raw, numeric, name="column_name"), "value", [0.25, 0.5, 0.75], by=["column_name"])
    qw = q.groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("p75"),
    )
    top = (
        raw.select(*[F.col(c).cast("string").alias(c) for c in strings])
        .unpivot([], strings, "column_name", "v").where(F.col("v").isNotNull())
        .groupBy("column_name", "v").count()
        .groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.min_by(F.struct(F.col("v"), F.col("count")), F.struct(-F.col("count"), F.col("v"))).alias("top"),
        )
        .select("column_name", "n_distinct", F.col("top.v").alias("top_value"), F.col("top.count").alias("top_count"))
    )
    out = base.join(F.broadcast(qw), "column_name", "left").join(F.broadcast(top), "column_name", "left")
    rank = F.row_number().over(Window.orderBy(F.col("n_missing").desc(), F.col("column_name")))
    out = out.select(
        "column_name", "n_present", "n_missing", "pct_missing", "mean", "sd", "min", "p25", "median", "p75", "max",
        F.col("n_distinct").cast("long"), "top_value", F.col("top_count").cast("long"), rank.alias("rank"),
    )
    out = small_frame(out)
    raw.unpersist()
    return out


def describe_by_arm(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """n, mean, SD, range, median and bias-corrected shape per variable and arm, plus overall."""
    p = prepared(spark, tables_dir, study)
    variables = _numeric_vars(study) + list(study.outcomes)
    long = _long(p, variables, keep=[_arm_label(F.col(study.treatment_col)).alias("arm")])
    long = long.persist()
    stats = long.rollup("variable", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.skewness("value").alias("g1"), F.kurtosis("value").alias("g2"),
        F.grouping_id().alias("gid"),
    ).where(F.col("gid") < 2)
    stats = stats.withColumn("group", F.when(F.col("gid") == 1, F.lit("Overall")).otherwise(F.col("arm")))
    med_arm = exact_percentiles(long, "value", [0.5], by=["variable", "arm"]).withColumnRenamed("arm", "group")
    med_all = exact_percentiles(long, "value", [0.5], by=["variable"]).withColumn("group", F.lit("Overall"))
    med = med_arm.unionByName(med_all).select("variable", "group", F.col("value").alias("median"))
    n = F.col("n").cast("double")
    sd_ok = F.col("sd") > 0
    skew = F.when(sd_ok & (n > 2), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(sd_ok & (n > 3), ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    out = small_frame(stats.join(F.broadcast(med), ["variable", "group"], "left").select(
        "variable", "group", F.col("n").cast("long"), "mean", "sd", "min", "max", "median",
        skew.alias("skewness"), kurt.alias("kurtosis"),
    ))
    long.unpersist()
    return out


def _describe_sql() -> str:
    vars_ = ["age", "tenure_months", "num_direct_reports", "tot_span_of_control", "baseline_manager_efficacy",
             "baseline_workload", "baseline_stay_intention", "manager_efficacy_index", "workload_index_mgr",
             "stay_intention_index_mgr"]
    union = " UNION ALL ".join(
        f"SELECT '{v}' AS variable, CASE WHEN treatment = 1 THEN 'Treated' ELSE 'Control' END AS arm, "
        f"{v}::DOUBLE AS value FROM prepared WHERE {v} IS NOT NULL" for v in vars_)
    return f"""WITH {PREPARED_CTE},
long AS ({union}),
g AS (SELECT variable, arm AS "group", value FROM long UNION ALL SELECT variable, 'Overall', value FROM long)
SELECT variable, "group", count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  max(value) AS max, quantile_cont(value, 0.5) AS median,
  CASE WHEN stddev_samp(value) > 0 AND count(*) > 2 THEN skewness(value) END AS skewness,
  CASE WHEN stddev_samp(value) > 0 AND count(*) > 3 THEN kurtosis(value) END AS kurtosis
FROM g GROUP BY variable, "group\""""


DESCRIBE_BY_ARM_SQL = _describe_sql()


def treatment_rates(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Treated count, total and rate per level of each categorical column and overall."""
    base = U.with_canonical(U.read_study(U.read_units(spark, tables_dir), study), study)
    base = base.where(U.binary_treatment(study))
    t = study.treatment_col
    long = base.select(F.col(t), *[F.col(c).cast("string").alias(c) for c in study.categorical]).unpivot(
        [t], list(study.categorical), "variable", "level")
    per = long.groupBy("variable", "level").agg(F.sum(t).alias("treated"), F.count(F.lit(1)).alias("total"))
    overall = base.agg(F.sum(t).alias("treated"), F.count(F.lit(1)).alias("total")).select(
        F.lit("Overall").alias("variable"), F.lit(None).cast("string").alias("level"), "treated", "total")
    out = per.unionByName(overall)
    return out.select(
        "variable", "level", F.col("treated").cast("long"), F.col("total").cast("long"),
        (100.0 * F.col("treated") / F.col("total")).alias("rate"),
        F.when(F.col("treated") > 0, (F.col("total") - F.col("treated")) / F.col("treated")).alias(
            "control_per_treated"),
    )


def _rates_sql() -> str:
    cats = ["region", "organization", "job_family", "performance_rating", "gender"]
    union = " UNION ALL ".join(f"SELECT '{c}' AS variable, {c} AS level, treatment FROM b" for c in cats)
    return f"""WITH {UNITS_CTE},
b AS (SELECT * FROM raw_units WHERE treatment IN (0, 1)),
long AS ({union} UNION ALL SELECT 'Overall', NULL, treatment FROM b)
SELECT variable, level, sum(treatment)::BIGINT AS treated, count(*) AS total,
  100.0 * sum(treatment) / count(*) AS rate,
  CASE WHEN sum(treatment) > 0 THEN (count(*) - sum(treatment)) / sum(treatment) END AS control_per_treated
FROM long GROUP BY variable, level"""


TREATMENT_RATES_SQL = _rates_sql()


# --------------------------------------------------------------------------- comparisons


def _indicator_moments(p: DataFrame, study: Study) -> DataFrame:
    """(variable 'c=level', n1, n0, mean1, mean0, var1, var0) for every category level.

    A level indicator's mean and sample variance follow from counts, so only
    (column, level, arm) counts are aggregated, never a row per indicator.
    """
    t = study.treatment_col
    long = p.select(F.col(t), *[F.col(c).cast("string").alias(c) for c in study.categorical]).unpivot(
        [t], list(study.categorical), "column", "level").where(F.col("level").isNotNull())
    cnt = long.groupBy("column", "level").agg(F.count_if(F.col(t) == 1).alias("k1"),
                                              F.count_if(F.col(t) == 0).alias("k0"))
    tot = long.groupBy("column").agg(F.count_if(F.col(t) == 1).alias("n1"), F.count_if(F.col(t) == 0).alias("n0"))
    j = cnt.join(F.broadcast(tot), "column")
    m1 = F.col("k1") / F.col("n1")
    m0 = F.col("k0") / F.col("n0")
    v1 = F.when(F.col("n1") > 1, F.col("n1") / (F.col("n1") - 1) * m1 * (1 - m1))
    v0 = F.when(F.col("n0") > 1, F.col("n0") / (F.col("n0") - 1) * m0 * (1 - m0))
    return j.select(F.concat_ws("=", "column", "level").alias("variable"), "n1", "n0", m1.alias("m1"),
                    m0.alias("m0"), v1.alias("v1"), v0.alias("v0"))


def compare_covariates(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Arm means, difference, sample-SD SMD and Welch t-test per numeric column and level."""
    p = prepared(spark, tables_dir, study).persist()
    t = F.col("t")
    long = _long(p, _numeric_vars(study), keep=[F.col(study.treatment_col).alias("t")])
    num = long.groupBy("variable").agg(
        F.count_if(t == 1).alias("n1"), F.count_if(t == 0).alias("n0"),
        F.avg(F.when(t == 1, F.col("value"))).alias("m1"), F.avg(F.when(t == 0, F.col("value"))).alias("m0"),
        F.var_samp(F.when(t == 1, F.col("value"))).alias("v1"), F.var_samp(F.when(t == 0, F.col("value"))).alias(
            "v0"),
    )
    allv = num.unionByName(_indicator_moments(p, study))
    diff = F.col("m1") - F.col("m0")
    den = F.sqrt((F.col("v1") + F.col("v0")) / 2.0)
    a1 = F.col("v1") / F.col("n1")
    a0 = F.col("v0") / F.col("n0")
    se = F.sqrt(a1 + a0)
    tstat = F.when(se > 0, diff / se)
    dof = F.when(se > 0, (a1 + a0) * (a1 + a0) / (a1 * a1 / (F.col("n1") - 1) + a0 * a0 / (F.col("n0") - 1)))
    out = small_frame(allv.select(
        "variable", F.col("m1").alias("mean_treated"), F.col("m0").alias("mean_control"), diff.alias("difference"),
        F.when(den > 0, diff / den).alias("smd"), tstat.alias("t_stat"), S.t_p_two_sided(tstat, dof).alias("p_value"),
    ))
    p.unpersist()
    return out


def compare_outcomes(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per outcome: arm sizes, means, SDs, Cohen's d and a pooled-variance t-test."""
    p = prepared(spark, tables_dir, study)
    long = _long(p, list(study.outcomes), keep=[F.col(study.treatment_col).alias("t")], name="outcome")
    agg = _arm_moments(long, ["outcome"])
    n1, n0 = F.col("n1"), F.col("n0")
    pooled = F.sqrt(((n1 - 1) * F.col("v1") + (n0 - 1) * F.col("v0")) / (n1 + n0 - 2))
    diff = F.col("m1") - F.col("m0")
    se = pooled * F.sqrt(1.0 / n1 + 1.0 / n0)
    tstat = F.when(se > 0, diff / se)
    return agg.select(
        "outcome", F.col("n1").alias("n_treated"), F.col("n0").alias("n_control"),
        F.col("m1").alias("mean_treated"), F.col("m0").alias("mean_control"),
        F.sqrt("v1").alias("sd_treated"), F.sqrt("v0").alias("sd_control"),
        F.when(pooled > 0, diff / pooled).alias("cohens_d"), tstat.alias("t_stat"),
        S.t_p_two_sided(tstat, n1 + n0 - 2).alias("p_value"),
    )


def _arm_moments(long: DataFrame, keys) -> DataFrame:
    t = F.col("t")
    v = F.col("value")
    return long.groupBy(*keys).agg(
        F.count_if(t == 1).alias("n1"), F.count_if(t == 0).alias("n0"),
        F.avg(F.when(t == 1, v)).alias("m1"), F.avg(F.when(t == 0, v)).alias("m0"),
        F.var_samp(F.when(t == 1, v)).alias("v1"), F.var_samp(F.when(t == 0, v)).alias("v0"),
    )


def _chi2_yates(cells: DataFrame, keys, row_col: str, count_cols=("n_treated", "n_control")) -> DataFrame:
    """Pearson chi-square of a level x arm table per ``keys``, Yates-corrected at one df.

    ``cells`` has one row per (keys, level) with the two arm counts; the test
    is a window aggregate over the table's rows (one small group per key).
    """
    w = Window.partitionBy(*keys)
    a, b = count_cols
    df = cells.withColumn("_r", F.col(a) + F.col(b)).withColumn("_ca", F.sum(a).over(w)).withColumn(
        "_cb", F.sum(b).over(w)).withColumn("_k", F.count(F.lit(1)).over(w))
    df = df.withColumn("_n", F.col("_ca") + F.col("_cb"))
    yates = F.col("_k") == 2

    def term(obs, col_total):
        e = F.col("_r") * F.col(col_total) / F.col("_n")
        d = F.abs(F.col(obs) - e)
        d = F.when(yates, F.greatest(d - 0.5, F.lit(0.0))).otherwise(d)
        return F.when(e > 0, d * d / e).otherwise(F.lit(0.0))

    df = df.withColumn("_t", term(a, "_ca") + term(b, "_cb"))
    df = df.withColumn("chi2", F.when((F.col("_k") >= 2) & (F.col("_ca") > 0) & (F.col("_cb") > 0),
                                      F.sum("_t").over(w)))
    df = df.withColumn("p_value", S.chi2_sf(F.col("chi2"), F.col("_k") - 1))
    return df.drop("_r", "_ca", "_cb", "_k", "_n", "_t")


def compare_categories(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Level x arm counts and percentages per categorical column with a chi-square test."""
    p = prepared(spark, tables_dir, study)
    t = study.treatment_col
    long = p.select(F.col(t), *[F.col(c).cast("string").alias(c) for c in study.categorical]).unpivot(
        [t], list(study.categorical), "variable", "level").where(F.col("level").isNotNull())
    cells = long.groupBy("variable", "level").agg(
        F.count_if(F.col(t) == 1).alias("n_treated"), F.count_if(F.col(t) == 0).alias("n_control"))
    w = Window.partitionBy("variable")
    pct1 = 100.0 * F.col("n_treated") / F.sum("n_treated").over(w)
    pct0 = 100.0 * F.col("n_control") / F.sum("n_control").over(w)
    out = cells.withColumn("pct_treated", pct1).withColumn("pct_control", pct0)
    out = _chi2_yates(out, ["variable"], "level")
    return out.select("variable", "level", "n_treated", "n_control", "pct_treated", "pct_control",
                      (F.col("pct_treated") - F.col("pct_control")).alias("gap_points"), "chi2", "p_value")


def pre_post_means(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Baseline and follow-up means per outcome and arm with a normal 95% interval."""
    p = prepared(spark, tables_dir, study)
    parts = []
    for o, b in study.baselines:
        parts.append(p.where(F.col(o).isNotNull() & F.col(b).isNotNull()).select(
            F.lit(o).alias("outcome"), _arm_label(F.col(study.treatment_col)).alias("arm"),
            F.col(b).cast("double").alias("base"), F.col(o).cast("double").alias("follow")))
    long = parts[0]
    for x in parts[1:]:
        long = long.unionByName(x)
    agg = long.groupBy("outcome", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("base").alias("baseline_mean"), F.avg("follow").alias("followup_mean"),
        F.stddev_samp("follow").alias("sd"))
    half = F.lit(S.Z95) * F.col("sd") / F.sqrt(F.col("n"))
    return agg.select(
        "outcome", "arm", "n", "baseline_mean", "followup_mean",
        (F.col("followup_mean") - F.col("baseline_mean")).alias("change"),
        (F.col("followup_mean") - half).alias("ci_lower"), (F.col("followup_mean") + half).alias("ci_upper"),
    )


SUBGROUP_RULES = (
    ("tenure<24", "tenure_months < 24"),
    ("tenure>=24", "tenure_months >= 24"),
    ("age<40", "age < 40"),
    ("age>=40", "age >= 40"),
    ("reports>8", "num_direct_reports > 8"),
)


def subgroup_effects(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Crude Cohen's d per named subgroup and outcome; a unit joins every subgroup it matches.

    Subgroup membership is an array of matching labels exploded once, so all
    subgroups and outcomes share one aggregation.
    """
    p = prepared(spark, tables_dir, study)
    labels = [F.lit("all")] + [F.when(F.expr(cond), F.lit(name)) for name, cond in SUBGROUP_RULES]
    org = "organization"
    labels.append(F.when(F.col(org).isNotNull(), F.concat(F.lit(f"{org}="), F.col(org))))
    sg = p.select(F.explode(F.array_compact(F.array(*labels))).alias("subgroup"),
                  F.col(study.treatment_col).alias("t"), *[F.col(o) for o in study.outcomes])
    long = _long(sg, list(study.outcomes), keep=["subgroup", "t"], name="outcome")
    agg = _arm_moments(long, ["subgroup", "outcome"])
    n1, n0 = F.col("n1"), F.col("n0")
    pooled = F.sqrt(((n1 - 1) * F.col("v1") + (n0 - 1) * F.col("v0")) / (n1 + n0 - 2))
    ok = (n1 >= 2) & (n0 >= 2) & (pooled > 0)
    return agg.select(
        "subgroup", "outcome", F.col("n1").alias("n_treated"), F.col("n0").alias("n_control"),
        F.col("m1").alias("mean_treated"), F.col("m0").alias("mean_control"),
        F.when(ok, (F.col("m1") - F.col("m0")) / pooled).alias("cohens_d"),
    )


def _subgroup_sql() -> str:
    outs = ["manager_efficacy_index", "workload_index_mgr", "stay_intention_index_mgr"]
    sgs = ["SELECT 'all' AS subgroup, * FROM prepared"] + [
        f"SELECT '{n}', * FROM prepared WHERE {c}" for n, c in SUBGROUP_RULES] + [
        "SELECT 'organization=' || organization, * FROM prepared WHERE organization IS NOT NULL"]
    long = " UNION ALL ".join(
        f"SELECT subgroup, '{o}' AS outcome, treatment AS t, {o} AS value FROM sg WHERE {o} IS NOT NULL"
        for o in outs)
    return f"""WITH {PREPARED_CTE},
sg AS ({" UNION ALL ".join(sgs)}),
long AS ({long}),
m AS (SELECT subgroup, outcome, count(*) FILTER (WHERE t = 1) n1, count(*) FILTER (WHERE t = 0) n0,
  avg(value) FILTER (WHERE t = 1) m1, avg(value) FILTER (WHERE t = 0) m0,
  var_samp(value) FILTER (WHERE t = 1) v1, var_samp(value) FILTER (WHERE t = 0) v0 FROM long GROUP BY ALL)
SELECT subgroup, outcome, n1 AS n_treated, n0 AS n_control, m1 AS mean_treated, m0 AS mean_control,
  CASE WHEN n1 >= 2 AND n0 >= 2 AND ((n1 - 1) * v1 + (n0 - 1) * v0) > 0
    THEN (m1 - m0) / sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)) END AS cohens_d
FROM m"""


SUBGROUP_EFFECTS_SQL = _subgroup_sql()


def _prepost_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{o}' AS outcome, CASE WHEN treatment = 1 THEN 'Treated' ELSE 'Control' END AS arm, "
        f"{b} AS base, {o} AS follow FROM prepared WHERE {o} IS NOT NULL AND {b} IS NOT NULL" for o, b in _OUTCOMES)
    return f"""WITH {PREPARED_CTE}, long AS ({parts})
SELECT outcome, arm, count(*) AS n, avg(base) AS baseline_mean, avg(follow) AS followup_mean,
  avg(follow) - avg(base) AS change,
  avg(follow) - 1.959963984540054 * stddev_samp(follow) / sqrt(count(*)) AS ci_lower,
  avg(follow) + 1.959963984540054 * stddev_samp(follow) / sqrt(count(*)) AS ci_upper
FROM long GROUP BY outcome, arm"""


PRE_POST_MEANS_SQL = _prepost_sql()


# --------------------------------------------------------------------------- designs


def encode_design(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, outcome: str = "manager_efficacy_index"
) -> DataFrame:
    """Long design for one outcome's complete cases: (id, feature, value, in_propensity)."""
    from effectual.operators.design import active_columns, build_design, design_column, discover_levels

    p = prepared(spark, tables_dir, study)
    cc = U.complete_cases(p, study, outcome).withColumn("baseline", F.col(study.baseline_of(outcome)))
    levels = discover_levels(cc, study.categorical)
    design = build_design(levels, [*study.continuous, *study.outcome_only], "baseline")
    x = design_column(design)
    enc = cc.select(F.col(study.id_col).alias("id"), F.col(study.treatment_col).cast("double").alias("t"), x.alias("x"))
    sums = enc.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[j]).alias(f"s{j}") for j in range(design.width)],
                   *[F.sum(F.col("x")[j] * F.col("x")[j]).alias(f"q{j}") for j in range(design.width)]).first()
    import numpy as np

    sx = np.array([sums[f"s{j}"] or 0.0 for j in range(design.width)])
    sq = np.array([sums[f"q{j}"] or 0.0 for j in range(design.width)])
    active = active_columns(design, sums["n"], sx, sq)
    names = [design.display(j, study.baseline_of(outcome)) for j in active]
    items = [F.struct(F.lit("treatment").alias("feature"), F.col("t").alias("value"),
                      F.lit(False).alias("in_propensity"))]
    for j, nm in zip(active, names):
        items.append(F.struct(F.lit(nm).alias("feature"), F.col("x")[j].alias("value"),
                              F.lit(design.parents[j] not in study.outcome_only).alias("in_propensity")))
    return enc.select("id", F.inline(F.array(*items)))


def impute_covariates(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Median-filled continuous and baseline covariates, long, with an imputed flag."""
    p = prepared(spark, tables_dir, study)
    cols = _numeric_vars(study)
    long = p.select(F.col(study.id_col).alias("id"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["id"], cols, "column_name", "raw")
    med = exact_percentiles(long, "raw", [0.5], by=["column_name"]).select("column_name",
                                                                            F.col("value").alias("median"))
    j = long.join(F.broadcast(med), "column_name", "left")
    return j.select("id", "column_name", F.coalesce(F.col("raw"), F.col("median")).alias("value"),
                    F.col("raw").isNull().alias("imputed"))


def _impute_sql() -> str:
    cols = ["age", "tenure_months", "num_direct_reports", "tot_span_of_control", "baseline_manager_efficacy",
            "baseline_workload", "baseline_stay_intention"]
    long = " UNION ALL ".join(f"SELECT id, '{c}' AS column_name, {c}::DOUBLE AS raw FROM prepared" for c in cols)
    return f"""WITH {PREPARED_CTE}, long AS ({long}),
med AS (SELECT column_name, quantile_cont(raw, 0.5) AS median FROM long GROUP BY column_name)
SELECT id, column_name, coalesce(raw, median) AS value, raw IS NULL AS imputed FROM long JOIN med USING (column_name)"""


IMPUTE_COVARIATES_SQL = _impute_sql()


def bin_dose(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, bins: int = 5) -> DataFrame:
    """Quantile bins of the dose, right-closed, repeated edges dropped."""
    p = prepared(spark, tables_dir, study).where(F.col(study.dose_col).isNotNull())
    dose = p.select(F.col(study.id_col).alias("id"), F.col(study.dose_col).cast("double").alias("dose"))
    probs = [i / bins for i in range(bins + 1)]
    edges = sorted({r["value"] for r in exact_percentiles(dose, "dose", probs).collect()})
    return dose.select("id", *dose_bin_columns(F.col("dose"), edges))


def dose_bin_columns(x: Column, edges) -> list[Column]:
    """dose_bin, bin_lower and bin_upper for right-closed bins over sorted edges."""
    if len(edges) <= 1:
        e = edges[0] if edges else None
        return [F.lit(1).alias("dose_bin"), F.lit(e).cast("double").alias("bin_lower"),
                F.lit(e).cast("double").alias("bin_upper")]
    b = None
    for i in range(1, len(edges)):
        cond = x <= F.lit(edges[i])
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    b = b.otherwise(F.lit(len(edges) - 1))
    lo = F.element_at(F.array(*[F.lit(float(e)) for e in edges]), b)
    hi = F.element_at(F.array(*[F.lit(float(e)) for e in edges]), b + 1)
    return [b.cast("int").alias("dose_bin"), lo.alias("bin_lower"), hi.alias("bin_upper")]


def assign_folds(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, k: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster-preserving folds from a seeded hash of the team id."""
    from effectual.operators.folds import cluster_fold

    p = prepared(spark, tables_dir, study)
    return p.select(F.col(study.id_col).alias("id"), F.col(study.cluster_col).alias("team_id"),
                    cluster_fold(F.col(study.cluster_col), k, seed).alias("fold"))
