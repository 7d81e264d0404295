"""Overlap and collinearity diagnostics: SMDs, association between covariates,
variance inflation, sparse cells, separability, common support and the
estimand recommendation that follows from them.

Pairwise statistics avoid pairwise scans: categorical pairs come from one
aggregation over all categorical columns together (a cross-tab with at most
one row per observed level combination), numeric pairs from one wide
aggregate of pairwise-complete co-moments, and categorical-by-numeric pairs
from one (column, level) aggregate of per-level moments.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectual.functions import stats as S
from effectual.functions.frames import small_frame
from effectual.functions.quantiles import exact_percentiles
from effectual.operators.ranking import mann_whitney_auc
from effectual.plans._sql import PREPARED_CTE, UNITS_CTE
from effectual.session import settled
from effectual.sources import units as U
from effectual.study import DEFAULT_STUDY, Study

_CATS = ("region", "organization", "job_family", "performance_rating", "gender")
_NUMS = ("age", "tenure_months", "num_direct_reports", "tot_span_of_control", "baseline_manager_efficacy",
         "baseline_workload", "baseline_stay_intention")


def _prepared(spark, tables_dir, study):
    return U.prepared_units(U.read_units(spark, tables_dir), study)


def _numeric(study: Study) -> list[str]:
    return list(study.continuous) + list(study.baseline_cols)


def smd_band(a: Column) -> Column:
    a = F.abs(a)
    return (F.when(a.isNull(), F.lit(None)).when(a >= 0.5, "severe").when(a >= 0.25, "moderate")
            .when(a >= 0.1, "minor").otherwise("ok"))


# --------------------------------------------------------------------------- SMDs


def _smd_continuous_frame(p: DataFrame, study: Study) -> DataFrame:
    t = F.col(study.treatment_col)
    cols = _numeric(study)
    long = p.select(t.alias("t"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["t"], cols, "variable", "v").where(F.col("v").isNotNull())
    g = long.groupBy("variable").agg(
        F.avg(F.when(F.col("t") == 1, F.col("v"))).alias("m1"), F.avg(F.when(F.col("t") == 0, F.col("v"))).alias("m0"),
        F.var_pop(F.when(F.col("t") == 1, F.col("v"))).alias("v1"),
        F.var_pop(F.when(F.col("t") == 0, F.col("v"))).alias("v0"))
    den = F.sqrt((F.col("v1") + F.col("v0")) / 2.0)
    den = F.when(den > 0, den).otherwise(F.lit(1.0))
    smd = (F.col("m1") - F.col("m0")) / den
    return g.select("variable", F.col("m1").alias("mean_treated"), F.col("m0").alias("mean_control"),
                    smd.alias("smd"), smd_band(smd).alias("band"),
                    F.col("variable").isin(*study.baseline_cols).alias("is_baseline"))


def smd_continuous(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Population-variance SMD of each continuous and baseline covariate, with bands."""
    return _smd_continuous_frame(_prepared(spark, tables_dir, study), study)


def _band_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) >= 0.5 THEN 'severe' WHEN abs({x}) >= 0.25 THEN "
            f"'moderate' WHEN abs({x}) >= 0.1 THEN 'minor' ELSE 'ok' END")


def _smd_cont_sql() -> str:
    long = " UNION ALL ".join(f"SELECT '{c}' AS variable, treatment AS t, {c}::DOUBLE AS v FROM prepared "
                              f"WHERE {c} IS NOT NULL" for c in _NUMS)
    return f"""WITH {PREPARED_CTE}, long AS ({long}),
g AS (SELECT variable, avg(v) FILTER (WHERE t = 1) m1, avg(v) FILTER (WHERE t = 0) m0,
        var_pop(v) FILTER (WHERE t = 1) v1, var_pop(v) FILTER (WHERE t = 0) v0 FROM long GROUP BY variable),
s AS (SELECT *, (m1 - m0) / CASE WHEN sqrt((v1 + v0) / 2) > 0 THEN sqrt((v1 + v0) / 2) ELSE 1 END AS smd FROM g)
SELECT variable, m1 AS mean_treated, m0 AS mean_control, smd, {_band_sql('smd')} AS band,
  variable LIKE 'baseline_%' AS is_baseline FROM s"""


SMD_CONTINUOUS_SQL = _smd_cont_sql()


def _level_counts(p: DataFrame, study: Study, keep_null: bool = False) -> DataFrame:
    """(column, level, n1, n0, n) for every categorical level; a null value is a level if keep_null."""
    t = study.treatment_col
    long = p.select(F.col(t), *[F.col(c).cast("string").alias(c) for c in study.categorical]).unpivot(
        [t], list(study.categorical), "column", "level")
    if not keep_null:
        long = long.where(F.col("level").isNotNull())
    return long.groupBy("column", "level").agg(
        F.count_if(F.col(t) == 1).alias("n1"), F.count_if(F.col(t) == 0).alias("n0"),
        F.count(F.lit(1)).alias("n"))


def _smd_binary_frame(p: DataFrame, study: Study) -> DataFrame:
    c = _level_counts(p, study)
    w = Window.partitionBy("column")
    p1 = F.col("n1") / F.sum("n1").over(w)
    p0 = F.col("n0") / F.sum("n0").over(w)
    x = c.select("column", "level", p1.alias("p1"), p0.alias("p0"))
    pbar = (F.col("p1") + F.col("p0")) / 2.0
    smd = F.when((pbar > 0) & (pbar < 1), (F.col("p1") - F.col("p0")) / F.sqrt(pbar * (1 - pbar))).otherwise(0.0)
    return x.select("column", F.concat_ws("=", "column", "level").alias("variable"), F.col("p1").alias("p_treated"),
                    F.col("p0").alias("p_control"), smd.alias("smd"), smd_band(smd).alias("band"))


def smd_binary(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Standardised difference in proportions for every category indicator."""
    return _smd_binary_frame(_prepared(spark, tables_dir, study), study).drop("column")


def _smd_bin_sql() -> str:
    long = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS level, treatment AS t FROM prepared WHERE {c} IS NOT NULL"
                              for c in _CATS)
    return f"""WITH {PREPARED_CTE}, long AS ({long}),
c AS (SELECT col, level, count(*) FILTER (WHERE t = 1) n1, count(*) FILTER (WHERE t = 0) n0 FROM long GROUP BY ALL),
p AS (SELECT col, level, n1 / sum(n1) OVER (PARTITION BY col) AS p1, n0 / sum(n0) OVER (PARTITION BY col) AS p0 FROM c),
s AS (SELECT *, CASE WHEN (p1 + p0) / 2 > 0 AND (p1 + p0) / 2 < 1
        THEN (p1 - p0) / sqrt((p1 + p0) / 2 * (1 - (p1 + p0) / 2)) ELSE 0 END AS smd FROM p)
SELECT col || '=' || level AS variable, p1 AS p_treated, p0 AS p_control, smd, {_band_sql('smd')} AS band FROM s"""


SMD_BINARY_SQL = _smd_bin_sql()


def _categorical_overlap_frame(p: DataFrame, study: Study) -> DataFrame:
    c = _level_counts(p, study)
    w = Window.partitionBy("column")
    c = c.withColumn("c1", F.sum("n1").over(w)).withColumn("c0", F.sum("n0").over(w)).withColumn(
        "N", F.sum("n").over(w)).withColumn("r", F.count(F.lit(1)).over(w))
    e1 = F.col("n") * F.col("c1") / F.col("N")
    e0 = F.col("n") * F.col("c0") / F.col("N")
    raw = F.pow(F.col("n1") - e1, 2) / e1 + F.pow(F.col("n0") - e0, 2) / e0
    dy1 = F.greatest(F.abs(F.col("n1") - e1) - 0.5, F.lit(0.0))
    dy0 = F.greatest(F.abs(F.col("n0") - e0) - 0.5, F.lit(0.0))
    yates = dy1 * dy1 / e1 + dy0 * dy0 / e0
    gap = 100.0 * (F.col("n1") / F.col("c1") - F.col("n0") / F.col("c0"))
    pbar = (F.col("n1") / F.col("c1") + F.col("n0") / F.col("c0")) / 2.0
    smd = F.when((pbar > 0) & (pbar < 1), (F.col("n1") / F.col("c1") - F.col("n0") / F.col("c0"))
                 / F.sqrt(pbar * (1 - pbar))).otherwise(0.0)
    g = c.groupBy("column").agg(
        F.sum(raw).alias("chi2_raw"), F.sum(yates).alias("chi2_yates"), F.first("r").alias("r"),
        F.first("N").alias("N"), F.max(F.abs(gap)).alias("max_gap"),
        F.count_if(F.abs(gap) > 10).cast("int").alias("n_gap_10"), F.count_if(F.abs(gap) > 20).cast("int").alias(
            "n_gap_20"),
        F.max_by(smd, F.abs(smd)).alias("smd"))
    chi2 = F.when(F.col("r") == 2, F.col("chi2_yates")).otherwise(F.col("chi2_raw"))
    pv = F.when(F.col("r") >= 2, S.chi2_sf(chi2, F.col("r") - 1))
    v = F.when(F.col("r") >= 2, F.sqrt(F.col("chi2_raw") / (F.col("N") * (F.least(F.col("r"), F.lit(2)) - 1))))
    band = (F.when(v.isNull(), F.lit(None)).when(v >= 0.3, "strong").when(v >= 0.2, "moderate")
            .when(v >= 0.1, "weak").otherwise("negligible"))
    return g.select(F.col("column").alias("variable"), pv.alias("p_value"), v.alias("cramers_v"), band.alias("v_band"),
                    "max_gap", "n_gap_10", "n_gap_20", "smd")


def categorical_overlap(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Chi-square p, Cramer's V with band, level gaps and largest indicator SMD per categorical."""
    return _categorical_overlap_frame(_prepared(spark, tables_dir, study), study)


def _imbalance(cont: DataFrame, cat: DataFrame) -> DataFrame:
    u = cont.select("variable", "smd").unionByName(cat.select("variable", "smd"))
    a = F.abs(F.col("smd"))
    band = smd_band(F.col("smd"))
    g = u.agg(
        F.count(F.lit(1)).cast("int").alias("n_variables"),
        F.count_if(band == "ok").cast("int").alias("n_ok"), F.count_if(band == "minor").cast("int").alias("n_minor"),
        F.count_if(band == "moderate").cast("int").alias("n_moderate"),
        F.count_if(band == "severe").cast("int").alias("n_severe"),
        F.avg(a).alias("mean_abs_smd"), F.max(a).alias("max_abs_smd"),
        F.min_by(F.col("variable"), F.struct(-a, F.col("variable"))).alias("worst_variable"))
    return g.select("n_variables", "n_ok", "n_minor", "n_moderate", "n_severe", "mean_abs_smd", "max_abs_smd",
                    (100.0 * F.col("n_severe") / F.col("n_variables")).alias("pct_severe"), "worst_variable")


def imbalance_summary(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Covariates per SMD band and summary of absolute SMDs before weighting."""
    p = _prepared(spark, tables_dir, study)
    return _imbalance(_smd_continuous_frame(p, study), _categorical_overlap_frame(p, study))


# --------------------------------------------------------------------------- associations


def pearson_pairs(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, threshold: float = 0.7
) -> DataFrame:
    """Numeric pairs with |r| >= threshold on pairwise-complete rows (one wide aggregate)."""
    p = _prepared(spark, tables_dir, study)
    cols = sorted(_numeric(study))
    aggs, pairs = [], list(itertools.combinations(cols, 2))
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.covar_pop(x, y).alias(f"c{i}"), F.var_pop(x).alias(f"vx{i}"), F.var_pop(y).alias(f"vy{i}"),
                 F.count_if(both).alias(f"n{i}")]
    wide = p.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                              F.when((F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
                                     F.col(f"c{i}") / F.sqrt(F.col(f"vx{i}") * F.col(f"vy{i}"))).alias("r"),
                              F.col(f"n{i}").alias("n")) for i, (a, b) in enumerate(pairs)])
    return wide.select(F.inline(rows)).where(F.abs(F.col("r")) >= threshold)


def _pearson_sql() -> str:
    parts = []
    for a, b in itertools.combinations(sorted(_NUMS), 2):
        parts.append(f"""SELECT '{a}' AS var1, '{b}' AS var2,
  CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END AS r,
  count(*) AS n FROM prepared WHERE {a} IS NOT NULL AND {b} IS NOT NULL""")
    return f"WITH {PREPARED_CTE}, pr AS ({' UNION ALL '.join(parts)})\nSELECT * FROM pr WHERE abs(r) >= 0.7"


PEARSON_PAIRS_SQL = _pearson_sql()


def cramers_v_pairs(
    spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, threshold: float = 0.7
) -> DataFrame:
    """Bias-corrected Cramer's V for every pair of categorical covariates.

    One aggregation counts every observed combination of all categorical
    values; each pair's contingency table is then a re-aggregation of that
    small table, and chi2 = n (sum O^2 / (row total * column total) - 1)
    needs only the non-empty cells.
    """
    p = _prepared(spark, tables_dir, study)
    cats = sorted(study.categorical)
    combos = p.groupBy(*[F.col(c).cast("string").alias(c) for c in cats]).count()
    pair_rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), F.col(a).alias("l1"), F.col(b).alias("l2"))
        for a, b in itertools.combinations(cats, 2)]))
    cells = combos.select(pair_rows.alias("x"), "count").select("x.*", "count").where(
        F.col("l1").isNotNull() & F.col("l2").isNotNull()).groupBy("var1", "var2", "l1", "l2").agg(
        F.sum("count").alias("o"))
    wp = Window.partitionBy("var1", "var2")
    cells = cells.withColumn("r1", F.sum("o").over(wp.partitionBy("var1", "var2", "l1"))).withColumn(
        "k2", F.sum("o").over(Window.partitionBy("var1", "var2", "l2")))
    g = cells.groupBy("var1", "var2").agg(
        F.sum("o").alias("n"), F.sum(F.col("o") * F.col("o") / (F.col("r1") * F.col("k2"))).alias("s"),
        F.count_distinct("l1").alias("r"), F.count_distinct("l2").alias("k"))
    n = F.col("n").cast("double")
    chi2 = n * (F.col("s") - 1.0)
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (F.col("r") - 1) * (F.col("k") - 1) / (n - 1))
    rt = F.col("r") - F.pow(F.col("r") - 1, 2) / (n - 1)
    kt = F.col("k") - F.pow(F.col("k") - 1, 2) / (n - 1)
    m = F.least(rt - 1, kt - 1)
    v = F.when((n >= 2) & (m > 0), F.sqrt(phi2 / m)).otherwise(F.lit(0.0))
    return g.select("var1", "var2", v.alias("cramers_v"), F.col("n").cast("long"), (v >= threshold).alias("flagged"))


def _cramers_sql() -> str:
    parts = []
    for a, b in itertools.combinations(sorted(_CATS), 2):
        parts.append(f"SELECT '{a}' AS var1, '{b}' AS var2, {a} AS l1, {b} AS l2 FROM prepared "
                     f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return f"""WITH {PREPARED_CTE}, pr AS ({' UNION ALL '.join(parts)}),
cells AS (SELECT var1, var2, l1, l2, count(*) AS o FROM pr GROUP BY ALL),
m AS (SELECT *, sum(o) OVER (PARTITION BY var1, var2, l1) AS r1, sum(o) OVER (PARTITION BY var1, var2, l2) AS k2,
        sum(o) OVER (PARTITION BY var1, var2) AS n FROM cells),
g AS (SELECT var1, var2, any_value(n)::DOUBLE AS n, sum(o * o / (r1 * k2)) AS s, count(DISTINCT l1) AS r,
        count(DISTINCT l2) AS k FROM m GROUP BY var1, var2),
v AS (SELECT var1, var2, n, greatest(0, n * (s - 1) / n - (r - 1) * (k - 1) / (n - 1)) AS phi2,
        least(r - (r - 1) ^ 2 / (n - 1) - 1, k - (k - 1) ^ 2 / (n - 1) - 1) AS mm FROM g),
f AS (SELECT var1, var2, n::BIGINT AS n, CASE WHEN n >= 2 AND mm > 0 THEN sqrt(phi2 / mm) ELSE 0 END AS cramers_v FROM v)
SELECT var1, var2, cramers_v, n, cramers_v >= 0.7 AS flagged FROM f"""


CRAMERS_V_PAIRS_SQL = _cramers_sql()


def eta_pairs(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, threshold: float = 0.7) -> DataFrame:
    """Correlation ratio of each numeric covariate on each categorical one."""
    p = _prepared(spark, tables_dir, study)
    nums = _numeric(study)
    long = p.select(*[F.col(c).cast("double").alias(c) for c in nums],
                    *[F.col(c).cast("string").alias(c) for c in study.categorical]).unpivot(
        nums, list(study.categorical), "categorical", "level").where(F.col("level").isNotNull())
    aggs = []
    for c in nums:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}")]
    lv = long.groupBy("categorical", "level").agg(*aggs)
    rows = lv.select("categorical", F.explode(F.array(*[
        F.struct(F.lit(c).alias("numeric"), F.col(f"n_{c}").alias("nl"), F.col(f"m_{c}").alias("ml"),
                 F.col(f"v_{c}").alias("vl")) for c in nums])).alias("x")).select("categorical", "x.*").where(
        F.col("nl") > 0)
    w = Window.partitionBy("categorical", "numeric")
    rows = rows.withColumn("n", F.sum("nl").over(w)).withColumn("m", F.sum(F.col("nl") * F.col("ml")).over(w) / F.col(
        "n"))
    between = F.col("nl") * F.pow(F.col("ml") - F.col("m"), 2)
    g = rows.groupBy("categorical", "numeric").agg(
        F.first("n").alias("n"), F.sum(between).alias("ssb"), F.sum(F.col("nl") * F.col("vl") + between).alias("sst"))
    eta = F.when(F.col("sst") > 0, F.sqrt(F.least(F.col("ssb") / F.col("sst"), F.lit(1.0)))).otherwise(F.lit(0.0))
    return g.select("categorical", "numeric", eta.alias("eta"), F.col("n").cast("long"),
                    (eta >= threshold).alias("flagged"))


def _eta_sql() -> str:
    parts = []
    for c in _CATS:
        for x in _NUMS:
            parts.append(f"SELECT '{c}' AS categorical, '{x}' AS numeric, {c} AS level, {x}::DOUBLE AS v FROM prepared "
                         f"WHERE {c} IS NOT NULL AND {x} IS NOT NULL")
    return f"""WITH {PREPARED_CTE}, pr AS ({' UNION ALL '.join(parts)}),
o AS (SELECT categorical, numeric, avg(v) AS m, count(*) AS n FROM pr GROUP BY ALL),
d AS (SELECT pr.*, o.m, o.n FROM pr JOIN o USING (categorical, numeric)),
lv AS (SELECT categorical, numeric, level, count(*) AS nl, avg(v) AS ml, any_value(m) AS m, any_value(n) AS n,
         sum((v - m) * (v - m)) AS sst_part FROM d GROUP BY ALL),
g AS (SELECT categorical, numeric, any_value(n) AS n, sum(nl * (ml - m) * (ml - m)) AS ssb, sum(sst_part) AS sst
      FROM lv GROUP BY ALL),
e AS (SELECT categorical, numeric, CASE WHEN sst > 0 THEN sqrt(least(ssb / sst, 1)) ELSE 0 END AS eta, n FROM g)
SELECT categorical, numeric, eta, n, eta >= 0.7 AS flagged FROM e"""


ETA_PAIRS_SQL = _eta_sql()


def vif(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY,
        outcome: str = "manager_efficacy_index") -> DataFrame:
    """VIF of numeric design columns and GVIF of categorical factors from the correlation matrix.

    The p x p correlation matrix of the design comes from one pass of
    cross-product sums; determinants and the inverse are taken on the driver.
    """
    from effectual.operators._moments import collect_sums, unpack_sym
    from effectual.operators.design import active_columns, build_design, design_column, discover_levels

    p = _prepared(spark, tables_dir, study)
    cc = U.complete_cases(p, study, outcome).withColumn("baseline", F.col(study.baseline_of(outcome)))
    levels = discover_levels(cc, study.categorical)
    design = build_design(levels, list(study.continuous), "baseline")
    enc = cc.select(design_column(design).alias("x"))
    width = design.width

    def fn(_k, c):
        x = c["x"]
        return np.concatenate([[x.shape[0]], x.sum(0), (x.T @ x)[np.triu_indices(width)]])

    v = collect_sums(enc, [], ["x"], fn)[()]
    n = v[0]
    sx = v[1:1 + width]
    xx = unpack_sym(v[1 + width:], width)
    active = active_columns(design, n, sx, np.diag(xx))
    mean = sx / n
    cov = xx / n - np.outer(mean, mean)
    cov = cov[np.ix_(active, active)]
    sd = np.sqrt(np.diag(cov))
    R = cov / np.outer(sd, sd)
    names = [design.display(j, study.baseline_of(outcome)) for j in active]
    parents = [design.parents[j] for j in active]
    kinds = [design.kinds[j] for j in active]
    sign, logdet = np.linalg.slogdet(R)
    singular = sign <= 0 or not np.isfinite(logdet) or np.linalg.cond(R) > 1e12
    rows = []
    inv = None if singular else np.linalg.inv(R)
    for j, (nm, kind) in enumerate(zip(names, kinds)):
        if kind != "continuous":
            continue
        val = None if singular else float(inv[j, j])
        rows.append((nm, 1, val))
    for parent in dict.fromkeys(p_ for p_, k in zip(parents, kinds) if k == "indicator"):
        J = [i for i, p_ in enumerate(parents) if p_ == parent]
        rest = [i for i in range(len(names)) if i not in J]
        if singular:
            rows.append((parent, len(J), None))
            continue
        _, ld_j = np.linalg.slogdet(R[np.ix_(J, J)])
        _, ld_r = np.linalg.slogdet(R[np.ix_(rest, rest)]) if rest else (1.0, 0.0)
        rows.append((parent, len(J), float(math.exp(ld_j + ld_r - logdet))))
    out = []
    for nm, df_, g in rows:
        adj = None if g is None else g ** (1.0 / (2 * df_))
        adj_sq = None if adj is None else adj * adj
        out.append((nm, df_, g, adj, adj_sq))
    df = spark.createDataFrame(out, "variable string, df int, vif double, adjusted double, adjusted_sq double")
    a = F.col("adjusted_sq")
    band = (F.when(a.isNull(), F.lit(None)).when(a < 1.33, "low").when(a < 2, "moderate").when(a < 5, "high")
            .when(a < 10, "severe").otherwise("critical"))
    rank = F.row_number().over(Window.orderBy(F.col("vif").desc_nulls_last(), "variable"))
    return df.select("variable", "df", "vif", "adjusted", "adjusted_sq", band.alias("band"), rank.alias("rank"))


# --------------------------------------------------------------------------- sparse cells


def sparse_cells(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY,
                 threshold: float = 0.05) -> DataFrame:
    """(column, level, arm) cells whose share of the level is below the threshold."""
    base = U.with_canonical(U.read_study(U.read_units(spark, tables_dir), study), study).where(
        U.binary_treatment(study))
    c = _level_counts(base, study, keep_null=True)
    rows = c.select("column", "level", "n", F.explode(F.array(
        F.struct(F.lit(1).alias("treatment"), (F.col("n1") / F.col("n")).alias("share")),
        F.struct(F.lit(0).alias("treatment"), (F.col("n0") / F.col("n")).alias("share")))).alias("x"))
    return rows.select(F.col("column").alias("variable"), "level", F.col("x.treatment").alias("treatment"),
                       F.col("x.share").alias("share"), F.col("n").alias("n_level")).where(F.col("share") < threshold)


def _sparse_sql() -> str:
    long = " UNION ALL ".join(f"SELECT '{c}' AS variable, {c} AS level, treatment FROM b" for c in _CATS)
    return f"""WITH {UNITS_CTE}, b AS (SELECT * FROM raw_units WHERE treatment IN (0, 1)), long AS ({long}),
c AS (SELECT variable, level, count(*) AS n, count(*) FILTER (WHERE treatment = 1) n1,
        count(*) FILTER (WHERE treatment = 0) n0 FROM long GROUP BY ALL),
x AS (SELECT variable, level, 1 AS treatment, n1 / n AS share, n AS n_level FROM c
      UNION ALL SELECT variable, level, 0, n0 / n, n FROM c)
SELECT * FROM x WHERE share < 0.05"""


SPARSE_CELLS_SQL = _sparse_sql()


def dose_sparse_cells(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY,
                      threshold: float = 0.05) -> DataFrame:
    """(column, level, dose bin) cells whose share of the level is below the threshold."""
    from effectual.plans.describe import bin_dose

    p = _prepared(spark, tables_dir, study)
    bins = bin_dose(spark, tables_dir, study)
    j = p.join(bins, p[study.id_col] == bins["id"]).select(
        "dose_bin", *[F.col(c).cast("string").alias(c) for c in study.categorical])
    long = j.unpivot(["dose_bin"], list(study.categorical), "variable", "level")
    cells = long.groupBy("variable", "level", "dose_bin").count()
    levels = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n_level"))
    all_bins = j.select("dose_bin").distinct()
    grid = levels.crossJoin(F.broadcast(all_bins))
    # A missing level is a level: the join has to match nulls.
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("variable", "level", "dose_bin")]
    out = grid.alias("g").join(cells.alias("c"), same, "left").select(
        "g.variable", "g.level", "g.dose_bin",
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("n_level")).alias("share"), "n_level")
    return out.where(F.col("share") < threshold)


# --------------------------------------------------------------------------- scores


def _efficacy_scores(spark, tables_dir, study, outcome="manager_efficacy_index"):
    from effectual.plans.effects import weighted

    return weighted(spark, tables_dir, study, [outcome])


def auc_band(auc: Column) -> Column:
    return (F.when(auc.isNull(), F.lit(None)).when(auc > 0.9, "severe").when(auc > 0.8, "high")
            .when(auc > 0.7, "moderate").otherwise("acceptable"))


def _auc_row(spark, frame) -> DataFrame:
    auc, n1, n0 = mann_whitney_auc(frame, "score", "treatment")
    df = spark.createDataFrame([(auc, n1, n0)], "auc double, n_treated bigint, n_control bigint")
    return df.select("auc", auc_band(F.col("auc")).alias("band"), "n_treated", "n_control")


def separability_auc(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """ROC AUC of the propensity score against treatment (ties count one half), with a band."""
    wu = _efficacy_scores(spark, tables_dir, study)
    try:
        return _auc_row(spark, wu.frame)
    finally:
        wu.release()


def _support_row(spark, frame) -> DataFrame:
    q = {(r["treatment"], r["prob"]): r["value"]
         for r in exact_percentiles(frame, "score", [0.025, 0.975], by=["treatment"]).collect()}
    lower = max(q[(1, 0.025)], q[(0, 0.025)])
    upper = min(q[(1, 0.975)], q[(0, 0.975)])
    inside = F.col("score").between(F.lit(lower), F.lit(upper))
    t = F.col("treatment")
    g = frame.agg(F.count_if(inside & (t == 1)).alias("inside_treated"),
                  F.count_if(inside & (t == 0)).alias("inside_control"),
                  F.count_if(t == 1).alias("n1"), F.count_if(t == 0).alias("n0"))
    pt = 100.0 * F.col("inside_treated") / F.col("n1")
    pc = 100.0 * F.col("inside_control") / F.col("n0")
    rating = F.when((pt > 80) & (pc > 50), "good").when(pt > 50, "moderate").otherwise("poor")
    return g.select(F.lit(lower).alias("lower"), F.lit(upper).alias("upper"), F.lit(upper - lower).alias("width"),
                    "inside_treated", "inside_control", pt.alias("pct_treated"), pc.alias("pct_control"),
                    rating.alias("rating"))


def common_support(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Common support of the propensity score between arms and the share of each arm inside."""
    wu = _efficacy_scores(spark, tables_dir, study)
    try:
        return _small(_support_row(spark, wu.frame))
    finally:
        wu.release()


_small = small_frame


def feasibility(support: DataFrame, auc: DataFrame, imbalance: DataFrame) -> DataFrame:
    """Tier, recommendation, confidence and problems from one-row support, AUC and imbalance frames."""
    x = support.select("pct_treated", "pct_control").crossJoin(F.broadcast(auc.select("auc"))).crossJoin(
        F.broadcast(imbalance.select("n_severe", "pct_severe", "mean_abs_smd")))
    t, c, a = F.col("pct_treated"), F.col("pct_control"), F.col("auc")
    tier = (F.when((t > 85) & (c > 80) & (a < 0.8) & (F.col("n_severe") == 0),
                   F.array(F.lit("ATE clean"), F.lit("PROCEED"), F.lit("high")))
            .when((t > 75) & (c > 70) & (a < 0.8), F.array(F.lit("ATE with caution"), F.lit("ATE_WITH_CAUTION"),
                                                           F.lit("medium")))
            .when(t > 80, F.array(F.lit("ATT feasible"), F.lit("ATT_FEASIBLE"), F.lit("high")))
            .when(t > 50, F.array(F.lit("ATT with trimming"), F.lit("ATT_WITH_TRIMMING"), F.lit("medium")))
            .otherwise(F.array(F.lit("Questionable"), F.lit("SERIOUS_CONCERNS"), F.lit("low"))))
    problems = F.array_compact(F.array(
        F.when(F.col("pct_severe") > 20, F.lit("severe_share")), F.when(a > 0.9, F.lit("high_auc")),
        F.when(c < 50, F.lit("low_control_support")), F.when(t < 80, F.lit("low_treated_support")),
        F.when(F.col("mean_abs_smd") > 0.25, F.lit("high_mean_smd"))))
    return x.select(tier[0].alias("tier"), tier[1].alias("recommendation"), tier[2].alias("confidence"),
                    problems.alias("problems"), F.size(problems).alias("n_problems"))


def _overlap_parts(spark, tables_dir, study, outcome):
    """Imbalance (outcome's own baseline), AUC and support for one adjustment set."""
    p = _prepared(spark, tables_dir, study)
    wu = _efficacy_scores(spark, tables_dir, study, outcome)
    try:
        base = study.baseline_of(outcome)
        own = Study(**{**study.__dict__, "baselines": ((outcome, base),)}) if len(study.baselines) > 1 else study
        cc = U.complete_cases(p, study, outcome)
        cont = _smd_continuous_frame(cc, own)
        cat = _categorical_overlap_frame(cc, own)
        imb = _small(_imbalance(cont, cat))
        top = [r["variable"] for r in cont.select("variable", "smd").unionByName(cat.select("variable", "smd"))
               .orderBy(F.abs(F.col("smd")).desc(), "variable").collect()]
        details = _small(
            cont.agg(F.collect_list(F.struct("*")).alias("continuous_smds"))
            .crossJoin(cat.agg(F.collect_list(F.struct("*")).alias("categorical_overlap")))
            .crossJoin(wu.frame.groupBy("treatment").agg(
                F.count("*").alias("n"), F.avg("score").alias("mean"), F.stddev_samp("score").alias("sd"),
                F.min("score").alias("min"), F.max("score").alias("max"))
                .agg(F.array_sort(F.collect_list(F.struct("*"))).alias("scores_by_arm"))))
        auc = _small(_auc_row(spark, wu.frame))
        sup = _small(_support_row(spark, wu.frame))
    finally:
        wu.release()
    return imb, auc, sup, top, details


def estimand_feasibility(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Which average effect the efficacy analysis supports, from support, AUC and imbalance."""
    p = _prepared(spark, tables_dir, study)
    imb = _small(_imbalance(_smd_continuous_frame(p, study), _categorical_overlap_frame(p, study)))
    wu = _efficacy_scores(spark, tables_dir, study)
    try:
        auc = _small(_auc_row(spark, wu.frame))
        sup = _small(_support_row(spark, wu.frame))
    finally:
        wu.release()
    return feasibility(sup, auc, imb)


def _check_row(spark, tables_dir, study, outcome, most: int | None = None) -> DataFrame:
    """One row of diagnostics: a report with the ``most`` imbalanced covariates, or everything."""
    imb, auc, sup, top, details = _overlap_parts(spark, tables_dir, study, outcome)
    fe = feasibility(sup, auc, imb)
    if most is None:
        imb = imb.crossJoin(F.broadcast(details))
    return (imb.crossJoin(F.broadcast(auc.select("auc", F.col("band").alias("auc_band"), "n_treated", "n_control")))
            .crossJoin(F.broadcast(sup.select("lower", "upper", "pct_treated", "pct_control", "rating")))
            .crossJoin(F.broadcast(fe))
            .select(F.lit(outcome).alias("outcome"), "*", F.array(*[F.lit(v) for v in top[:most]]).alias("top_imbalanced")))


def check_overlap(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY,
                  outcome: str = "manager_efficacy_index") -> DataFrame:
    """All overlap diagnostics for one adjustment set in one row.

    Besides the summary figures it holds every covariate's standardised mean
    difference, every categorical overlap row and the scores' summary by arm.
    """
    return _small(_check_row(spark, tables_dir, study, outcome))


_TIER_ORDER = ("ATE clean", "ATE with caution", "ATT feasible", "ATT with trimming", "Questionable")


def overlap_by_outcome(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """check_overlap per outcome with its own baseline, plus the overall recommendation."""
    rows = None
    for o in study.outcomes:
        r = _small(_check_row(spark, tables_dir, study, o, most=5))
        rows = r if rows is None else rows.unionByName(r)
    rows = _small(rows)
    tiers = [r["tier"] for r in rows.select("tier").collect()]
    if all(t == "ATE clean" for t in tiers):
        overall = "All outcomes support the ATE"
    elif all(t in _TIER_ORDER[:2] for t in tiers):
        overall = "ATE feasible for all outcomes, with caution"
    elif all(t in _TIER_ORDER[:3] for t in tiers):
        overall = "ATT feasible for all outcomes"
    elif "Questionable" not in tiers:
        overall = "ATT with trimming needed for some outcomes"
    elif any(t == "Questionable" for t in tiers):
        overall = "Serious overlap concerns for some outcomes"
    else:
        overall = "Mixed"
    return rows.withColumn("overall", F.lit(overall))


# --------------------------------------------------------------------------- densities


GRID = tuple(round(1 + 0.04 * i, 2) for i in range(101))


def density_by_arm(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Gaussian KDE (Scott bandwidth) of each baseline per arm on a fixed grid.

    Values are first reduced to (variable, arm, value, count); only those
    distinct values meet the broadcast 101-point grid.
    """
    p = _prepared(spark, tables_dir, study)
    cols = list(study.baseline_cols)
    long = p.select(F.when(F.col(study.treatment_col) == 1, "Treated").otherwise("Control").alias("arm"),
                    *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["arm"], cols, "variable", "v").where(F.col("v").isNotNull())
    counts = long.groupBy("variable", "arm", "v").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("variable", "arm")
    n = F.sum("k").over(w)
    mean = F.sum(F.col("k") * F.col("v")).over(w) / n
    counts = counts.withColumn("n", n).withColumn("mean", mean)
    var = F.sum(F.col("k") * F.pow(F.col("v") - F.col("mean"), 2)).over(w) / (F.col("n") - 1)
    counts = counts.withColumn("h", F.sqrt(var) * F.pow(F.col("n"), -0.2))
    grid = spark.createDataFrame([(float(x),) for x in GRID], "x double")
    j = counts.crossJoin(F.broadcast(grid))
    z = (F.col("x") - F.col("v")) / F.col("h")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    return j.groupBy("variable", "arm", "x").agg(
        F.sum(F.col("k") * phi / (F.col("n") * F.col("h"))).alias("density"))


def _density_sql() -> str:
    long = " UNION ALL ".join(f"SELECT '{c}' AS variable, CASE WHEN treatment = 1 THEN 'Treated' ELSE 'Control' END "
                              f"AS arm, {c} AS v FROM prepared WHERE {c} IS NOT NULL"
                              for c in ("baseline_manager_efficacy", "baseline_workload", "baseline_stay_intention"))
    return f"""WITH {PREPARED_CTE}, long AS ({long}),
st AS (SELECT variable, arm, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM long GROUP BY ALL),
grid AS (SELECT round(1 + 0.04 * i, 2) AS x FROM range(101) t(i))
SELECT l.variable, l.arm, g.x,
  sum(exp(-0.5 * ((g.x - l.v) / s.h) ^ 2) / sqrt(2 * pi())) / (any_value(s.n) * any_value(s.h)) AS density
FROM long l JOIN st s USING (variable, arm) CROSS JOIN grid g GROUP BY l.variable, l.arm, g.x"""


DENSITY_BY_ARM_SQL = _density_sql()


# --------------------------------------------------------------------------- forest scores


def oof_propensity(spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY, trees: int = 100,
                   depth: int = 5, seed: int = 42) -> DataFrame:
    """Out-of-fold random-forest propensity scores, folds stratified by arm.

    Covariates: median-imputed continuous and baseline columns and one
    indicator per category level (a null category is all zeros).  Fold k's
    rows are scored by a forest trained on the other folds, so every unit is
    scored exactly once.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from effectual.operators.design import build_design, design_column, discover_levels
    from effectual.operators.folds import balanced_folds

    p = _prepared(spark, tables_dir, study)
    nums = _numeric(study)
    med = {r["column"]: r["value"] for r in exact_percentiles(
        p.select(*[F.col(c).cast("double").alias(c) for c in nums]).unpivot([], nums, "column", "v"),
        "v", [0.5], by=["column"]).collect()}
    filled = p.select(F.col(study.id_col).alias("id"), F.col(study.treatment_col).cast("int").alias("treatment"),
                      *[F.col(c) for c in study.categorical],
                      *[F.coalesce(F.col(c).cast("double"), F.lit(med.get(c))).alias(c) for c in nums])
    levels = discover_levels(filled, study.categorical)
    design = build_design(levels, nums)
    arm_n = {r["treatment"]: r["count"] for r in filled.groupBy("treatment").count().collect()}
    k = max(2, min(5, min(arm_n.values())))
    features = filled.select("id", "treatment", array_to_vector(design_column(design)).alias("features"))
    frame = balanced_folds(features, "id", "treatment", k, seed).persist()
    scored = None
    for f in range(k):
        rf = RandomForestClassifier(labelCol="treatment", featuresCol="features", numTrees=trees, maxDepth=depth,
                                    seed=seed + f)
        model = rf.fit(frame.where(F.col("fold") != f))
        pred = model.transform(frame.where(F.col("fold") == f)).select(
            "id", "treatment", "fold", vector_to_array("probability")[1].alias("score"))
        scored = pred if scored is None else scored.unionByName(pred)
    scored = settled(scored)
    frame.unpersist()
    return scored
