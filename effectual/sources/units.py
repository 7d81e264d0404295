"""Reading the unit table and the shared cleaning rules.

``read_study`` gives one typed row per unit (exact repeats removed, NaN read
as null, the leaked score column dropped).  ``prepared_units`` applies the
analysis population rules, and ``complete_cases`` keeps, per outcome, the
rows with every role column present.  All three are lazy projections,
filters and one de-duplicating aggregate keyed by the unit id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectual.study import DEFAULT_STUDY, Study


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "study_units")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating column (Spark keeps them apart)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_study(units: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per unit id, NaN as null, without the leaked score column.

    Rows that share an id are exact copies in the export, so keeping any one
    of them is exact.  The shuffle carries only the columns that the job reads.
    """
    kept = [c for c in units.columns if c not in study.leaked_cols]
    return nan_to_null(one_per_key(units.select(*kept), study.id_col))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """``dropDuplicates`` for tables with few copies.

    Spark combines copies before a shuffle by sorting all that a task has read.  Here rows are dealt out first and sorted once, in
    ``spark.sql.shuffle.partitions`` parts; without the number, Spark would join them into few large ones.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).dropDuplicates([key])


def canonical_col(study: Study, column: str, raw: Column | None = None) -> Column:
    """Canonical spelling of a categorical value (trim, case-insensitive match)."""
    c = F.col(column) if raw is None else raw
    levels = study.canonical(column)
    if not levels:
        return c
    key = F.lower(F.trim(c))
    expr = None
    for lvl in levels:
        cond = key == F.lit(lvl.lower())
        expr = F.when(cond, F.lit(lvl)) if expr is None else expr.when(cond, F.lit(lvl))
    return expr.otherwise(F.trim(c))


def with_canonical(df: DataFrame, study: Study) -> DataFrame:
    for col, _ in study.canonical_levels:
        if col in df.columns:
            df = df.withColumn(col, canonical_col(study, col))
    return df


def binary_treatment(study: Study) -> Column:
    t = F.col(study.treatment_col)
    return t.isNotNull() & t.isin(0, 1)


def prepared_units(units: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Analysed population: distinct ids, canonical spellings, binary treatment,
    never-treated levels removed (null values stay).

    Rows sharing an id are exact copies, so the row filters are applied before
    the de-duplication: they reach the Parquet scan as pushed filters and the
    shuffle on id carries only the analysed rows.
    """
    kept = units.where(binary_treatment(study))
    for col, levels in study.excluded_levels:
        kept = kept.where(F.col(col).isNull() | ~F.col(col).isin(*levels))
    return with_canonical(read_study(kept, study), study)


def with_segments(prepared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row per unit and segment it belongs to: ``segment`` (``column=level``) and ``segcol``, the column."""
    of = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.concat(F.lit(f"{c}="), F.col(c)).alias("segment"), F.lit(c).alias("segcol")))
                   for c in columns])
    return prepared.select("*", F.inline(F.array_compact(of)))


def covariates_of(study: Study, outcome: str | None, baseline: bool = True) -> list[str]:
    cols = [*study.categorical, *study.continuous, *study.outcome_only]
    if outcome is not None and baseline:
        cols.append(study.baseline_of(outcome))
    return cols


def complete_filter(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_cases(prepared: DataFrame, study: Study, outcome: str) -> DataFrame:
    """Prepared units with no null among the outcome's role columns."""
    need = [outcome, study.treatment_col, study.cluster_col] + covariates_of(study, outcome)
    return prepared.where(complete_filter(need))


def stacked_cases(
    prepared: DataFrame,
    study: Study,
    outcomes: Sequence[str] | None = None,
    group_col: str = "outcome",
    keep: Sequence[str] = (),
    answered: bool = True,
) -> DataFrame:
    """Complete cases of several outcomes stacked into one long frame.

    Columns: keep..., group_col, id, cluster, treatment, y (the outcome),
    baseline (its baseline) and the covariates.
    Each unit row is read once and exploded into one row per outcome it is
    complete for, so all outcomes share one scan and one de-duplication.
    Stacking lets every estimator fit all outcomes in the same passes.
    Without ``answered``, units that lack only the outcome stay, with a null y.
    """
    outcomes = list(outcomes or study.outcomes)
    numbers = [*study.continuous, *study.outcome_only]
    shared = [study.treatment_col, study.cluster_col, *study.categorical, *numbers]
    per = F.array(*[
        F.when(complete_filter([o, study.baseline_of(o)] if answered else [study.baseline_of(o)]), F.struct(
            F.lit(o).alias(group_col), F.col(o).cast("double").alias("y"),
            F.col(study.baseline_of(o)).cast("double").alias("baseline")))
        for o in outcomes])
    base = prepared.where(complete_filter(shared)).select(
        *[F.col(k) for k in keep],
        F.col(study.id_col).alias("id"),
        F.col(study.cluster_col).alias("cluster"),
        F.col(study.treatment_col).cast("int").alias("treatment"),
        *[F.col(c) for c in study.categorical],
        *[F.col(c).cast("double").alias(c) for c in numbers],
        F.explode(F.array_compact(per)).alias("__o"),
    )
    return base.select(
        *[F.col(k) for k in keep], F.col(f"__o.{group_col}").alias(group_col), "id", "cluster", "treatment",
        F.col("__o.y").alias("y"), F.col("__o.baseline").alias("baseline"),
        *[F.col(c) for c in study.categorical], *[F.col(c) for c in numbers],
    )
