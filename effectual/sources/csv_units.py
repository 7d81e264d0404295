"""The unit export as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column with the whole record where its number of fields is wrong.
BROKEN = "broken_record"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

UNITS_SCHEMA = ("id bigint, team_id bigint, treatment int, region string, organization string, job_family string, "
                "performance_rating string, gender string, age int, tenure_months int, num_direct_reports int, tot_span_of_control int, "
                "baseline_manager_efficacy double, baseline_workload double, baseline_stay_intention double, propensity_score double, "
                "exit_date string, manager_efficacy_index double, workload_index_mgr double, stay_intention_index_mgr double, "
                "training_hours double")


def read_csv_units(spark: SparkSession, path: str, schema: str = UNITS_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Typed records of CSV files with a header, and the records that do not fit ``schema``, as text.

    Columns are found by their place.  An empty field is null; all other text is kept as it is, with white space and line
    breaks inside quotes.  A record with a field that is no value of its column's type, or with too many or too few fields,
    is set aside whole.  A file is read by one task, since a quoted field may hold line breaks: export many files rather
    than one large one.
    """
    fields = T.StructType.fromDDL(schema).fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields] + [T.StructField(BROKEN, T.StringType())])
    raw = spark.read.schema(text).csv(path, header=True, multiLine=True, escape='"', lineSep="\n", columnNameOfCorruptRecord=BROKEN,
                                      enforceSchema=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    raw = raw.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in fields], BROKEN)

    def typed(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return c
        return F.when(c.rlike(_NUMBER), c.try_cast(f.dataType))

    fits = F.col(BROKEN).isNull()
    for f in fields:
        fits = fits & (F.col(f.name).isNull() | typed(f).isNotNull())
    return raw.where(fits).select(*[typed(f).alias(f.name) for f in fields]), raw.where(~fits)
