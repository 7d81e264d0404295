"""Exit-date parsing and survival-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from effectual.study import QUARTER_BREAKS, QUARTER_LABELS, Study


def parse_date(raw: Column, formats) -> Column:
    """Trimmed string -> date, trying each format in order; impossible dates give null."""
    s = F.trim(raw)
    tries = [F.try_to_date(s, fmt) for fmt in formats]
    return F.when(F.length(s) > 0, F.coalesce(*tries))


def exit_parsed(study: Study) -> Column:
    return parse_date(F.col(study.exit_date_col), study.date_formats)


def survival_columns(study: Study, parsed: Column | None = None) -> dict[str, Column]:
    """days_observed, departed and departure_quarter from an exit date.

    A parsed date on or before the study end is a departure at
    ``date - origin`` days (which may be zero or negative); anything else is
    censored at the study length.
    """
    d = parsed if parsed is not None else exit_parsed(study)
    left = d.isNotNull() & (d <= F.lit(study.end))
    days = F.when(left, F.datediff(d, F.lit(study.origin))).otherwise(F.lit(study.study_days))
    departed = F.when(left, 1).otherwise(0)
    q = F.when(~left, F.lit("Censored"))
    for stop, label in zip(QUARTER_BREAKS[1:-1], QUARTER_LABELS[:-1]):
        q = q.when(days <= stop, F.lit(label))
    q = q.otherwise(F.lit(QUARTER_LABELS[-1]))
    return {
        "days_observed": days.cast("int"),
        "departed": departed.cast("int"),
        "departure_quarter": q,
    }
