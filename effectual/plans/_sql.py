"""Shared DuckDB common table expressions for the reference SQL of the jobs.

The jobs' reference SQL (kept beside each job as a module constant) starts
from the raw ``study_units`` table and repeats the study's cleaning rules in
plain SQL, so a test can compare a Spark job with an independent statement of
what it computes.
"""

from __future__ import annotations

# Double columns of the unit table whose NaN values are read as null.
UNIT_DOUBLES = (
    "baseline_manager_efficacy", "baseline_workload", "baseline_stay_intention", "propensity_score",
    "manager_efficacy_index", "workload_index_mgr", "stay_intention_index_mgr", "training_hours",
)
UNIT_OTHERS = (
    "team_id", "treatment", "region", "job_family", "performance_rating", "gender", "age",
    "tenure_months", "num_direct_reports", "tot_span_of_control", "exit_date",
)

# Canonical spellings of organization, matched after trimming and lower-casing.
ORG_CASE = (
    "CASE lower(trim(organization)) WHEN 'r&d' THEN 'R&D' WHEN 'sales' THEN 'Sales' "
    "WHEN 'operations' THEN 'Operations' WHEN 'finance' THEN 'Finance' "
    "WHEN 'support' THEN 'Support' WHEN 'people' THEN 'People' ELSE trim(organization) END"
)

# NaN is matched through its text form: DuckDB may fold isnan() to false from
# Parquet statistics that do not record NaN.
_doubles = ", ".join(f"CASE WHEN {c}::VARCHAR IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}" for c in UNIT_DOUBLES)
_others = ", ".join(UNIT_OTHERS)

# distinct ids, NaN as null; organization in raw and canonical spelling.
UNITS_CTE = f"""raw_units AS (
  SELECT id, {_others}, organization AS organization_raw, {ORG_CASE} AS organization, {_doubles}
  FROM (SELECT DISTINCT ON (id) * FROM study_units)
)"""

PREPARED_CTE = UNITS_CTE + """,
prepared AS (
  SELECT * FROM raw_units
  WHERE treatment IN (0, 1)
    AND (performance_rating IS NULL OR performance_rating NOT IN ('Developing', 'Below'))
)"""

# Exit date parsed as yyyy-MM-dd or M/d/yyyy after trimming.
PARSED_DATE = (
    "coalesce(try_strptime(trim(exit_date), '%Y-%m-%d'), try_strptime(trim(exit_date), '%m/%d/%Y'))::DATE"
)

SURVIVAL_CTE = PREPARED_CTE + f""",
parsed AS (SELECT *, {PARSED_DATE} AS exit_parsed FROM prepared),
tte AS (
  SELECT *,
    CASE WHEN exit_parsed <= DATE '2026-12-31' THEN (exit_parsed - DATE '2026-01-01')::INT ELSE 364 END
      AS days_observed,
    CASE WHEN exit_parsed <= DATE '2026-12-31' THEN 1 ELSE 0 END AS departed
  FROM parsed
)"""
