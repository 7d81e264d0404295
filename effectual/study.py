"""Column roles and fixed parameters of a study.

A ``Study`` names which columns of the unit table play which part in the
analysis (treatment, cluster, covariates, outcomes and their baselines) and
holds the data-cleaning rules that every job shares.  All operators take a
``Study`` instead of loose column lists, so one object describes the whole
analysis and jobs stay consistent with each other.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Study:
    id_col: str = "id"
    cluster_col: str = "team_id"
    treatment_col: str = "treatment"
    categorical: tuple[str, ...] = (
        "region",
        "organization",
        "job_family",
        "performance_rating",
        "gender",
    )
    continuous: tuple[str, ...] = (
        "age",
        "tenure_months",
        "num_direct_reports",
        "tot_span_of_control",
    )
    # Numeric columns that follow from the treatment, such as its products with traits.  Only the weighted outcome
    # regressions have them: they can neither predict the treatment nor be balanced.
    outcome_only: tuple[str, ...] = ()
    # Follow-up outcome -> its pre-programme baseline column.
    baselines: tuple[tuple[str, str], ...] = (
        ("manager_efficacy_index", "baseline_manager_efficacy"),
        ("workload_index_mgr", "baseline_workload"),
        ("stay_intention_index_mgr", "baseline_stay_intention"),
    )
    # Outcomes that are 0 or 1; their effects are log odds ratios.
    binary_outcomes: tuple[str, ...] = ()
    exit_date_col: str = "exit_date"
    dose_col: str = "training_hours"
    # A score left in the export by its producer; it leaks the assignment
    # mechanism and is never read by the analysis.
    leaked_cols: tuple[str, ...] = ("propensity_score",)
    # Columns compared after trimming and ignoring case, reported in the
    # canonical spelling listed here.
    canonical_levels: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("organization", ("R&D", "Sales", "Operations", "Finance", "Support", "People")),
    )
    # Levels that are never treated and leave the analysed population.
    excluded_levels: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("performance_rating", ("Developing", "Below")),
    )
    origin: _dt.date = _dt.date(2026, 1, 1)
    end: _dt.date = _dt.date(2026, 12, 31)
    # Accepted exit-date spellings, tried in order after trimming.
    date_formats: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def outcomes(self) -> tuple[str, ...]:
        return tuple(o for o, _ in self.baselines)

    def baseline_of(self, outcome: str) -> str:
        return dict(self.baselines)[outcome]

    @property
    def baseline_cols(self) -> tuple[str, ...]:
        return tuple(b for _, b in self.baselines)

    @property
    def study_days(self) -> int:
        """Days from the origin to the study end (the censoring time)."""
        return (self.end - self.origin).days

    def canonical(self, column: str) -> tuple[str, ...] | None:
        return dict(self.canonical_levels).get(column)


DEFAULT_STUDY = Study()

# Traits that may change the programme's effect.
MODERATORS = ("organization", "performance_rating", "region", "age", "tenure_months", "num_direct_reports", "tot_span_of_control")

# Quarter periods of the study year: breaks in days since the origin.
QUARTER_BREAKS = (0, 90, 180, 270, 365)
QUARTER_LABELS = ("Q1 (Jan-Mar)", "Q2 (Apr-Jun)", "Q3 (Jul-Sep)", "Q4 (Oct-Dec)")
SNAPSHOT_DAYS = (90, 180, 270, 365)
