"""Numeric design matrices from role columns.

The encoder discovers the levels of each categorical column with one
distinct aggregate (a model has a coefficient per level, so the levels fit
wherever the model does) and builds a single ``x`` array column: a 0/1 indicator for every level in
code-point order, then the continuous columns, then the outcome's baseline.

Every level gets an indicator.  Which indicator is dropped as the reference
level, and which columns are constant, is decided per model group from the
group's own column sums (``active_columns``).  One encoded frame therefore
serves a whole-table fit and any number of segment fits in the same pass,
each with the levels found inside its segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectual.study import Study


@dataclass
class Design:
    names: list[str]
    parents: list[str]
    kinds: list[str]  # "indicator" or "continuous"
    levels: dict[str, list[str]] = field(default_factory=dict)
    baseline_slot: str | None = None

    @property
    def width(self) -> int:
        return len(self.names)

    def display(self, j: int, baseline_name: str | None = None) -> str:
        if self.parents[j] == self.baseline_slot and baseline_name:
            return baseline_name
        return self.names[j]


def discover_levels(df: DataFrame, categorical: Sequence[str]) -> dict[str, list[str]]:
    """Sorted non-null levels of each categorical column (one distinct aggregate)."""
    if not categorical:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in categorical])
    # Few combinations of levels occur, so only those are taken apart.
    rows = df.select(*categorical).distinct().select(F.explode(pairs).alias("s")).select("s.*").where("level IS NOT NULL").distinct().collect()
    out = {c: [] for c in categorical}
    for r in rows:
        out[r["variable"]].append(r["level"])
    return {c: sorted(levels) for c, levels in out.items()}


def build_design(
    levels: dict[str, list[str]],
    continuous: Sequence[str],
    baseline_slot: str | None = None,
) -> Design:
    names, parents, kinds = [], [], []
    for c, lv in levels.items():
        for level in lv:
            names.append(f"{c}={level}")
            parents.append(c)
            kinds.append("indicator")
    for c in continuous:
        names.append(c)
        parents.append(c)
        kinds.append("continuous")
    if baseline_slot:
        names.append(baseline_slot)
        parents.append(baseline_slot)
        kinds.append("continuous")
    return Design(names, parents, kinds, dict(levels), baseline_slot)


def design_column(design: Design):
    """The ``x`` array column: indicators (null value -> all zero), then numbers."""
    items = []
    for name, parent, kind in zip(design.names, design.parents, design.kinds):
        if kind == "indicator":
            level = name[len(parent) + 1:]
            items.append(
                F.when(F.col(parent).cast("string") == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
            )
        else:
            items.append(F.col(parent).cast("double"))
    return F.array(*items)


def linear_predictor(design: Design, coefficients: Column) -> Column:
    """The design's columns times ``coefficients``, an array that begins with the intercept.

    It reads the columns that the design is made from and needs no ``x``.
    """
    total, choices = coefficients[0], {}
    for j, (name, parent, kind) in enumerate(zip(design.names, design.parents, design.kinds)):
        if kind == "indicator":
            is_level = F.col(parent).cast("string") == F.lit(name[len(parent) + 1:])
            choices[parent] = choices.get(parent, F).when(is_level, coefficients[j + 1])
        else:
            total = total + F.col(parent).cast("double") * coefficients[j + 1]
    for choice in choices.values():
        total = total + choice.otherwise(F.lit(0.0))
    return total


def encode(
    df: DataFrame,
    study: Study,
    continuous: Sequence[str] | None = None,
    baseline_slot: str | None = "baseline",
    categorical: Sequence[str] | None = None,
) -> tuple[DataFrame, Design]:
    cats = list(study.categorical if categorical is None else categorical)
    cont = list(study.continuous if continuous is None else continuous)
    levels = discover_levels(df, cats)
    design = build_design(levels, cont, baseline_slot)
    return df.withColumn("x", design_column(design)), design


def active_columns(
    design: Design,
    n: float,
    sum_x: np.ndarray,
    sum_x2: np.ndarray,
    excluded: Sequence[str] = (),
) -> list[int]:
    """Columns that enter a group's model.

    For each categorical: the levels present in the group, minus the first in
    code-point order.  Continuous columns stay unless constant in the group.
    Parents in ``excluded`` are left out entirely.
    """
    keep = []
    seen_first = set()
    for j, (parent, kind) in enumerate(zip(design.parents, design.kinds)):
        if parent in excluded:
            continue
        if kind == "indicator":
            if sum_x[j] <= 0:
                continue
            if parent not in seen_first:
                seen_first.add(parent)
                continue
            if sum_x[j] >= n:
                continue
            keep.append(j)
        else:
            if n <= 1:
                continue
            mean = sum_x[j] / n
            var = sum_x2[j] / n - mean * mean
            if var > 1e-12 * sum_x2[j] / n:
                keep.append(j)
    return keep
