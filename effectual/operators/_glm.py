"""Grouped generalised linear models on Spark: logistic Newton, weighted least
squares and the cluster-robust sandwich.

Every function fits one model per value of a group column in the same passes
over the data.  A pass is one ``mapInArrow`` job that returns, per group, the
model-sized sums (information matrix, score, log-likelihood); the driver only
solves p x p systems.  Coefficients travel to the executors inside the task
closure, so the plan does not grow across Newton iterations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectual.operators._moments import PACKED, collect_sums, map_rows, packed_rows, tri_width, unpack_sym
from effectual.operators.design import Design, active_columns


#: Newton steps after which a model that still moves is checked for separation.
CHECK_TURNS = (12, 24)


class SeparationError(RuntimeError):
    """The likelihood has no finite maximum: some covariate pattern predicts the arm."""


@dataclass
class GroupSpec:
    """Columns of ``x`` used by one group's model, and whether T enters it."""

    active: list[int]
    with_treatment: bool = False

    def width(self) -> int:
        return 1 + int(self.with_treatment) + len(self.active)

    def spread(self, beta: np.ndarray, design: Design) -> list[float]:
        """Coefficients of the intercept and of all columns of x, zero for those outside the model."""
        out = np.zeros(1 + design.width)
        out[[0, *(j + 1 for j in self.active)]] = beta
        return out.tolist()

    def build(self, cols: dict) -> np.ndarray:
        x = cols["x"]
        z = np.empty((self.width(), x.shape[0]))
        z[0] = 1.0
        if self.with_treatment:
            z[1] = cols["treatment"]
        if self.active:
            np.take(x.T, self.active, axis=0, out=z[1 + int(self.with_treatment):], mode="clip")
        return z.T


@dataclass
class GroupStats:
    n: int
    n_treated: int
    sum_x: np.ndarray
    sum_x2: np.ndarray
    sum_tx: np.ndarray


def group_stats(df: DataFrame, group_col: str, p: int) -> dict:
    """Per group: row and treated counts, column sums and sums of squares."""

    def fn(_k, c):
        x, t = c["x"], c["treatment"].astype(float)
        return np.concatenate([[len(t), t.sum()], x.sum(0), (x * x).sum(0), t @ x])

    raw = collect_sums(df, [group_col], ["x", "treatment"], fn)
    out = {}
    for (g,), v in raw.items():
        out[g] = GroupStats(int(round(v[0])), int(round(v[1])), v[2:2 + p], v[2 + p:2 + 2 * p],
                            v[2 + 2 * p:2 + 3 * p])
    return out


def propensity_specs(
    design: Design,
    stats: dict,
    excluded: Callable[[str], list[str]] | None = None,
) -> dict:
    specs = {}
    for g, s in stats.items():
        ex = excluded(g) if excluded else []
        specs[g] = GroupSpec(active_columns(design, s.n, s.sum_x, s.sum_x2, ex))
    return specs


def level_separates(design: Design, stats: GroupStats, spec: GroupSpec) -> bool:
    """True if an indicator in the model holds only one arm (a never-treated or
    always-treated level): the propensity MLE is then infinite."""
    for j in spec.active:
        if design.kinds[j] != "indicator":
            continue
        cnt, tr = stats.sum_x[j], stats.sum_tx[j]
        if tr <= 0.5 or tr >= cnt - 0.5:
            return True
    return False


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def scaled_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solution of a positive semi-definite system whose columns may be in very different units."""
    s = np.sqrt(np.diag(a))
    s = np.where(s > 0, s, 1.0)
    a, b = a / np.outer(s, s), b / s
    try:
        return np.linalg.solve(a, b) / s
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0] / s


def _sums_outside_folds(df: DataFrame, group_col: str, fold_col: str, inputs: list[str], model_sums: Callable, sizes: dict) -> dict:
    """{(group, fold): sums over the group's rows outside the fold}, for the models in ``sizes``, which has the length of their sums."""
    def trained(group, fold):
        return sorted(m for m in sizes if m[0] == group and m[1] != fold)

    def fn(kv, c):
        return np.concatenate([np.zeros(1), *[model_sums(m, c) for m in trained(*kv)]])

    part = df.where(F.col(group_col).isin(sorted({g for g, _ in sizes})))
    out = {}
    for key, v in collect_sums(part, [group_col, fold_col], inputs, fn).items():
        at = 1
        for m in trained(*key):
            end = at + sizes[m]
            out[m] = out.get(m, 0.0) + v[at:end]
            at = end
    return out


def logistic_fit(
    df: DataFrame,
    group_col: str,
    specs: dict,
    y_col: str = "treatment",
    w_col: str | None = None,
    max_iter: int = 50,
    tol: float = 1e-9,
    fold_col: str | None = None,
) -> dict:
    """Weighted logistic MLE per group by Newton-Raphson with step halving, whatever the units of the covariates.

    With ``fold_col``, ``specs`` is keyed by (group, fold), and each model is
    fitted on the group's rows of all other folds.  A row is read once per pass
    and counts in every model that it trains.  ``df`` may be packed by ``packed_rows``
    already, with these keys.

    A likelihood without a finite maximum moves on by one in the log odds with
    every step, and the steps come to point where some combination of covariates
    splits the outcomes.  So a model that has not settled after some steps is
    checked: it is separated if its last step moves some rows towards their
    outcome and none away from it.

    Returns {group: dict(beta, info, loglik, converged, separated)}; ``info`` is the
    observed information X'WVX at the solution.
    """
    inputs = ["x", y_col] + (["treatment"] if y_col != "treatment" else []) + ([w_col] if w_col else [])
    packed = None
    if PACKED not in df.columns:
        df = packed = packed_rows(df, [group_col] + ([fold_col] if fold_col else []), inputs).persist(StorageLevel.MEMORY_AND_DISK)
    state = {g: {"beta": np.zeros(s.width()), "loglik": -np.inf, "prev": None,
                 "converged": False, "separated": False, "halvings": 0} for g, s in specs.items()}

    def sums_of(models: set, model_sums: Callable, length: Callable[[int], int]) -> dict:
        if fold_col is None:
            part = df.where(F.col(group_col).isin(list(models)))
            return {g: v for (g,), v in collect_sums(part, [group_col], inputs, lambda kv, c: model_sums(kv[0], c)).items()}
        return _sums_outside_folds(df, group_col, fold_col, inputs, model_sums, {g: length(specs[g].width()) for g in models})

    def split_by(steps: dict) -> set:
        """Models whose step moves rows towards their outcome only."""
        def moves(g, c):
            by = (2.0 * c[y_col].astype(float) - 1.0) * (specs[g].build(c) @ steps[g])
            return np.array([(by > 0.5).sum(), (by < -1e-3).sum()], dtype=float)

        return {g for g, (towards, away) in sums_of(set(steps), moves, lambda _: 2).items() if towards and not away}

    pending = set(state)
    for turn in range(max_iter):
        if turn in CHECK_TURNS and pending:
            steps = {g: state[g]["step"] for g in pending if np.all(np.isfinite(state[g]["step"]))}
            for g in split_by(steps) if steps else ():
                state[g]["separated"] = True
                pending.discard(g)
        if not pending:
            break
        betas = {g: state[g]["beta"] for g in pending}
        sp = {g: specs[g] for g in pending}

        def model_sums(g, c, betas=betas, sp=sp):
            z = sp[g].build(c)
            y = c[y_col].astype(float)
            w = c[w_col].astype(float) if w_col else np.ones_like(y)
            eta = z @ betas[g]
            mu = _sigmoid(eta)
            v = mu * (1.0 - mu)
            info = z.T @ (z * (w * v)[:, None])
            score = z.T @ (w * (y - mu))
            ll = np.sum(w * (y * _log_sig(eta) + (1.0 - y) * _log_sig(-eta)))
            q = z.shape[1]
            return np.concatenate([info[np.triu_indices(q)], score, [ll]])

        sums = sums_of(pending, model_sums, lambda q: tri_width(q) + q + 1)
        for g in list(pending):
            st = state[g]
            q = specs[g].width()
            v = sums.get(g)
            if v is None:
                pending.discard(g)
                continue
            info = unpack_sym(v[:tri_width(q)], q)
            score = v[tri_width(q):tri_width(q) + q]
            ll = v[-1]
            if st["prev"] is not None and ll < st["loglik"] - 1e-10 * (1 + abs(st["loglik"])) and st["halvings"] < 30:
                # Overshoot: halve the step back towards the previous point.
                st["beta"] = 0.5 * (st["beta"] + st["prev"])
                st["halvings"] += 1
                continue
            st["halvings"] = 0
            st["loglik"], st["info"], st["score"] = ll, info, score
            if "unit" not in st:  # at the start, the information holds the mean squares of the columns
                st["unit"] = np.sqrt(np.maximum(np.diag(info), 0.0) / max(info[0, 0], 1e-300))
            step = st["step"] = scaled_solve(info, score)
            st["prev"] = st["beta"].copy()
            st["beta"] = st["beta"] + step
            if np.max(np.abs(step * st["unit"])) < tol * (1.0 + np.max(np.abs(st["beta"] * st["unit"]))):
                st["converged"] = True
                st["beta"] = st["prev"] + step
                pending.discard(g)
    if packed is not None:
        packed.unpersist()
    out = {}
    for g, st in state.items():
        out[g] = {"beta": st["beta"], "info": st.get("info"), "loglik": st["loglik"],
                  "converged": st["converged"], "separated": st["separated"]}
    return out


def _log_sig(z):
    # log(sigmoid(z)) computed stably.
    return -np.logaddexp(0.0, -z)


def looks_separated(fit: dict) -> bool:
    """Whether the likelihood has no finite maximum, or none was found."""
    return fit["separated"] or not fit["converged"] or not np.all(np.isfinite(fit["beta"]))


def wls_fit(df: DataFrame, group_col: str, specs: dict, y_col: str = "y", w_col: str = "w") -> dict:
    """Weighted least squares per group: {group: dict(beta, bread)} with bread = Z'WZ."""

    def fn(kv, c):
        g = kv[0]
        z = specs[g].build(c)
        y = c[y_col].astype(float)
        w = c[w_col].astype(float)
        q = z.shape[1]
        zw = z * w[:, None]
        return np.concatenate([(z.T @ zw)[np.triu_indices(q)], zw.T @ y])

    sums = collect_sums(df, [group_col], ["x", "treatment", y_col, w_col], fn)
    out = {}
    for (g,), v in sums.items():
        q = specs[g].width()
        bread = unpack_sym(v[:tri_width(q)], q)
        xty = v[tri_width(q):]
        beta = scaled_solve(bread, xty)
        out[g] = {"beta": beta, "bread": bread}
    return out


def cluster_meat(
    df: DataFrame,
    group_col: str,
    cluster_col: str,
    specs: dict,
    betas: dict,
    y_col: str,
    w_col: str,
    link: str = "identity",
) -> dict:
    """Sum over clusters of u_g u_g', u_g = sum in cluster of w * z * (y - mu).

    Cluster totals are pre-aggregated per partition before the shuffle, so a
    cluster holding a large share of the rows costs one partial row per
    partition, not one row per unit.
    """
    per_cluster = cluster_score_totals(df, group_col, cluster_col, specs, betas, y_col, w_col, link)

    def outer(kv, c):
        u = c["v"][:, :specs[kv[0]].width()]
        return (u.T @ u)[np.triu_indices(u.shape[1])]

    sums = collect_sums(per_cluster, [group_col], ["v"], outer, arrays=("v",))
    out = {}
    for (g,), v in sums.items():
        q = specs[g].width()
        out[g] = unpack_sym(v, q)
    return out


def cluster_variance(
    df: DataFrame, group_col: str, cluster_col: str, specs: dict, fits: dict, term: int, y_col: str, w_col: str,
    link: str = "identity",
) -> dict:
    """{group: cluster-robust variance of the coefficient at ``term``}, the same as in the full sandwich.

    It is the sum over clusters of the squared sum of their units' pulls on the coefficient, so a unit sends one number
    to its cluster instead of a vector.
    """
    rows = {g: np.linalg.inv(f["bread"])[term] for g, f in fits.items()}

    def pulls(c):
        out = np.zeros(len(c["x"]))
        for g, row in rows.items():
            m = c[group_col] == g
            if m.any():
                z = specs[g].build({"x": c["x"][m], "treatment": c["treatment"][m]})
                eta = z @ fits[g]["beta"]
                mu = eta if link == "identity" else _sigmoid(eta)
                out[m] = (z @ row) * c[w_col][m] * (c[y_col][m] - mu)
        return {"pull": out}

    each = map_rows(df, [group_col, cluster_col], [group_col, "x", "treatment", y_col, w_col], pulls, [T.StructField("pull", T.DoubleType())])
    teams = each.groupBy(group_col, cluster_col).agg(F.sum("pull").alias("pull"))
    return {r[0]: r[1] for r in teams.groupBy(group_col).agg(F.sum(F.col("pull") * F.col("pull"))).collect()}


def cluster_score_totals(
    df: DataFrame, group_col: str, cluster_col: str, specs: dict, betas: dict, y_col: str, w_col: str,
    link: str = "identity",
) -> DataFrame:
    """(group, cluster, v): per-cluster totals of w * z * (y - mu), summed on the map side.

    Within each Arrow batch the rows of a model group are sorted by cluster
    and reduced with one vectorised segment sum, so the cost does not depend
    on how many clusters a batch touches.
    """
    import pyarrow as pa

    from effectual.operators._moments import _arrow_type, _columns, cluster_sums

    src = df.select(group_col, cluster_col, "x", "treatment", y_col, w_col)
    gtype, ctype = src.schema[group_col].dataType, src.schema[cluster_col].dataType
    schema = T.StructType([T.StructField(group_col, gtype), T.StructField(cluster_col, ctype),
                           T.StructField("v", T.ArrayType(T.DoubleType(), False))])

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            c = _columns(b, ["x", "treatment", y_col, w_col], {"x"})
            grp = np.asarray(b.column(group_col).to_pylist(), dtype=object)
            clu = b.column(cluster_col).to_numpy(zero_copy_only=False)
            for g in dict.fromkeys(grp.tolist()):
                m = grp == g
                sub = {"x": c["x"][m] if c["x"].dtype != object else np.vstack(list(c["x"][m])),
                       "treatment": c["treatment"][m]}
                z = specs[g].build(sub)
                eta = z @ betas[g]
                mu = eta if link == "identity" else _sigmoid(eta)
                u = z * (c[w_col][m].astype(float) * (c[y_col][m].astype(float) - mu))[:, None]
                cl = clu[m]
                o = np.argsort(cl, kind="stable")
                cs = cl[o]
                starts = np.r_[0, np.nonzero(cs[1:] != cs[:-1])[0] + 1]
                sums = np.add.reduceat(u[o], starts, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g] * len(starts), type=_arrow_type(gtype)),
                     pa.array(cs[starts], type=_arrow_type(ctype)),
                     pa.array(sums.tolist(), type=pa.list_(pa.float64()))],
                    schema=pa.schema([(group_col, _arrow_type(gtype)), (cluster_col, _arrow_type(ctype)),
                                      pa.field("v", pa.list_(pa.float64()), nullable=False)]))

    return cluster_sums(src.mapInArrow(run, schema), [group_col, cluster_col], max(s.width() for s in specs.values()))


def sandwich(bread: np.ndarray, meat: np.ndarray) -> np.ndarray:
    inv = np.linalg.inv(bread)
    return inv @ meat @ inv
