"""Mixing sources to target weights: how many times each document enters the mix."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectual.llm.common import cut

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
GROUP_ROWS = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Target size of every source.

    ``sizes`` has one row per ``source`` with its ``source_size``; other columns
    stay.  Sources in code-point order, null last, take the weights in turn and share ``share``
    times the total.  No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight until none is above.  That end point is
    one common level times the weight, cut at the limit, and the level is the
    largest of those that follow from cutting the first k sources in the order
    in which a rising level reaches their limits.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    w = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(turn) - 1) % len(weights)))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.lit(share) * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    return (w.withColumn("level", level)
            .select(*sizes.columns,
                    F.least(F.lit(most) * F.col("source_size"), F.max("level").over(every) * F.col("weight")).alias("target")))


def settle(frac: np.ndarray, size: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int, float]:
    """Round fractions to 0 or 1 and keep the sum of fraction times size, by pivotal steps.

    The document left open meets the next one.  Words move from one to the
    other, in a direction drawn so that each keeps its expected fraction, until
    one of the two is at 0 or 1.  Returns the rounded values, the position of
    the document still open at the end (-1: none) and its fraction.
    """
    up = np.where(frac >= 1, 1, 0).astype(np.int64)
    at, p = -1, 0.0
    for j in np.nonzero((frac > 0) & (frac < 1))[0].tolist():
        q, b, u = float(frac[j]), float(size[j]), draws[j]
        if b == 0:  # nothing to balance
            up[j] = u < q
            continue
        if at < 0:
            at, p = j, q
            continue
        a = float(size[at])
        rise, fall = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if u * (rise + fall) < fall:  # the open one gains with probability fall / (rise + fall)
            done = rise == (1 - p) * a
            p, q = p + rise / a, q - rise / b
            ended = 1
        else:
            done = fall == p * a
            p, q = p - fall / a, q + fall / b
            ended = 0
        if done:
            up[at], at, p = ended, j, q
        else:
            up[j] = 1 - ended
        if p < 1e-12 or p > 1 - 1e-12:  # both came to an end at once
            up[at], at, p = round(p), -1, 0.0
    return up, at, p


def mix(docs: DataFrame, id_col: str, source_col: str, size: Column, weights: Sequence[float] = WEIGHTS,
        share: float = SHARE, most: float = MOST, group_rows: int = GROUP_ROWS, seed: int = 17) -> DataFrame:
    """Copies of every document in a mix whose sources come near their targets.

    Returns a row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of its source, see ``source_targets``) and
    ``copies``.  The expected number of copies is target over source size for
    each document of a source.  Its whole part is given to all; the fractions
    are rounded in dependence on each other, so that a source misses its target
    by less than one document.

    The rounding is a reduction tree: groups of about ``group_rows`` documents
    of a source are settled each in a task and leave at most one document open;
    the open ones are grouped and settled again until one is left.  A source of
    any size is thus spread over many small groups.  Groups and draws follow
    from hashes of the ids, so reruns agree however the rows are partitioned.

    Rows that repeat id, source and size are mixed as one unit and get the same
    number of copies.  Null ids and sources are values like others.  A document
    of size 0 counts for nothing, but is rounded too.  An empty table gives an
    empty result.
    """
    units = cut(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                            F.coalesce(size, F.lit(0)).cast("long").alias("size"))
                .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    sources = cut(units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                              F.count("*").alias("units")))
    largest = sources.agg(F.max("units")).first()[0] or 0
    targets = source_targets(sources, weights, share, most).alias("t")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (units.alias("u").join(targets, F.col("u.source").eqNullSafe(F.col("t.source")))
            .select("u.doc_id", "u.source", "size", "rows", "source_size", "target", "units",
                    F.floor(rate).alias("copies"), (rate - F.floor(rate)).alias("frac"),
                    F.xxhash64(F.lit(seed), "u.doc_id", "size").alias("draw")))
    parts, groups = [], ceil(largest / group_rows)
    while True:
        last = groups <= 1
        rows = cut(_settle_groups(rows, group_rows, last, seed))
        parts.append(rows if last else rows.where("frac = 0"))
        if last:
            break
        rows = rows.where("frac > 0").withColumn("units", F.ceil(F.col("units") / group_rows))
        groups = ceil(groups / group_rows)
    settled = parts[0]
    for p in parts[1:]:
        settled = settled.union(p)
    return settled.select(F.explode(F.array_repeat(F.struct("doc_id", "source", "size", "source_size", "target", "copies"),
                                                   F.col("rows").cast("int"))).alias("r")).select("r.*")


def _settle_groups(rows: DataFrame, group_rows: int, last: bool, seed: int) -> DataFrame:
    """One level of the tree; ``frac`` stays above 0 for the document that a group leaves open."""
    spread = F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.ceil(F.col("units") / group_rows)))

    def run(table: pa.Table) -> pa.Table:
        size = table["size"].to_numpy() * table["rows"].to_numpy()
        draw = table["draw"].to_numpy()
        # Large documents first: what is left open at the end is then small, and near-equal ones trade words.
        order = np.lexsort((draw, -size))
        frac = table["frac"].to_numpy()[order]
        rng = np.random.default_rng([seed, int(np.bitwise_xor.reduce(draw)) & 0xFFFFFFFF, len(draw)])
        draws = rng.random(len(order))
        up, at, p = settle(frac, size[order], draws)
        left = np.zeros(len(order))
        if at >= 0:
            if last:
                up[at] = rng.random() < p
            else:
                left[at] = p
        back = np.argsort(order)
        copies = table["copies"].to_numpy() + up[back]
        table = table.set_column(table.column_names.index("copies"), "copies", pa.array(copies, pa.int64()))
        return table.set_column(table.column_names.index("frac"), "frac", pa.array(left[back], pa.float64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.withColumn("part", spread).groupBy("source", "part")
            .applyInArrow(lambda t: run(t.drop_columns(["part"])), schema))
