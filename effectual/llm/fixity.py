"""Fixity audit of archived records: two replicas are compared through Merkle trees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectual.llm.common import cut

SPAN = 1 << 20
FANOUT = 16


def record_hashes(records: DataFrame, file_col: str = "file", offset_col: str = "offset", data_col: str = "record") -> DataFrame:
    """``file``, ``offset`` and SHA-256 of each record; a null file, offset or record is hashed as such."""
    data = F.coalesce(F.col(data_col).cast("binary"), F.lit(b""))
    mark = F.when(F.col(data_col).isNull(), F.lit("null")).otherwise(F.sha2(data, 256))
    return records.select(F.col(file_col).cast("string").alias("file"), F.col(offset_col).cast("long").alias("offset"), mark.alias("hash"))


def _node(*order: str) -> Column:
    """Hash over the hashes of a node's children in their order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "hash"))), lambda x: F.concat_ws(":", *[x[o].cast("string") for o in order], x["hash"])), ","), 256)


def tree_levels(leaves: DataFrame, depth: int, span: int = SPAN, fanout: int = FANOUT) -> list[DataFrame]:
    """Nodes (``file``, ``range``, ``hash``) of every level, from ranges of ``span`` bytes up to one root per file.

    A node covers a fixed range of offsets, so equal ranges of two replicas have equal nodes whatever differs
    elsewhere, and a node has a bounded number of children however large its file is.
    """
    level = cut(leaves.withColumn("range", F.floor(F.col("offset") / span)).groupBy("file", "range").agg(_node("offset").alias("hash")))
    levels = [level]
    for _ in range(depth):
        level = (level.select("file", F.floor(F.col("range") / fanout).alias("up"), "range", "hash")
                 .groupBy("file", "up").agg(_node("range").alias("hash")).withColumnRenamed("up", "range"))
        levels.append(level)
    return levels


def audit(primary: DataFrame, replica: DataFrame, file_col: str = "file", offset_col: str = "offset", data_col: str = "record",
          span: int = SPAN, fanout: int = FANOUT) -> DataFrame:
    """Records in which two replicas of an archive differ.

    Each replica is read once: its records are hashed where they lie, and only hashes are shuffled.  Hashes are joined
    into a tree of offset ranges per file.  The roots are compared first, and from there only ranges below a mismatch,
    down to the records.  Returns ``file``, ``offset``, ``status`` (``corrupt``, ``missing`` from the replica or ``extra`` in
    it) and both hashes.  Records that share file and offset are compared as one set.  Null files and offsets are values
    like others.
    """
    sides = [cut(record_hashes(r, file_col, offset_col, data_col)) for r in (primary, replica)]
    last = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    depth, ranges = 0, last // span + 1
    while ranges > 1:
        ranges, depth = -(-ranges // fanout), depth + 1
    levels = [tree_levels(s, depth, span, fanout) for s in sides]
    wrong = None
    for a, b in zip(*(reversed(x) for x in levels), strict=True):
        wrong = _different(*(_below(x, wrong, F.floor(F.col("range") / fanout)) for x in (a, b)), "range")
    found = [_below(s, wrong, F.floor(F.col("offset") / span)).groupBy("file", "offset")
             .agg(F.array_join(F.array_sort(F.collect_list("hash")), ",").alias("hash")) for s in sides]
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("corrupt")
    return _different(*found, "offset").select("file", "offset", status.alias("status"), F.col("a").alias("primary_hash"), F.col("b").alias("replica_hash"))


def _below(rows: DataFrame, wrong: DataFrame | None, up: Column) -> DataFrame:
    """Rows whose parent is among the mismatches of the level above; all at the top."""
    if wrong is None:
        return rows
    parents = wrong.select(F.col("file").alias("__file"), F.col("range").alias("__range"))
    return rows.withColumn("__up", up).join(parents, F.col("file").eqNullSafe(F.col("__file")) & F.col("__up").eqNullSafe(F.col("__range")), "left_semi").drop("__up")


def _different(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Full comparison by file and ``key``: where the hashes differ, both of them as ``a`` and ``b``."""
    rows = reduce(DataFrame.union, [a.select("file", key, F.col("hash").alias("a"), F.lit(None).cast("string").alias("b")),
                                    b.select("file", key, F.lit(None).cast("string").alias("a"), F.col("hash").alias("b"))])
    return rows.groupBy("file", key).agg(F.max("a").alias("a"), F.max("b").alias("b")).where(~F.col("a").eqNullSafe(F.col("b")))
