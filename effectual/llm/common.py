"""Reading tables, cutting lineage and counting words, shared by the corpus jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all its machines share.

    A session without ``spark.checkpoint.dir`` (a local test) gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="effectual-"))
    return context.getCheckpointDir().rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there from now on.

    The copy survives the loss of any executor.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """The states that ``step(state, item)`` goes through over an array, from ``start`` on.

    Arrays can only grow by copying, so states are gathered in blocks and the blocks joined at the end: the work
    stays close to the number of items.
    """
    def extended(acc: Column, item: Column) -> Column:
        return given(step(acc["state"], item), lambda s: F.struct(s.alias("state"), F.concat(acc["out"], F.array(s)).alias("out")))

    def fresh(state: Column, out: Column) -> Column:
        return F.struct(state.alias("state"), F.filter(F.array(out), lambda x: F.lit(False)).alias("out"))

    def joined(acc: Column, items: Column) -> Column:
        return given(F.aggregate(items, fresh(acc["state"], start), extended),
                     lambda r: F.struct(r["state"].alias("state"), F.concat(acc["out"], F.array(r["out"])).alias("out")))

    return F.flatten(F.aggregate(blocks_of(items, block), fresh(start, F.array(start)), joined, lambda acc: acc["out"]))


def blocks_of(items: Column, block: int) -> Column:
    """An array cut into arrays of ``block`` items."""
    def cut_up(items: Column) -> Column:
        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(block))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(items, i, block))

    return given(items, cut_up)
