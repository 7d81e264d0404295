"""Finding the storage that a session's machines share."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints and persistent tables live under it, so they survive
    the loss of any executor.  The folder must be configured by whoever runs
    the session; nothing here falls back to a machine-local path.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    return d.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder from now on.

    What it was computed from can then be released, and a lost executor costs no fitted model.  A session without
    such a folder holds the rows in its cache instead.
    """
    spark = df.sparkSession
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)):
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()
