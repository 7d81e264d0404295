"""Helpers for small, model-sized result frames."""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_frame(df: DataFrame) -> DataFrame:
    """Compute a small result (a few rows per outcome or term) and hold it as one local partition.

    Results of model fits are materialised this way before the persisted unit
    frames they came from are released; one partition keeps later joins of
    such rows from fanning out into many tiny tasks.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema).coalesce(1)
