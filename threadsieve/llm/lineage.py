"""Cutting a plan's lineage into the checkpoint folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadsieve.session import checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the session's checkpoint folder, so a lost executor loses nothing."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
