"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not used before, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later readers neither recompute the plan nor depend on an executor that
    may be lost meanwhile.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
