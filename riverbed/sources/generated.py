"""Generated and plain-text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def number_range(spark: SparkSession, start: int, end: int, step: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Integers ``start .. end-1`` generated in parallel, one range per partition."""
    return spark.range(start, end, step, partitions).withColumnRenamed("id", "value")


def prefixed_range(spark: SparkSession, prefix: str, count: int, partitions: int | None = None) -> DataFrame:
    """``prefix0 .. prefix<count-1>`` as text."""
    return spark.range(0, count, 1, partitions).select(
        F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line (column ``line``) with the file it
    came from."""
    return spark.read.text(path).select(F.col("value").alias("line"),
                                        F.col("_metadata.file_path").alias("source"))


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files dropped into ``folder`` as a stream of lines; each file
    is read once, when it first appears."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("value").alias("line"),
                                      F.col("_metadata.file_path").alias("source"))
