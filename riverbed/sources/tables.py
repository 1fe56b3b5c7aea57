"""Declared schemas and readers for the workload's tables.

Every read states its schema, so a batch job and its streaming twin see the
same columns and types, and no job infers a schema at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of each input table.
SCHEMAS: dict[str, str] = {
    "word_ticks": "seq BIGINT, arrival_ts TIMESTAMP, partition_no INT, ts_ms BIGINT, word STRING, cnt INT",
    "text_lines": "line_id BIGINT, source STRING, arrival_ts TIMESTAMP, line STRING",
    "inbound_lines": ("topic STRING, topic_partition INT, msg_offset BIGINT, msg_key STRING, "
                      "msg_ts TIMESTAMP, value STRING"),
    "regional_sales": "sale_id BIGINT, arrival_ts TIMESTAMP, province STRING, city STRING, amount INT",
    "category_orders": ("seq BIGINT, arrival_ts TIMESTAMP, order_id STRING, category_id STRING, "
                        "amount STRING"),
    "categories": "category_id STRING, name STRING, updated_at TIMESTAMP",
    "kv_hash": "hash_name STRING, field STRING, value STRING, written_at TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of ``name``.

    New files dropped into the folder become new micro-batches; files already
    seen are never read again.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_as_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``data_dir``, a file or a folder, read as a stream."""
    # As a pattern, because a streaming source takes a single file only that way.
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)[:-1] + "[t]")
