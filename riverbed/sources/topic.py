"""Message-topic records.

A recorded topic is a table of ``(topic, topic_partition, msg_offset,
msg_key, msg_ts, value)`` rows; a live topic is read from Kafka into the same
shape.  ``(topic, topic_partition, msg_offset)`` names a record, so a
redelivered record is recognised by that triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "topic_partition", "msg_offset"]


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, every delivery."""
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once: redeliveries of a (topic, partition, offset) dropped.

    Redeliveries are exact copies, so any copy may stand for the record.
    """
    return records.dropDuplicates(RECORD_ID)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Live topic as records of the recorded-topic shape.

    Offsets consumed are kept in the streaming query's checkpoint, so a
    restarted query resumes where it stopped.  Needs the Kafka connector on
    the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )
