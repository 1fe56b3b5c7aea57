"""Running revenue per category and hour from raw order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators.enrich import as_of_lookup
from riverbed.sources.topic import RECORD_ID, topic_records

REVENUE = "category_name STRING, hour_start TIMESTAMP, orders BIGINT, total DECIMAL(20,2), batch BIGINT"
_AMOUNT = r"^ *[0-9]+(\.[0-9]{1,2})? *\z"


def _parts() -> Column:
    return F.split("value", ",", -1)


def valid_order_line() -> Column:
    """Whether a record's value has three fields or more, the third an amount with up to two decimals."""
    return F.coalesce((F.size(_parts()) >= 3) & F.get(_parts(), F.lit(2)).rlike(_AMOUNT), F.lit(False))


def start_hourly_revenue(records: DataFrame, categories: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the number and the sum of orders per category name and hour.

    Each record counts once, under the name that its category has at the record's
    time.  The totals are Spark's state; a micro-batch appends those that it has
    changed, with its number.  A replayed one appends the same rows again.
    """
    lines = topic_records(records, "orders").dropDuplicates(RECORD_ID).where(valid_order_line())
    orders = lines.select("msg_ts", F.get(_parts(), F.lit(1)).alias("category_id"), F.trim(F.get(_parts(), F.lit(2))).try_cast("decimal(20,2)").alias("amount"))
    named = as_of_lookup(orders, categories, "category_id", "msg_ts", "category_id", "updated_at", "name", "category_name")
    totals = named.groupBy("category_name", F.window("msg_ts", "1 hour").alias("hour")).agg(
        F.count("*").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("total"))
    totals = totals.select("category_name", F.col("hour.start").alias("hour_start"), "orders", "total")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return (totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hourly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The newest totals of each category name and hour."""
    newest = F.max(F.struct("batch", "orders", "total")).alias("newest")
    return spark.read.schema(REVENUE).parquet(path).groupBy("category_name", "hour_start").agg(newest).select(
        "category_name", "hour_start", "newest.orders", "newest.total")


def start_order_quarantine(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the order lines that the revenue job leaves out, with their raw text, each record once."""
    bad = topic_records(records, "orders").dropDuplicates(RECORD_ID).where(~valid_order_line())
    return (bad.select("topic_partition", "msg_offset", "msg_ts", "value").writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
