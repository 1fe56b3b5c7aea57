"""Streaming dimension enrichment and the topic-to-windows job.

``start_lookup_enrichment`` re-reads the dimension for every micro-batch
(for example with ``spark.read.jdbc``), so a version added while the stream
runs is seen by the next batch.  ``start_snapshot_enrichment`` freezes the
dimension once, stores the snapshot beside the checkpoint, and joins every
batch against that stored copy, also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.time import utc_instant
from riverbed.operators import enrich
from riverbed.plans.order_jobs import ORDER_OUT, enrich_orders_as_of
from riverbed.plans.topic_jobs import parse_ticks
from riverbed.sources.topic import RECORD_ID, topic_records
from riverbed.streaming import tables
from riverbed.streaming.event_time import EventWindowJob


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    tables.write_batch_output(df, path, batch_id)


def start_lookup_enrichment(orders: DataFrame, load_dimension: Callable[[], DataFrame], out_path: str,
                            checkpoint: str, time_col: str = "arrival_ts",
                            trigger: dict | None = None) -> StreamingQuery:
    """Each order with the category name valid at its arrival, reading the
    dimension afresh for every micro-batch; exactly one output per order."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = enrich_orders_as_of(batch, load_dimension(), time_col)
        _write_batch(out.select(*ORDER_OUT), out_path, batch_id)

    writer = orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


SNAPSHOT_SCHEMA = "_dk STRING, _dname STRING"


def start_snapshot_enrichment(orders: DataFrame, dimension: DataFrame, as_of: str, out_path: str,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each order with the category name from one snapshot of the dimension
    (latest versions at ``as_of``), taken when the job first starts."""
    spark = orders.sparkSession
    snap_path = checkpoint.rstrip("/") + "-dimension"
    if not tables.snapshot_ids(spark, snap_path):
        snap = enrich.latest_versions(dimension, "category_id", "updated_at", "name",
                                      as_of=utc_instant(as_of), count_as=None)
        tables.write_snapshot(snap.select(F.col("category_id").alias("_dk"), F.col("name").alias("_dname")),
                              snap_path, 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        snap = tables.read_latest(spark, snap_path, SNAPSHOT_SCHEMA)
        joined = batch.join(snap, batch["category_id"] == snap["_dk"], "left").select(
            *batch.columns, F.coalesce(F.col("_dname"), F.lit(enrich.MISSING)).alias("category_name"))
        out = joined.withColumn("out_line", enrich.join_text(
            ["order_id", "category_id", "amount", "category_name"]))
        _write_batch(out.select(*ORDER_OUT), out_path, batch_id)

    writer = orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_topic_order_enrichment(records: DataFrame, load_dimension: Callable[[], DataFrame],
                                 out_path: str, quarantine_path: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Raw order lines from the topic: each record once, lines with fewer than
    three fields quarantined, the rest enriched with the name valid at the
    record's time and written as one joined line."""
    distinct = topic_records(records, "orders").dropDuplicates(RECORD_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = F.split(F.col("value"), ",", -1)
        ok = F.coalesce(F.col("value").isNotNull() & (F.size(parts) >= 3), F.lit(False))
        parsed = batch.where(ok).select(
            "topic_partition", "msg_offset", "msg_ts", F.get(parts, 0).alias("order_id"),
            F.get(parts, 1).alias("category_id"), F.get(parts, 2).alias("amount"))
        out = enrich_orders_as_of(parsed, load_dimension(), time_col="msg_ts")
        _write_batch(out.select("topic_partition", "msg_offset", "out_line"), out_path, batch_id)
        _write_batch(batch.where(~ok).select("topic_partition", "msg_offset", "value"), quarantine_path, batch_id)

    writer = distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_topic_event_windows(records: DataFrame, job: EventWindowJob, quarantine_path: str,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raw ``ts_ms,word,count`` lines to fired event-time windows: each record
    once, bad lines quarantined, the per-record watermark over arrival order
    (msg_ts, topic_partition, msg_offset)."""
    distinct = topic_records(records, "ticks").dropDuplicates(RECORD_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_ticks(batch)
        _write_batch(bad, quarantine_path, batch_id)
        job.process(good, batch_id)

    writer = distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


