"""Streaming enrichment sees dimension changes (lookup) or ignores them
(snapshot), and the topic jobs end at the batch results."""

import os

from pyspark.sql import functions as F

from riverbed.plans import order_jobs, topic_jobs
from riverbed.sources.tables import read_table, read_table_stream
from riverbed.streaming.enrichment import (start_lookup_enrichment, start_snapshot_enrichment,
                                           start_topic_event_windows, start_topic_order_enrichment)
from riverbed.streaming import tables
from riverbed.streaming.event_time import EventWindowJob, flush_at_end
from tests.helpers import assert_same_rows, spark_rows
from tests.streaming_helpers import stage_chunks

PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby(scratch):
    return f"jdbc:derby:memory:dim_{os.path.basename(scratch).replace('-', '_')};create=true"


def test_lookup_sees_versions_added_while_running(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    url = _derby(scratch_dir)
    folder, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    src = os.path.join(data_dir, "category_orders.parquet")
    stage_chunks(src, folder, "seq", chunks=4, first=0, last=1)
    cutoff = spark.read.parquet(folder).agg(F.max("arrival_ts")).first()[0]
    dim = read_table(spark, data_dir, "categories")
    dim.where(F.col("updated_at") <= F.lit(cutoff)).write.jdbc(url, "categories", "overwrite", PROPS)

    def load():
        return spark.read.jdbc(url, "categories", properties=PROPS)

    start_lookup_enrichment(read_table_stream(spark, folder, "category_orders", 1), load, out,
                            ckpt).awaitTermination()
    dim.where(F.col("updated_at") > F.lit(cutoff)).write.jdbc(url, "categories", "append", PROPS)
    stage_chunks(src, folder, "seq", chunks=4, first=2, last=3)
    start_lookup_enrichment(read_table_stream(spark, folder, "category_orders", 1), load, out,
                            ckpt).awaitTermination()
    got = tables.read_batch_outputs(spark, out).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(order_jobs.category_enrich_lookup(spark, data_dir)), "lookup")


def test_snapshot_ignores_later_changes(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    folder, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    src = os.path.join(data_dir, "category_orders.parquet")
    stage_chunks(src, folder, "seq", chunks=2, first=0, last=0)
    dim = read_table(spark, data_dir, "categories")
    start_snapshot_enrichment(read_table_stream(spark, folder, "category_orders", 1), dim,
                              order_jobs.SNAPSHOT_START, out, ckpt).awaitTermination()
    renamed = dim.withColumn("name", F.lit("renamed later"))
    stage_chunks(src, folder, "seq", chunks=2, first=1, last=1)
    start_snapshot_enrichment(read_table_stream(spark, folder, "category_orders", 1), renamed,
                              order_jobs.SNAPSHOT_START, out, ckpt).awaitTermination()
    got = tables.read_batch_outputs(spark, out).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(order_jobs.category_enrich_snapshot(spark, data_dir)),
                     "snapshot")


def test_topic_jobs_equal_batch(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch_dir, "in")
    stage_chunks(os.path.join(data_dir, "inbound_lines.parquet"), folder, "msg_ts", chunks=3)

    def load():
        return read_table(spark, data_dir, "categories")

    out, bad, ckpt = (os.path.join(scratch_dir, x) for x in ("orders", "orders_bad", "orders_ckpt"))
    start_topic_order_enrichment(read_table_stream(spark, folder, "inbound_lines", 1), load, out, bad,
                                 ckpt).awaitTermination()
    got = tables.read_batch_outputs(spark, out).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(topic_jobs.orders_topic_enrich(spark, data_dir)), "orders")

    job = EventWindowJob(*(os.path.join(scratch_dir, x) for x in ("win", "late", "state")),
                         order="msg_ts", tiebreak=("topic_partition", "msg_offset"))
    start_topic_event_windows(read_table_stream(spark, folder, "inbound_lines", 1), job,
                              os.path.join(scratch_dir, "ticks_bad"),
                              os.path.join(scratch_dir, "ticks_ckpt")).awaitTermination()
    flush_at_end(job, spark)
    got = tables.read_batch_outputs(spark, job.result_path).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(topic_jobs.event_window_job_from_lines(spark, data_dir)),
                     "windows")
