"""Streaming jobs end at the same tables as their batch forms, across
several micro-batches and a stop and restart from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from riverbed.plans import order_jobs, text_jobs, tick_jobs, topic_jobs
from riverbed.sources.tables import read_table_stream
from riverbed.streaming import jobs, tables
from tests.helpers import assert_same_rows, spark_rows
from tests.streaming_helpers import stage_chunks

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, SCALE)


def _run_in_two_parts(spark, src, scratch, table, order, start):
    """Stage half the chunks, run to completion, stop; stage the rest and
    restart on the same checkpoint."""
    folder = os.path.join(scratch, "in")
    stage_chunks(os.path.join(src, f"{table}.parquet"), folder, order, chunks=4, first=0, last=1)
    stream = read_table_stream(spark, folder, table, max_files_per_trigger=1)
    q = start(stream)
    q.awaitTermination()
    stage_chunks(os.path.join(src, f"{table}.parquet"), folder, order, chunks=4, first=2, last=3)
    q = start(read_table_stream(spark, folder, table, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None


def test_word_count_stream_equals_batch(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "text_lines", "line_id",
                      lambda s: jobs.start_word_count(s, out, ckpt))
    assert len(tables.snapshot_ids(spark, out)) >= 3
    assert_same_rows(spark_rows(jobs.read_word_counts(spark, out)),
                     spark_rows(text_jobs.streaming_word_count(spark, src)), "word count")


def test_exactly_once_word_count(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "text_lines", "arrival_ts",
                      lambda s: jobs.start_word_count(s, out, ckpt, dedupe_by="line_id"))
    assert_same_rows(spark_rows(jobs.read_word_counts(spark, out)),
                     spark_rows(text_jobs.word_count_exactly_once(spark, src)), "exactly once")


def test_rolling_sum_state(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "word_ticks", "seq",
                      lambda s: jobs.start_rolling_sum(s, out, ckpt))
    got = spark.read.parquet(out).select("seq", "word", "cnt", "running_sum")
    assert_same_rows(spark_rows(got), spark_rows(tick_jobs.rolling_sum_keyed(spark, src)), "rolling")


def test_count_window_state(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "word_ticks", "seq",
                      lambda s: jobs.start_count_window_keyed(s, out, ckpt))
    got = spark.read.parquet(out).select("word", "window_no", "total")
    assert_same_rows(spark_rows(got), spark_rows(tick_jobs.count_window_keyed(spark, src)), "count win")


def test_ticks_ingest_each_record_once(spark, src, scratch_dir):
    out, bad, ckpt = (os.path.join(scratch_dir, x) for x in ("out", "bad", "ckpt"))
    _run_in_two_parts(spark, src, scratch_dir, "inbound_lines", "msg_ts",
                      lambda s: jobs.start_ticks_ingest(s, out, bad, ckpt))
    got = tables.read_batch_outputs(spark, out).select("topic_partition", "msg_offset", "ts_ms", "word", "cnt",
                                         "event_date")
    assert_same_rows(spark_rows(got), spark_rows(topic_jobs.ticks_ingest_table(spark, src)), "ingest")
    bad_rows = tables.read_batch_outputs(spark, bad).select("topic_partition", "msg_offset").distinct().count()
    assert bad_rows == topic_jobs.tick_quarantine(spark, src).select(
        "topic_partition", "msg_offset").distinct().count()


def test_order_upsert(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "category_orders", "seq",
                      lambda s: jobs.start_order_upsert(s, out, ckpt))
    got = tables.read_latest(spark, out, jobs.ORDER_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(order_jobs.order_upsert_latest(spark, src)), "upsert")


def test_topic_upper_dedupes_across_restart(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "inbound_lines", "msg_ts",
                      lambda s: jobs.start_topic_upper(s, out, ckpt))
    got = spark.read.parquet(out)
    assert_same_rows(spark_rows(got), spark_rows(topic_jobs.topic_lines_upper(spark, src)), "upper")


def test_event_windows_fire_once(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "word_ticks", "seq",
                      lambda s: jobs.start_event_windows(s, out, ckpt))
    got = spark.read.parquet(out).collect()
    keys = [(r.word, r.window_start) for r in got]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    ticks = spark.read.parquet(os.path.join(src, "word_ticks.parquet")).where("word IS NOT NULL AND cnt IS NOT NULL")
    full = {(r.word, r.ws): r.total for r in ticks.groupBy(
        "word", F.window(F.timestamp_millis("ts_ms"), "5 seconds").start.alias("ws")).agg(
        F.sum("cnt").alias("total")).collect()}
    assert set(keys) <= set(full)
    same = sum(1 for r in got if full[(r.word, r.window_start)] == r.total)
    assert same >= 0.9 * len(got)


def test_exactly_once_with_bounded_state(spark, src, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, src, scratch_dir, "text_lines", "arrival_ts",
                      lambda s: jobs.start_word_count(s, out, ckpt, dedupe_by="line_id",
                                                      redelivery_window="30 days"))
    assert_same_rows(spark_rows(jobs.read_word_counts(spark, out)),
                     spark_rows(text_jobs.word_count_exactly_once(spark, src)), "exactly once, bounded")
