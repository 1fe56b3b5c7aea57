"""The streaming event-time job with the per-record rule ends at exactly the
batch results: fired windows, late rows, and the multi-partition variant,
across micro-batches and a restart."""

import os

from riverbed.plans import tick_jobs
from riverbed.sources.tables import read_table_stream
from riverbed.streaming import tables
from riverbed.streaming.event_time import EventWindowJob, flush_at_end
from tests.helpers import assert_same_rows, spark_rows
from tests.streaming_helpers import stage_chunks


def _run(spark, data_dir, scratch, job):
    folder = os.path.join(scratch, "in")
    ckpt = os.path.join(scratch, "ckpt")
    src = os.path.join(data_dir, "word_ticks.parquet")
    stage_chunks(src, folder, "seq", chunks=5, first=0, last=2)
    job.start(read_table_stream(spark, folder, "word_ticks", 1), ckpt).awaitTermination()
    stage_chunks(src, folder, "seq", chunks=5, first=3, last=4)
    job.start(read_table_stream(spark, folder, "word_ticks", 1), ckpt).awaitTermination()
    flush_at_end(job, spark)


def test_late_data_job_equals_batch(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    job = EventWindowJob(*(os.path.join(scratch_dir, x) for x in ("result", "late", "state")))
    _run(spark, data_dir, scratch_dir, job)
    got = tables.read_batch_outputs(spark, job.result_path).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(tick_jobs.event_tumbling_late_data(spark, data_dir)), "windows")
    late = tables.read_batch_outputs(spark, job.late_path).select("seq", "word", "cnt", "ts_ms", "window_start_ms",
                                                    "watermark_ms")
    assert_same_rows(spark_rows(late), spark_rows(tick_jobs.late_rows_report(spark, data_dir)), "late")


def test_multi_partition_job_equals_batch(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    job = EventWindowJob(*(os.path.join(scratch_dir, x) for x in ("result", "late", "state")),
                         delay_ms=0, partition_col="partition_no", partitions=(0, 1, 2, 3))
    _run(spark, data_dir, scratch_dir, job)
    got = tables.read_batch_outputs(spark, job.result_path).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(tick_jobs.watermark_multi_partition(spark, data_dir)),
                     "multi")
