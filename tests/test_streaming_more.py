"""More streaming forms: strict parsing, windows emitted when they close,
key-value upserts, hourly restatement and idle session timeouts."""

import datetime as dt
import os
import time

import pytest

from riverbed.plans import text_jobs, tick_jobs, topic_jobs
from riverbed.sources.tables import read_table_stream
from riverbed.streaming import jobs, tables
from tests.helpers import assert_same_rows, spark_rows
from tests.streaming_helpers import stage_chunks
from tests.test_sinks import FileHashStore, _read_store


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.001")


def test_numbers_quarantine_and_strict_mode(spark, src, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    stage_chunks(os.path.join(src, "inbound_lines.parquet"), folder, "msg_ts", chunks=2)
    out, bad = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad")
    jobs.start_numbers(read_table_stream(spark, folder, "inbound_lines", 1), out, bad,
                       os.path.join(scratch_dir, "ck")).awaitTermination()
    assert_same_rows(spark_rows(tables.read_batch_outputs(spark, out).drop("batch_id")),
                     spark_rows(topic_jobs.numbers_times_ten(spark, src)), "numbers")
    assert_same_rows(spark_rows(tables.read_batch_outputs(spark, bad).drop("batch_id")),
                     spark_rows(topic_jobs.numbers_quarantine(spark, src)), "quarantine")
    q = jobs.start_numbers(read_table_stream(spark, folder, "inbound_lines", 1), out + "2", bad + "2",
                           os.path.join(scratch_dir, "ck2"), strict=True)
    with pytest.raises(Exception):
        q.awaitTermination()


def test_arrival_windows_emitted_when_closed(spark, src, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage_chunks(os.path.join(src, "word_ticks.parquet"), folder, "arrival_ts", chunks=3)
    jobs.start_arrival_windows(read_table_stream(spark, folder, "word_ticks", 1), out,
                               os.path.join(scratch_dir, "ck")).awaitTermination()
    got = spark_rows(spark.read.parquet(out))
    full = {r[0]: r for r in spark_rows(tick_jobs.tumbling_global(spark, src))}
    assert got and len({r[0] for r in got}) == len(got)
    assert all(full[r[0]] == r for r in got)
    last_start = max(full)
    assert last_start not in {r[0] for r in got}  # the newest window has not closed yet


def test_kv_stream_upsert(spark, src, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    os.makedirs(store)
    folder = os.path.join(scratch_dir, "in")
    stage_chunks(os.path.join(src, "text_lines.parquet"), folder, "line_id", chunks=3)
    jobs.start_kv_word_count(read_table_stream(spark, folder, "text_lines", 1),
                             lambda: FileHashStore(store), os.path.join(scratch_dir, "ck")).awaitTermination()
    expected = {("word_totals", r.word): str(r.cnt) for r in text_jobs.streaming_word_count(spark, src).collect()}
    assert _read_store(store) == expected


def test_hourly_restatement(spark, src, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage_chunks(os.path.join(src, "word_ticks.parquet"), folder, "seq", chunks=3)
    jobs.start_event_time_totals(read_table_stream(spark, folder, "word_ticks", 1), out,
                                 os.path.join(scratch_dir, "ck")).awaitTermination()
    got = tables.read_latest(spark, out, jobs.HOURLY_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(tick_jobs.event_time_word_totals(spark, src)), "hourly")


def test_idle_session_closes_on_timeout(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [(1, t0, 0, 0, "a", 1), (2, t0 + dt.timedelta(seconds=1), 0, 0, "a", 2),
            (3, t0 + dt.timedelta(seconds=30), 0, 0, "a", 4)]
    spark.createDataFrame(rows, "seq long, arrival_ts timestamp, partition_no int, ts_ms long, word string, "
                                "cnt int").coalesce(1).write.parquet(os.path.join(folder, "b0"))
    out = os.path.join(scratch_dir, "out")
    stream = read_table_stream(spark, os.path.join(folder, "*"), "word_ticks")
    q = jobs.start_session_keyed(stream, out, os.path.join(scratch_dir, "ck"), gap_s=2,
                                 trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 60
        got = []
        while time.time() < deadline:
            time.sleep(2)
            try:
                got = spark.read.parquet(out).collect()
            except Exception:
                got = []
            if len(got) >= 2:
                break
    finally:
        q.stop()
    sessions = sorted((r.rows, r.total) for r in got)
    assert sessions == [(1, 4), (2, 3)]


def test_two_level_running_totals_stream(spark, src, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ck")
    path = os.path.join(src, "regional_sales.parquet")
    stage_chunks(path, folder, "sale_id", chunks=4, first=0, last=1)
    jobs.start_two_level_running_totals(read_table_stream(spark, folder, "regional_sales", 1), out,
                                        ckpt).awaitTermination()
    stage_chunks(path, folder, "sale_id", chunks=4, first=2, last=3)
    jobs.start_two_level_running_totals(read_table_stream(spark, folder, "regional_sales", 1), out,
                                        ckpt).awaitTermination()
    from riverbed.plans import sales_jobs
    got = tables.read_batch_outputs(spark, out).drop("batch_id")
    assert_same_rows(spark_rows(got), spark_rows(sales_jobs.totals_two_level_running(spark, src)), "two-level")


def test_heavy_hitters_stream(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    folder, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    stage_chunks(os.path.join(data_dir, "word_ticks.parquet"), folder, "seq", chunks=3)
    jobs.start_heavy_hitters(read_table_stream(spark, folder, "word_ticks", 1), state,
                             os.path.join(scratch_dir, "ck"), k=200).awaitTermination()
    got = {r.word: r.est_rows for r in jobs.read_heavy_hitters(spark, state).collect()}
    exact = {r.word: r.n for r in spark.read.parquet(os.path.join(data_dir, "word_ticks.parquet"))
             .where("word IS NOT NULL").groupBy("word").count().withColumnRenamed("count", "n").collect()}
    n = sum(exact.values())
    for w, f in exact.items():
        if f >= 0.01 * n:
            assert w in got
        if f < 0.005 * n:
            assert w not in got
    for w, e in got.items():
        assert abs(e - exact[w]) <= 0.001 * n or abs(e - exact[w]) <= n / 201


def test_hourly_distinct_words_stream(spark, src, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage_chunks(os.path.join(src, "text_lines.parquet"), folder, "arrival_ts", chunks=4)
    jobs.start_hourly_distinct_words(read_table_stream(spark, folder, "text_lines", 1), out,
                                     os.path.join(scratch_dir, "ck")).awaitTermination()
    got = spark_rows(spark.read.parquet(out))
    full = {r[0]: r for r in spark_rows(text_jobs.approx_distinct_words_hourly(spark, src))}
    assert got and all(full[r[0]] == r for r in got)
    assert len({r[0] for r in got}) == len(got)
