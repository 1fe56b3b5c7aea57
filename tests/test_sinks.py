"""Sinks: text folders, relational tables, key-value hashes and the
per-partition print writer."""

import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from riverbed.plans import text_jobs, topic_jobs
from riverbed.sources.tables import read_table, read_table_stream
from riverbed.streaming import jobs
from riverbed.streaming.sinks import (HashStore, PrefixPrintWriter, to_topic_records, upsert_hash_fields,
                                      write_hash_partitions, write_jdbc_batch, write_text_files)
from tests.streaming_helpers import stage_chunks

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, SCALE)


def test_text_folder_has_three_files(spark, src, scratch_dir):
    out = os.path.join(scratch_dir, "text")
    rows = text_jobs.text_sink_upper(spark, src)
    write_text_files(rows, "line_upper", out, files=3)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 3
    written = []
    for p in parts:
        with open(p, encoding="utf-8", newline="\n") as fh:
            written += fh.read().split("\n")[:-1]
    expected = [r.line_upper for r in rows.collect()]
    # Lines holding a line break are split by the text format; compare the joined text.
    assert sorted("\n".join(written).split("\n")) == sorted("\n".join(expected).split("\n"))


def test_topic_records_have_no_key(spark, src):
    recs = to_topic_records(text_jobs.topic_filter_forward(spark, src), "value").collect()
    assert all(r.key is None for r in recs)
    assert not any(r.value.startswith("error") for r in recs)


DERBY_URL = "jdbc:derby:memory:orders_{};create=true"


def test_jdbc_batches_never_duplicate(spark, src, scratch_dir):
    url = DERBY_URL.format(os.path.basename(scratch_dir).replace("-", "_"))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = topic_jobs.relational_order_sink(spark, src)
    write_jdbc_batch(rows, url, "order_tb", batch_id=0, properties=props)
    write_jdbc_batch(rows, url, "order_tb", batch_id=0, properties=props)  # replay of batch 0
    back = spark.read.jdbc(url, "order_tb", properties=props)
    assert back.count() == rows.count()
    assert sorted((r.ORDER_ID if hasattr(r, "ORDER_ID") else r.order_id) for r in back.collect()) == \
        sorted(r.order_id for r in rows.collect())


def test_replay_finds_a_table_with_a_lower_case_name(spark, scratch_dir):
    url = DERBY_URL.format("l" + os.path.basename(scratch_dir).replace("-", "_"))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.range(5).withColumnRenamed("id", "order_id")
    for _ in range(2):
        write_jdbc_batch(rows, url, '"order_low"', batch_id=0, properties=props)
    assert spark.read.jdbc(url, '"order_low"', properties=props).count() == 5


def test_relational_stream_sink(spark, src, scratch_dir):
    url = DERBY_URL.format("s" + os.path.basename(scratch_dir).replace("-", "_"))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    folder = os.path.join(scratch_dir, "in")
    stage_chunks(os.path.join(src, "inbound_lines.parquet"), folder, "msg_ts", chunks=3)
    q = jobs.start_relational_order_sink(read_table_stream(spark, folder, "inbound_lines", 1), url,
                                         "order_tb", os.path.join(scratch_dir, "bad"),
                                         os.path.join(scratch_dir, "ckpt"), props)
    q.awaitTermination()
    back = spark.read.jdbc(url, "order_tb", properties=props).drop("batch_id")
    expected = topic_jobs.relational_order_sink(spark, src)
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0


class FileHashStore(HashStore):
    """Stand-in key-value store: every write appends JSON lines to a file, and
    reading replays them, so the last write per field wins."""

    def __init__(self, folder):
        self.folder = folder
        self.fh = open(os.path.join(folder, f"w-{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

    def hset_many(self, hash_name, mapping):
        for k, v in mapping.items():
            self.fh.write(json.dumps([time.time_ns(), hash_name, k, v]) + "\n")

    def close(self):
        self.fh.close()


def _read_store(folder):
    writes = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p, encoding="utf-8") as fh:
            writes += [json.loads(line) for line in fh]
    out = {}
    for _, h, k, v in sorted(writes, key=lambda w: w[0]):
        out[(h, k)] = v
    return out


def test_kv_upsert_is_replay_safe(spark, src, scratch_dir):
    store_dir = os.path.join(scratch_dir, "store")
    os.makedirs(store_dir)
    counts = text_jobs.streaming_word_count(spark, src).select(
        F.col("word").alias("field"), F.col("cnt").cast("string").alias("value"))
    for _ in range(2):  # the same batch written twice leaves the same store
        write_hash_partitions(counts, "word_totals", lambda: FileHashStore(store_dir))
    written = _read_store(store_dir)
    expected = {("word_totals", r.field): r.value for r in counts.collect()}
    assert written == expected
    before = read_table(spark, src, "kv_hash").select("hash_name", "field", "value")
    after = {(r.hash_name, r.field): r.value for r in upsert_hash_fields(before, counts, "word_totals").collect()}
    for r in before.collect():
        key = (r.hash_name, r.field)
        assert after[key] == expected.get(key, r.value)


def test_print_writer_prefixes_partition(spark, src, scratch_dir):
    out_dir = os.path.join(scratch_dir, "printed")
    os.makedirs(out_dir)

    def emitter(partition_id, epoch_id):
        fh = open(os.path.join(out_dir, f"p{partition_id}-e{epoch_id}.txt"), "a", encoding="utf-8")

        def emit(line):
            fh.write(json.dumps(line) + "\n")
        emit.close = fh.close
        return emit

    folder = os.path.join(scratch_dir, "in")
    stage_chunks(os.path.join(src, "text_lines.parquet"), folder, "line_id", chunks=2)
    q = (read_table_stream(spark, folder, "text_lines").repartition(3).writeStream
         .foreach(PrefixPrintWriter(emitter)).option("checkpointLocation", os.path.join(scratch_dir, "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    printed = []
    for p in glob.glob(os.path.join(out_dir, "*.txt")):
        pid = int(os.path.basename(p)[1:].split("-")[0])
        with open(p, encoding="utf-8") as fh:
            for line in fh:
                text = json.loads(line)
                prefix, rest = text.split(" > ", 1)
                assert int(prefix) == pid
                printed.append(rest)
    lines = [r.line.upper() for r in read_table(spark, src, "text_lines").collect()]
    assert sorted(printed) == sorted(lines)
