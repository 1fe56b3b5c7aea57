"""User-function helpers, map functions, generated and text sources, and the
custom partition-by-partition topic source."""

import os

import pandas as pd
from pyspark.sql import functions as F

from riverbed.functions.maps import get_or_default, has_key, key_list, pair_with_one, record_uuid
from riverbed.operators import partitioning, udfs
from riverbed.sources import generated, recorded_topic
from riverbed.sources.tables import read_table
from tests.helpers import duck


def test_vectorized_udf_in_select_where_and_group(spark):
    df = generated.number_range(spark, 0, 100, partitions=4)
    times_ten = udfs.vectorized(lambda s: s * 10, "long")
    is_even = udfs.vectorized(lambda s: s % 2 == 0, "boolean")
    bucket = udfs.vectorized(lambda s: s // 50, "long")
    out = df.where(is_even("value")).groupBy(bucket("value").alias("b")).agg(F.sum(times_ten("value")).alias("t"))
    assert sorted((r.b, r.t) for r in out.collect()) == [(0, 6000), (1, 18500)]


def test_resource_opened_once_per_task(spark, scratch_dir):
    opened = os.path.join(scratch_dir, "opened")
    os.makedirs(opened)

    def open_resource():
        path = os.path.join(opened, f"r{os.getpid()}-{id(object())}")
        open(path, "w").close()
        return {"factor": 3}

    df = generated.number_range(spark, 0, 40, partitions=4)
    out = udfs.map_partitions_with_resource(df, open_resource,
                                            lambda r, b: pd.DataFrame({"v": b["value"] * r["factor"]}),
                                            "v long")
    assert sorted(r.v for r in out.collect()) == [3 * i for i in range(40)]
    assert len(os.listdir(opened)) == 4


class SplitWords:
    def eval(self, line: str):
        for i, w in enumerate(line.split(" ")):
            yield i, w


def test_table_function_one_row_to_many(spark):
    split = udfs.table_function(SplitWords, "pos int, word string")
    rows = split(F.lit("a b c")).collect()
    assert [(r.pos, r.word) for r in rows] == [(0, "a"), (1, "b"), (2, "c")]


def test_grouped_fold_and_batch_transform(spark):
    df = spark.createDataFrame([("a", 3), ("a", 5), ("b", 1)], "k string, v int")
    out = udfs.grouped_fold(df, ["k"], "v", lambda s: int(s.sum()), "long")
    assert sorted((r.k, r.acc) for r in out.collect()) == [("a", 8), ("b", 1)]
    up = udfs.transform_batches(df, lambda b: b.assign(k=b["k"].str.upper()), "k string, v int")
    assert sorted(r.k for r in up.collect()) == ["A", "A", "B"]


def test_map_functions(spark):
    df = spark.createDataFrame([({"x": 1},)], "m map<string,int>")
    r = df.select(get_or_default("m", "x", 0).alias("a"), get_or_default("m", "y", 0).alias("b"),
                  has_key("m", "x").alias("c"), key_list("m").alias("d"), record_uuid().alias("u"),
                  *pair_with_one(F.lit("w"))).first()
    assert (r.a, r.b, r.c, r.d, r.one) == (1, 0, True, ["x"], 1) and len(r.u) == 36


def test_trace_exchange(spark, data_root):
    ticks = read_table(spark, os.path.join(data_root, "sf0.001"), "word_ticks")
    traced = partitioning.trace_exchange(ticks, lambda d: d.repartition(4, "word")).collect()
    placed = {}
    for r in traced:
        assert placed.setdefault(r.word, r.partition_after) == r.partition_after


def test_sequences_and_text_lines(spark, scratch_dir):
    assert [r.value for r in generated.prefixed_range(spark, "no.", 3).collect()] == ["no.0", "no.1", "no.2"]
    path = os.path.join(scratch_dir, "a.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\n2\n\n")
    lines = generated.read_lines(spark, path).collect()
    assert [r.line for r in lines] == ["1", "2", ""]


def test_recorded_topic_source(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    recorded_topic.register(spark)
    path = os.path.join(data_dir, "inbound_lines.parquet")
    df = spark.read.format("recorded_topic").option("path", path).option("topic", "ticks").load()
    expected = duck(data_dir).execute("select count(*), count(distinct topic_partition) from inbound_lines "
                                      "where topic = 'ticks'").fetchall()[0]
    assert df.count() == expected[0]
    assert df.rdd.getNumPartitions() == expected[1]
    out = os.path.join(scratch_dir, "out")
    q = (spark.readStream.format("recorded_topic").option("path", path).option("topic", "ticks").load()
         .writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(once=True).start())
    q.awaitTermination()
    assert spark.read.parquet(out).count() == expected[0]
