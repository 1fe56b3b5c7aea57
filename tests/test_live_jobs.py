"""Continuous jobs give the batch result however their input is cut, stopped and delivered again."""

import os
import random
import shutil

import pytest
from riverbed.streaming.keyed import FoldedByKey, kept_state, process_by_key, start_keyed

TABLE = lambda schema: lambda spark, path, _: spark.read.schema(schema).parquet(path)


def plain_sessions(rows, gap=10_000, delay=2000):
    """Sessions record by record, each with the times of all its records."""
    latest, still_open, done = None, {}, []
    for _, ts, word, cnt in sorted(set(rows)):
        now = None if latest is None else latest - delay
        latest = ts if latest is None else max(latest, ts)
        if word is None or cnt is None:
            continue
        closed = [s for s in still_open.get(word, []) if now is not None and now >= max(s[0]) + gap - 1]
        left = [s for s in still_open.get(word, []) if s not in closed]
        near = [s for s in left if any(abs(t - ts) <= gap for t in s[0])]
        if near or now is None or now < ts + gap - 1:
            left = [s for s in left if s not in near] + [(sum((s[0] for s in near), [ts]), sum((s[1] for s in near), cnt))]
        still_open[word] = left
        done += [(word, s) for s in closed]
    done += [(word, s) for word, left in still_open.items() for s in left]
    return sorted((word, min(times), max(times) + gap, len(times), total) for word, (times, total) in done)


def test_any_function_keeps_its_state_between_runs(spark, scratch_dir):
    def every_third(state, row):
        seen = (state[0] if state else 0) + 1
        return (seen,), [(row.k, row.n)] if seen % 3 == 0 else []

    def run(rows):
        spark.createDataFrame(rows, "k string, n long").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema("k string, n long").parquet(f"{scratch_dir}/in")
        job = FoldedByKey(every_third, "seen LONG", "k STRING, n LONG")
        start_keyed(process_by_key(stream, ["k"], "n", job), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        return {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}

    assert run([("a", 1), ("a", 2), (None, 1), ("b", 5)]) == set()
    assert run([("a", 2), ("a", 4), ("a", 3), (None, 7), (None, 8)]) == {("a", 3), (None, 8)}
    assert {tuple(r) for r in kept_state(spark, f"{scratch_dir}/checkpoint").collect()} == {("a", 4), (None, 3), ("b", 1)}
