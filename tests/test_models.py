"""Property tests against small record-at-a-time Python models: splitting,
running aggregates, count windows and the lateness rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions.text import split_fields, split_tokens
from riverbed.operators import count_windows, rolling
from riverbed.operators.scan import Bucketing

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
WS = " \t\n\x0b\x0c\r"


def model_tokens(line):
    if line == "":
        return [""]
    stripped = re.sub(f"[{WS}]+\\Z", "", line)
    if stripped == "":
        return []
    return re.split(f"[{WS}]+", stripped)


def model_fields(line):
    if line == "":
        return [""]
    stripped = re.sub(r",+\Z", "", line)
    return [] if stripped == "" else stripped.split(",")


line_chars = st.sampled_from(list("ab,ß é") + list(WS) + [" ", "\u0085"])


@SETTINGS
@given(st.lists(st.text(alphabet=line_chars, max_size=12), min_size=1, max_size=30))
def test_splitting_matches_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    got = df.select("i", split_tokens("line").alias("t"), split_fields("line").alias("f")).collect()
    for r in got:
        assert r.t == model_tokens(lines[r.i])
        assert r.f == model_fields(lines[r.i])


records = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 9)), min_size=1, max_size=60)


@SETTINGS
@given(records, st.integers(1, 7))
def test_running_aggregates_match_model(spark, rows, width):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    buckets = Bucketing(0, width)
    s = {r.seq: r.running_sum for r in rolling.rolling_sum(df, ["k"], "seq", "v", bucketing=buckets).collect()}
    m = {r.seq: r.m for r in rolling.rolling_extreme(df, ["k"], "seq", "v", [], "max", out="m",
                                                      bucketing=buckets).collect()}
    b = {r.seq: r.best_seq for r in rolling.rolling_extreme_by(df, ["k"], "seq", "v", [], "min",
                                                               bucketing=buckets).collect()}
    totals, best, low = {}, {}, {}
    for i, (k, v) in enumerate(rows):
        totals[k] = totals.get(k, 0) + v
        best[k] = max(best.get(k, v), v)
        if k not in low or v < rows[low[k]][1]:
            low[k] = i
        assert s[i] == totals[k] and m[i] == best[k] and b[i] == low[k]


@SETTINGS
@given(records, st.integers(1, 5), st.integers(1, 4))
def test_count_windows_match_model(spark, rows, size, width):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    got = {(r.k, r.window_no): r.total for r in count_windows.tumbling_count_windows(
        df, ["k"], "seq", "v", size, bucketing=Bucketing(0, width)).collect()}
    expected, buf = {}, {}
    for k, v in rows:
        buf.setdefault(k, []).append(v)
        if len(buf[k]) % size == 0:
            expected[(k, len(buf[k]) // size)] = sum(buf[k][-size:])
    assert got == expected
    slide = max(1, size // 2)
    flat = [v for _, v in rows]
    sliding = {r.window_no: (r.rows, r.total) for r in count_windows.sliding_count_windows(
        df, [], "seq", "v", size, slide, bucketing=Bucketing(0, width)).collect()}
    exp_sliding = {k: (len(flat[max(0, slide * k - size):slide * k]), sum(flat[max(0, slide * k - size):slide * k]))
                   for k in range(1, len(flat) // slide + 1)}
    assert sliding == exp_sliding


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(-2, 5)),
                min_size=1, max_size=50), st.integers(1, 6), st.sampled_from([True, False]))
def test_sessions_match_model(spark, rows, width_s, keyed):
    import datetime as dt

    from riverbed.operators import time_windows as tw

    base = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(k, base + dt.timedelta(seconds=t), c) for k, t, c in rows],
                               "k string, t timestamp, c int")
    keys = ["k"] if keyed else []
    got = tw.sessions(df, "t", 5, keys=keys, aggs=[F.count(F.lit(1)).alias("n"), F.sum("c").alias("total")],
                      bucketing=Bucketing(int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6),
                                          width_s * 1_000_000)).collect()
    got = sorted(((r.k if keyed else None), int((r.session_start - base).total_seconds()),
                  int((r.session_end - base).total_seconds()), r.n, r.total) for r in got)
    expected = []
    groups = {}
    for k, t, c in rows:
        groups.setdefault(k if keyed else None, []).append((t, c))
    for k, items in groups.items():
        items.sort()
        start, last, n, total = None, None, 0, 0
        for t, c in items:
            if start is not None and t - last > 5:
                expected.append((k, start, last + 5, n, total))
                start = None
            if start is None:
                start, n, total = t, 0, 0
            last, n, total = t, n + 1, total + c
        expected.append((k, start, last + 5, n, total))
    assert got == sorted(expected)
