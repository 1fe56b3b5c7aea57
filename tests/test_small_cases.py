"""Small hand-built inputs with known answers: splitting rules, rolling
aggregates, count windows, clock windows, sessions, lateness and lookups."""

import datetime as dt

from pyspark.sql import functions as F

from riverbed.functions.text import split_fields, split_tokens
from riverbed.operators import count_windows, enrich, partitioning, rolling, text
from riverbed.operators import time_windows as tw
from riverbed.operators.iterate import countdown, iterate_until


def _lines(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


def test_whitespace_tokens(spark):
    rows = ["a b a", "  lead", "trail \t\x0b ", "", " \t ", "x ", "one"]
    df = _lines(spark, rows).select("line_id", split_tokens("line").alias("t"))
    got = {r.line_id: r.t for r in df.collect()}
    assert got == {0: ["a", "b", "a"], 1: ["", "lead"], 2: ["trail"], 3: [""], 4: [],
                   5: ["x "], 6: ["one"]}


def test_comma_fields(spark):
    rows = ["a,b,,", ",a", "a,,b", ",,", "", " x , y "]
    df = _lines(spark, rows).select("line_id", split_fields("line").alias("f"))
    got = {r.line_id: r.f for r in df.collect()}
    assert got == {0: ["a", "b"], 1: ["", "a"], 2: ["a", "", "b"], 3: [], 4: [""], 5: [" x ", " y "]}


def test_word_count_and_changelog(spark):
    tokens = text.tokenize(_lines(spark, ["a b a", "b a"]), keep=["line_id"])
    counts = {r.word: r.cnt for r in text.count_words(tokens).collect()}
    assert counts == {"a": 3, "b": 2}
    log = text.word_count_changelog(tokens).orderBy("line_id", "pos").collect()
    assert [(r.word, r.n) for r in log] == [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 3)]


KEYED = [("a", 3), ("b", 1), ("a", 5), ("a", 5), ("a", 2), ("a", 9), ("a", 1)]


def _keyed(spark):
    return spark.createDataFrame([(i + 1, w, c) for i, (w, c) in enumerate(KEYED)],
                                 "seq long, word string, cnt int")


def _by_word(rows, col):
    out = {}
    for r in sorted(rows, key=lambda r: r.seq):
        out.setdefault(r.word, []).append(r[col])
    return out


def test_rolling_sum_max_min(spark):
    df = _keyed(spark)
    s = rolling.rolling_sum(df, ["word"], "seq", "cnt").collect()
    assert _by_word(s, "running_sum") == {"a": [3, 8, 13, 15, 24, 25], "b": [1]}
    mx = rolling.rolling_extreme(df, ["word"], "seq", "cnt", [], "max", out="m").collect()
    assert _by_word(mx, "m") == {"a": [3, 5, 5, 5, 9, 9], "b": [1]}
    mn = rolling.rolling_extreme(df, ["word"], "seq", "cnt", [], "min", out="m").collect()
    assert _by_word(mn, "m") == {"a": [3, 3, 3, 2, 2, 1], "b": [1]}
    by = rolling.rolling_extreme_by(df, ["word"], "seq", "cnt", [], "max").collect()
    assert _by_word(by, "best_seq") == {"a": [1, 3, 3, 3, 6, 6], "b": [2]}


def test_max_keeps_first_fields_but_max_by_takes_record(spark):
    rows = [(1, "山东省", "济南市", 3000), (2, "山东省", "青岛市", 2000), (3, "山东省", "青岛市", 5000),
            (4, "山东省", "济南市", 6000), (5, "河北省", "廊坊市", 1000)]
    df = spark.createDataFrame(rows, "sale_id long, province string, city string, amount int")
    mx = {r.sale_id: (r.city, r.max_amount) for r in
          rolling.rolling_extreme(df, ["province"], "sale_id", "amount", ["city"], "max",
                                  out="max_amount").collect()}
    assert mx[3] == ("济南市", 5000)
    by = {r.sale_id: (r.best_city, r.best_amount) for r in
          rolling.rolling_extreme_by(df, ["province"], "sale_id", "amount", ["city"], "max").collect()}
    assert by[3] == ("青岛市", 5000) and by[2] == ("济南市", 3000)
    extra = df.unionByName(spark.createDataFrame([(6, "河北省", "济南市", 1)], df.schema))
    totals = {(r.level, r.name): r.total for r in
              rolling.totals_by_levels(extra, ["province", "city"], "amount").collect()}
    assert totals[("province", "山东省")] == 16000 and totals[("city", "济南市")] == 9001


def test_count_windows(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 18)], "seq long, cnt int")
    tumbling = count_windows.tumbling_count_windows(df, [], "seq", "cnt", 5).orderBy("window_no")
    assert [r.total for r in tumbling.collect()] == [15, 40, 65]
    sliding = count_windows.sliding_count_windows(df, [], "seq", "cnt", 10, 5).orderBy("window_no")
    assert [(r.rows, r.total) for r in sliding.collect()] == [(5, 15), (10, 55), (10, 105)]
    keyed = count_windows.tumbling_count_windows(_keyed(spark), ["word"], "seq", "cnt", 5).collect()
    assert [(r.word, r.total) for r in keyed] == [("a", 24)]


def _clock(spark):
    rows = [(0, "a", 1), (4000, "b", 2), (9000, "a", 4), (10000, "a", 8), (21000, "a", 16), (31000, "b", 32)]
    return spark.createDataFrame(rows, "ms long, word string, cnt int").select(
        (F.col("ms") / 1000).cast("long").alias("sec"), F.timestamp_millis("ms").alias("t"), "word", "cnt")


def _secs(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) if ts.tzinfo is None else int(ts.timestamp())


def test_clock_windows(spark):
    df = _clock(spark)
    total = F.sum("cnt").alias("total")
    w1 = tw.windowed(df, "t", 8, aggs=[total]).collect()
    assert sorted((_secs(r.window_start), r.total) for r in w1) == [(0, 3), (8, 12), (16, 16), (24, 32)]
    w3 = tw.windowed(df, "t", 20, 10, aggs=[total]).collect()
    assert sorted((_secs(r.window_start), r.total) for r in w3) == [(-10, 7), (0, 15), (10, 24), (20, 48),
                                                                      (30, 32)]
    w5 = tw.sessions(df, "t", 5, aggs=[total]).collect()
    assert sorted((_secs(r.session_start), _secs(r.session_end), r.total) for r in w5) == [
        (0, 15, 15), (21, 26, 16), (31, 36, 32)]
    w6 = tw.sessions(df, "t", 10, keys=["word"], aggs=[total]).collect()
    assert sorted((r.word, _secs(r.session_start), _secs(r.session_end), r.total) for r in w6) == [
        ("a", 0, 20, 13), ("a", 21, 31, 16), ("b", 4, 14, 2), ("b", 31, 41, 32)]


LATENESS = [(1000, "spark", 1), (1000, "hive", 2), (2000, "spark", 3), (4999, "spark", 1000),
            (3000, "spark", 10), (6999, "hive", 4), (4000, "spark", 100), (5500, "hive", 5),
            (12000, "spark", 7)]


def test_lookup_misses_and_versions(spark):
    dim = spark.createDataFrame(
        [("c11", "手机", dt.datetime(2026, 1, 1)), ("c12", "家具", dt.datetime(2026, 1, 1)),
         ("c11", "Phones", dt.datetime(2026, 3, 1)), ("c12", "B", dt.datetime(2026, 3, 1)),
         ("c12", "A", dt.datetime(2026, 3, 1)), ("c13", None, dt.datetime(2026, 1, 1))],
        "category_id string, name string, updated_at timestamp")
    orders = spark.createDataFrame(
        [(1, "o01", "c11", dt.datetime(2026, 2, 1)), (2, "o02", "c11", dt.datetime(2026, 3, 2)),
         (3, "o03", "c12", dt.datetime(2026, 3, 1)), (4, "o04", "c99", dt.datetime(2026, 3, 1)),
         (5, "o05", None, dt.datetime(2026, 3, 1)), (6, "o06", "c13", dt.datetime(2026, 3, 1)),
         (6, "o06", "c13", dt.datetime(2026, 3, 1))],
        "seq long, order_id string, category_id string, arrival_ts timestamp")
    got = enrich.as_of_lookup(orders, dim, "category_id", "arrival_ts", "category_id", "updated_at",
                              "name", "name_out").collect()
    assert sorted((r.seq, r.name_out) for r in got) == [
        (1, "手机"), (2, "Phones"), (3, "B"), (4, "null"), (5, "null"), (6, "null"), (6, "null")]
    snap = enrich.snapshot_lookup(orders, dim, "category_id", "category_id", "updated_at", "name",
                                  "name_out", as_of=F.lit("2026-02-01").cast("timestamp")).collect()
    assert sorted((r.seq, r.name_out) for r in snap)[:3] == [(1, "手机"), (2, "手机"), (3, "家具")]


def test_iteration_closed_form_matches_loop(spark):
    seeds = spark.createDataFrame([(1, 3), (2, 1), (3, 0), (4, -2), (5, 7)], "seq long, v long")
    looped = iterate_until(seeds, "v", lambda v: v - 1, lambda v: v > 0, max_passes=20,
                           checkpoint_every=3)
    result, passes = countdown(F.col("v"))
    closed = seeds.select("seq", result.alias("result"), passes.alias("passes"))
    assert sorted((r.seq, r.result, r.passes) for r in looped.collect()) == \
        sorted((r.seq, r.result, r.passes) for r in closed.collect()) == \
        [(1, 0, 3), (2, 0, 1), (3, -1, 1), (4, -3, 1), (5, 0, 7)]


def test_iteration_pass_limit_is_an_error(spark):
    import pytest

    from riverbed.operators.iterate import PassLimitReached
    seeds = spark.createDataFrame([(1, 50)], "seq long, v long")
    with pytest.raises(PassLimitReached):
        iterate_until(seeds, "v", lambda v: v - 1, lambda v: v > 0, max_passes=5)
    result, passes = countdown(F.col("v"), max_passes=5)
    with pytest.raises(Exception):
        seeds.select(passes).collect()


def test_custom_partitioner(spark):
    df = spark.createDataFrame([("velora",), ("quandis",), ("olundra",), ("Velora",), (" velora ",), (None,)],
                               "word string")
    rule = partitioning.listed_keys_rule("word", ["velora", "quandis", "morrel", "taskin", "olundra"], 6)
    got = {r.word: r.partition_id for r in partitioning.custom(df, 7, rule, 7).collect()}
    assert got == {"velora": 1, "quandis": 2, "olundra": 5, "Velora": 6, " velora ": 6, None: 6}
    import pytest
    with pytest.raises(ValueError):
        partitioning.custom(df, 6, rule, 7)


def test_apply_per_window_user_function(spark):
    df = _clock(spark)

    def describe(key, rows):
        import pandas as pd
        return pd.DataFrame({"word": [key[0]], "n": [len(rows)], "first": [int(rows["cnt"].iloc[0])],
                             "cnts": [list(rows["cnt"].astype(int))]})

    out = tw.apply_per_window(df, "t", 30, ["word"], describe, "word string, n long, first long, cnts array<int>",
                              order="t").collect()
    got = sorted((r.word, r.n, r.first, list(r.cnts)) for r in out)
    assert got == [("a", 4, 1, [1, 4, 8, 16]), ("b", 1, 2, [2]), ("b", 1, 32, [32])]
