"""Jobs whose output is not fixed row for row are checked by their laws:
placement invariants, round trips, and error bounds against exact counts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverbed.plans import sales_jobs, text_jobs, tick_jobs, topic_jobs
from tests.helpers import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _multiset(rows):
    return Counter(tuple(r) for r in rows)


def test_partition_by_key_colocates_words(spark, sf):
    out = tick_jobs.partition_by_key(spark, sf, n=8).collect()
    assert len(out) == duck(sf).execute("select count(*) from word_ticks").fetchall()[0][0]
    placed = {}
    for r in out:
        assert 0 <= r.partition_id < 8
        assert placed.setdefault(r.word, r.partition_id) == r.partition_id
    src = _multiset(duck(sf).sql("select seq, word, cnt from word_ticks").fetchall())
    assert _multiset((r.seq, r.word, r.cnt) for r in out) == src


def test_partition_by_composite_key(spark, sf):
    out = sales_jobs.partition_by_composite_key(spark, sf, n=8).collect()
    assert len(out) == duck(sf).execute("select count(*) from regional_sales").fetchall()[0][0]
    placed = {}
    for r in out:
        assert placed.setdefault((r.province, r.city), r.partition_id) == r.partition_id


def test_rebalance_and_random_are_even(spark, sf):
    for job, tol in [(tick_jobs.partition_rebalance, 0.1), (tick_jobs.partition_random, 0.2)]:
        out = job(spark, sf, n=8).select("partition_id").collect()
        sizes = Counter(r.partition_id for r in out)
        avg = len(out) / 8
        assert set(sizes) == set(range(8))
        assert all(abs(s - avg) <= tol * avg for s in sizes.values()), sizes


def test_random_placement_is_stable(spark, sf):
    a = {(r.seq, r.partition_id) for r in tick_jobs.partition_random(spark, sf, n=8, seed=5).collect()}
    b = {(r.seq, r.partition_id) for r in tick_jobs.partition_random(spark, sf, n=8, seed=5).collect()}
    assert a == b
    by_seq = {}
    for seq, pid in a:
        assert by_seq.setdefault(seq, pid) == pid


def test_rescale_merges_whole_partitions(spark, sf):
    from riverbed.operators import partitioning
    from riverbed.sources.tables import read_table
    ticks = read_table(spark, sf, "word_ticks").repartition(6)
    tagged = partitioning.rescale(ticks.withColumn("src", F.spark_partition_id()), 2).collect()
    assert len(tagged) == ticks.count() and {r.src for r in tagged} == set(range(6))
    owner = {}
    for r in tagged:
        assert owner.setdefault(r.src, r.partition_id) == r.partition_id
    out = tick_jobs.partition_rescale(spark, sf, n=2).collect()
    assert {r.partition_id for r in out} <= {0, 1}


def test_broadcast_copies_every_row_to_every_partition(spark, sf):
    out = sales_jobs.partition_broadcast(spark, sf, n=4)
    physical = out.withColumn("actual", F.spark_partition_id()).collect()
    assert all(r.actual == r.partition_id for r in physical)
    per = Counter(r.partition_id for r in physical)
    n = duck(sf).execute("select count(*) from regional_sales").fetchall()[0][0]
    assert per == {0: n, 1: n, 2: n, 3: n}


def test_skew_report(spark, sf):
    out = tick_jobs.partition_skew_report(spark, sf, n=8).collect()
    n = duck(sf).execute("select count(*) from word_ticks").fetchall()[0][0]
    top = duck(sf).execute("select count(*) c from word_ticks group by word order by c desc limit 1").fetchall()[0][0]
    for stage in ("before", "after"):
        assert sum(r.rows for r in out if r.stage == stage) == n
    assert max(r.rows for r in out if r.stage == "after") >= top
    assert all(0 <= r.partition_id < 8 for r in out if r.stage == "after")


def test_upper_casing_follows_full_unicode_rules(spark, sf):
    out = {r.line_id: r.line_upper for r in text_jobs.text_sink_upper(spark, sf).collect()}
    src = dict(duck(sf).sql("select line_id, line from text_lines").fetchall())
    assert all(out[i] == line.upper() for i, line in src.items())
    rows = text_jobs.connect_comap(spark, sf).collect()
    sales = dict(duck(sf).sql("select sale_id, amount from regional_sales").fetchall())
    for r in rows:
        if r.side == 1:
            assert r.value == (None if sales[r.id] is None else str(sales[r.id]))
        else:
            assert r.value == src[r.id].upper()


def test_topic_lines_upper_each_record_once(spark, sf):
    out = topic_jobs.topic_lines_upper(spark, sf).collect()
    keys = [(r.topic, r.topic_partition, r.msg_offset) for r in out]
    assert len(keys) == len(set(keys))
    src = {(t, p, o): v for t, p, o, v in duck(sf).sql(
        "select topic, topic_partition, msg_offset, value from inbound_lines").fetchall()}
    assert set(keys) == set(src)
    assert all(r.value_upper == (None if src[k] is None else src[k].upper()) for r, k in zip(out, keys))


def test_print_sink_lines(spark, sf):
    out = text_jobs.partition_print_sink(spark, sf, writers=4).collect()
    src = dict(duck(sf).sql("select line_id, line from text_lines").fetchall())
    for r in out:
        prefix, rest = r.out_line.split(" > ", 1)
        assert int(prefix) == r.partition_id and 0 <= r.partition_id < 4
        assert rest == src[r.line_id].upper()


def test_parse_to_struct_matches_parsed_records(spark, sf):
    flat = {(r.topic_partition, r.msg_offset, r.ts_ms, r.word, r.cnt)
            for r in topic_jobs.parse_tick_records(spark, sf).collect()}
    nested = {(r.topic_partition, r.msg_offset, r.rec.ts_ms, r.rec.word, r.rec["count"])
              for r in topic_jobs.parse_to_struct(spark, sf).collect()}
    assert flat == nested


def test_totals_as_maps_equal_two_level_rows(spark, sf):
    row = sales_jobs.totals_as_maps(spark, sf).collect()[0]
    rows = sales_jobs.totals_two_level(spark, sf).collect()
    assert row.city_totals == {r.name: r.total for r in rows if r.level == "city" and r.name is not None}
    assert row.province_totals == {r.name: r.total for r in rows if r.level == "province"}


def test_approx_distinct_within_five_percent(spark, sf):
    from tests.helpers import duck_rows
    est = {r.window_start: r.distinct_est for r in text_jobs.approx_distinct_words_hourly(spark, sf).collect()}
    exact_sql = f"""
    WITH t AS ({text_jobs.TOKENS_SQL})
    SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS h, count(DISTINCT word)
    FROM t GROUP BY 1"""
    exact = dict(duck_rows(duck(sf), exact_sql))
    assert len(est) == len(exact)
    for ws, e in est.items():
        key = int(ws.timestamp() * 1_000_000) if ws.tzinfo else int(
            ws.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1_000_000)
        assert abs(e - exact[key]) <= 0.05 * exact[key]


def test_heavy_hitters_bounds(spark, sf):
    got = {r.word: r.est_rows for r in tick_jobs.approx_heavy_hitters(spark, sf).collect()}
    con = duck(sf)
    n = con.execute("select count(*) from word_ticks where word is not null").fetchall()[0][0]
    freq = dict(con.sql("select word, count(*) from word_ticks where word is not null group by 1").fetchall())
    for w, f in freq.items():
        if f >= 0.01 * n:
            assert w in got
        if f < 0.005 * n:
            assert w not in got
    for w, e in got.items():
        assert abs(e - freq[w]) <= 0.001 * n


def test_processing_time_sessions_scan_instants_and_not_records(spark, data_root, monkeypatch):
    scanned, sessions = [], tick_jobs.tw.sessions
    monkeypatch.setattr(tick_jobs.tw, "sessions", lambda rows, *a, **b: (scanned.append(rows.count()), sessions(rows, *a, **b))[1])
    source = os.path.join(data_root, "sf0.001")
    found = tick_jobs.live_processing_time_windows(spark, source).collect()
    expected = duck(source).sql("SELECT count(cnt), sum(cnt)::BIGINT FROM word_ticks").fetchall()[0]
    assert scanned == [1] and Counter(r.kind for r in found) == {"tumbling": 1, "sliding": 2, "session": 1}
    assert {(r.records, r.total) for r in found} == {expected}
