"""Tumbling, sliding and session windows on a time column, and per-window
top-N and buffered-window functions.

Tumbling and sliding windows are grouped aggregates on ``F.window``; partial
aggregation runs before the shuffle.  Sessions on a batch input use the
bucketed prefix scan, because Spark's session merge needs all rows of a key
(or, with no key, all rows) in one task.  Streaming inputs use
``F.session_window`` with the state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.scan import Bucketing, Running, plan_bucketing, running_aggregates


def _seconds(n: float) -> str:
    return f"{int(n * 1000)} milliseconds"


def windowed(df: DataFrame, time_col: str, size_s: float, slide_s: float | None = None,
             keys: list[str] | None = None, aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[start, start + size)``.

    With ``slide_s`` each row falls in ``size/slide`` overlapping windows.
    Windows without rows produce nothing.
    """
    keys = keys or []
    win = (F.window(time_col, _seconds(size_s)) if slide_s is None
           else F.window(time_col, _seconds(size_s), _seconds(slide_s)))
    grouped = df.groupBy(*keys, win.alias("_w")).agg(*aggs)
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in keys and c != "_w"])


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank: str = "rnk") -> DataFrame:
    """Up to ``n`` rows per group, ranked 1..n by ``order``.

    ``row_number() <= n`` is planned as a window group limit, which keeps
    only the leading ``n`` rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def ordered_values(order: str, value: str) -> Column:
    """The group's ``value`` list in ``order`` (copies adjacent)."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def sessions(df: DataFrame, time_col: str, gap_s: float, keys: list[str] | None = None,
             aggs: list[Column] | None = None, bucketing: Bucketing | None = None) -> DataFrame:
    """Group rows into sessions: per key, a row starts a new session when it is
    more than ``gap_s`` after the key's previous row (exactly ``gap_s``
    stays).  Output: keys, session_start (first row's time), session_end
    (last row's time + gap) and the aggregates.

    The session a row belongs to is named by its start time: the latest
    start at or before the row.  Both steps are prefix scans over
    time-range buckets, so neither a hot key nor a key-less input lands in
    one task.
    """
    keys = keys or []
    gap_us = int(gap_s * 1_000_000)
    bucketing = bucketing or plan_bucketing(df, time_col, keys=keys)
    t = F.unix_micros(F.col(time_col))
    step1 = running_aggregates(df, keys, time_col,
                               [Running("_prev", "max", t, frame="before")], bucketing=bucketing)
    is_start = F.col("_prev").isNull() | ((t - F.col("_prev")) > F.lit(gap_us))
    step1 = step1.withColumn("_start", F.when(is_start, t))
    step2 = running_aggregates(step1, keys, time_col,
                               [Running("_sess", "max", F.col("_start"), frame="upto")],
                               bucketing=bucketing)
    grouped = step2.groupBy(*keys, "_sess").agg(F.max(t).alias("_last"), *(aggs or []))
    return grouped.select(
        *keys,
        F.timestamp_micros(F.col("_sess")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        *[c for c in grouped.columns if c not in keys and c not in ("_sess", "_last")])


def streaming_sessions(df: DataFrame, time_col: str, gap_s: float, keys: list[str] | None = None,
                       aggs: list[Column] | None = None) -> DataFrame:
    """Session windows for a streaming input (Spark's native session merge);
    rows exactly one gap apart merge, as in ``sessions``."""
    keys = keys or []
    grouped = df.groupBy(*keys, F.session_window(time_col, _seconds(gap_s)).alias("_s")).agg(*(aggs or []))
    return grouped.select(*keys, F.col("_s.start").alias("session_start"),
                          F.col("_s.end").alias("session_end"),
                          *[c for c in grouped.columns if c not in keys and c != "_s"])


def apply_per_window(df: DataFrame, time_col: str, size_s: float, keys: list[str],
                     fn, schema: str, order: str | None = None) -> DataFrame:
    """Call ``fn(key_tuple, rows)`` once per key and tumbling window with the
    window's buffered rows (a pandas frame with ``window_start`` and
    ``window_end`` added, sorted by ``order``); it may return any number of
    rows of ``schema``.

    Each call holds one key's rows of one window, so memory is bounded by
    the window length; prefer a built-in aggregate when one fits, since it
    combines partially before the shuffle.
    """
    w = F.window(time_col, _seconds(size_s))
    framed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)

    def run(key, frame):
        if order is not None:
            frame = frame.sort_values(order, kind="stable")
        return fn(key, frame)

    return framed.groupBy(*keys, "window_start").applyInPandas(run, schema)
