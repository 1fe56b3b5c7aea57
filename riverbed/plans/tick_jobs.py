"""Jobs over ``word_ticks``: keyed counts with arrival and event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.time import window_start_ms
from riverbed.operators import count_windows, partitioning, records, rolling, sketches
from riverbed.operators import time_windows as tw
from riverbed.operators import watermarks as wm
from riverbed.operators.iterate import countdown
from riverbed.operators.scan import Running, running_aggregates
from riverbed.session import scratch_folder
from riverbed.sources.tables import read_table

EVENT_WINDOW_MS = 5000
LATE_DELAY_MS = 2000
# The five words the custom partitioner routes to partitions 1 to 5.
LISTED_WORDS = ["velora", "quandis", "morrel", "taskin", "olundra"]


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_ticks")


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ticks(spark, data_dir).where(F.col("word").isNotNull() & F.col("cnt").isNotNull())


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ticks(spark, data_dir).where(F.col("cnt").isNotNull())


# ---------------------------------------------------------------- count windows

def count_window_global(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Sum of cnt over every five records of the whole stream, by seq."""
    out = count_windows.tumbling_count_windows(_counted(spark, data_dir), [], "seq", "cnt", size)
    return out.select("window_no", "first_seq", "last_seq", "total")


COUNT_WINDOW_GLOBAL_SQL = """
WITH n AS (SELECT seq, cnt, row_number() OVER (ORDER BY seq) AS rn FROM word_ticks WHERE cnt IS NOT NULL),
w AS (SELECT (rn - 1) // 5 + 1 AS window_no, seq, cnt FROM n)
SELECT window_no::BIGINT AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(cnt)::BIGINT AS total
FROM w GROUP BY window_no HAVING count(*) = 5
"""


def count_window_sliding(spark: SparkSession, data_dir: str, size: int = 10,
                         slide: int = 5) -> DataFrame:
    """Every five records, the sum over the last ten records at most."""
    out = count_windows.sliding_count_windows(_counted(spark, data_dir), [], "seq", "cnt", size, slide)
    return out.select("window_no", "rows", "total")


COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT cnt, row_number() OVER (ORDER BY seq) AS rn FROM word_ticks WHERE cnt IS NOT NULL),
k AS (SELECT range AS window_no FROM range(1, (SELECT count(*) FROM n) // 5 + 1))
SELECT k.window_no::BIGINT AS window_no, count(*)::BIGINT AS rows, sum(n.cnt)::BIGINT AS total
FROM k JOIN n ON n.rn BETWEEN greatest(1, 5 * k.window_no - 9) AND 5 * k.window_no
GROUP BY k.window_no
"""


def count_window_keyed(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Sum of cnt over every five records of each word."""
    out = count_windows.tumbling_count_windows(_keyed(spark, data_dir), ["word"], "seq", "cnt", size)
    return out.select("word", "window_no", "total")


COUNT_WINDOW_KEYED_SQL = """
WITH n AS (SELECT word, cnt, row_number() OVER (PARTITION BY word ORDER BY seq) AS rn
           FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL)
SELECT word, ((rn - 1) // 5 + 1)::BIGINT AS window_no, sum(cnt)::BIGINT AS total
FROM n GROUP BY word, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

# ---------------------------------------------------------------- time windows


def _arrival_bucket_sql(size_us: int) -> tuple[str, str]:
    start = f"(epoch_us(arrival_ts) // {size_us}) * {size_us}"
    return f"make_timestamp({start})", f"make_timestamp({start} + {size_us})"


def tumbling_global(spark: SparkSession, data_dir: str, size_s: float = 8) -> DataFrame:
    """Sum of cnt per 8-second arrival window."""
    return tw.windowed(_counted(spark, data_dir), "arrival_ts", size_s,
                       aggs=[F.sum(F.col("cnt").cast("long")).alias("total")])


_S8, _E8 = _arrival_bucket_sql(8_000_000)
TUMBLING_GLOBAL_SQL = f"""
SELECT {_S8} AS window_start, {_E8} AS window_end, sum(cnt)::BIGINT AS total
FROM word_ticks WHERE cnt IS NOT NULL GROUP BY ALL
"""


def tumbling_keyed(spark: SparkSession, data_dir: str, size_s: float = 10) -> DataFrame:
    """Sum of cnt per word per 10-second arrival window."""
    return tw.windowed(_keyed(spark, data_dir), "arrival_ts", size_s, keys=["word"],
                       aggs=[F.sum(F.col("cnt").cast("long")).alias("total")])


_S10, _E10 = _arrival_bucket_sql(10_000_000)
TUMBLING_KEYED_SQL = f"""
SELECT word, {_S10} AS window_start, {_E10} AS window_end, sum(cnt)::BIGINT AS total
FROM word_ticks WHERE cnt IS NOT NULL AND word IS NOT NULL GROUP BY ALL
"""


def sliding_global(spark: SparkSession, data_dir: str, size_s: float = 20,
                   slide_s: float = 10) -> DataFrame:
    """Sum of cnt over 20-second windows starting every 10 seconds."""
    return tw.windowed(_counted(spark, data_dir), "arrival_ts", size_s, slide_s,
                       aggs=[F.sum(F.col("cnt").cast("long")).alias("total")])


_SLIDE_SQL = """
WITH b AS (SELECT {keys} cnt, (epoch_us(arrival_ts) // 10000000) * 10000000 AS s0 FROM word_ticks
           WHERE cnt IS NOT NULL {where}),
x AS (SELECT {keys} cnt, s0 AS s FROM b UNION ALL SELECT {keys} cnt, s0 - 10000000 AS s FROM b)
SELECT {keys} make_timestamp(s) AS window_start, make_timestamp(s + 20000000) AS window_end,
       sum(cnt)::BIGINT AS total
FROM x GROUP BY ALL
"""
SLIDING_GLOBAL_SQL = _SLIDE_SQL.format(keys="", where="")


def sliding_keyed(spark: SparkSession, data_dir: str, size_s: float = 20,
                  slide_s: float = 10) -> DataFrame:
    """Sum of cnt per word over 20-second windows starting every 10 seconds."""
    return tw.windowed(_keyed(spark, data_dir), "arrival_ts", size_s, slide_s, keys=["word"],
                       aggs=[F.sum(F.col("cnt").cast("long")).alias("total")])


SLIDING_KEYED_SQL = _SLIDE_SQL.format(keys="word,", where="AND word IS NOT NULL")


def session_global(spark: SparkSession, data_dir: str, gap_s: float = 5) -> DataFrame:
    """Sum of cnt per burst of arrivals separated by more than 5 s of silence."""
    return tw.sessions(_counted(spark, data_dir).select("arrival_ts", "cnt"), "arrival_ts", gap_s,
                       aggs=[F.count(F.lit(1)).alias("rows"),
                             F.sum(F.col("cnt").cast("long")).alias("total")])


_SESSION_SQL = """
WITH o AS (SELECT {keys} cnt, epoch_us(arrival_ts) AS t,
                  max(epoch_us(arrival_ts)) OVER (PARTITION BY {part} ORDER BY epoch_us(arrival_ts)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM word_ticks WHERE cnt IS NOT NULL {where}),
s AS (SELECT {keys} cnt, t, CASE WHEN prev IS NULL OR t - prev > {gap} THEN t END AS st FROM o),
g AS (SELECT {keys} cnt, t, max(st) OVER (PARTITION BY {part} ORDER BY t
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM s)
SELECT {keys} make_timestamp(sess) AS session_start, make_timestamp(max(t) + {gap}) AS session_end,
       count(*)::BIGINT AS rows, sum(cnt)::BIGINT AS total
FROM g GROUP BY {keys} sess
"""
SESSION_GLOBAL_SQL = _SESSION_SQL.format(keys="", part="NULL", where="", gap=5_000_000)


def session_keyed(spark: SparkSession, data_dir: str, gap_s: float = 10) -> DataFrame:
    """Sum of cnt per word per burst, closed by more than 10 s without the word."""
    return tw.sessions(_keyed(spark, data_dir).select("word", "arrival_ts", "cnt"), "arrival_ts", gap_s, keys=["word"],
                       aggs=[F.count(F.lit(1)).alias("rows"),
                             F.sum(F.col("cnt").cast("long")).alias("total")])


SESSION_KEYED_SQL = _SESSION_SQL.format(keys="word,", part="word", where="AND word IS NOT NULL",
                                        gap=10_000_000)


def window_top_n(spark: SparkSession, data_dir: str, size_s: float = 30, n: int = 3) -> DataFrame:
    """Per word and 30-second arrival window, the three records with the
    largest cnt (ties by earlier seq)."""
    ticks = _keyed(spark, data_dir)
    w = F.window("arrival_ts", f"{int(size_s)} seconds")
    framed = ticks.select("word", "seq", "cnt", w.start.alias("window_start"), w.end.alias("window_end"))
    top = tw.top_n_per_group(framed, ["word", "window_start"], [F.col("cnt").desc(), F.col("seq")], n)
    return top.select("word", "window_start", "window_end", "rnk", "seq", "cnt")


_S30, _E30 = _arrival_bucket_sql(30_000_000)
WINDOW_TOP_N_SQL = f"""
WITH f AS (SELECT word, seq, cnt, {_S30} AS window_start, {_E30} AS window_end
           FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY word, window_start ORDER BY cnt DESC, seq) AS rnk FROM f)
SELECT word, window_start, window_end, rnk::INTEGER AS rnk, seq, cnt FROM r WHERE rnk <= 3
"""


def window_top_words(spark: SparkSession, data_dir: str, size_s: float = 3600,
                     n: int = 3) -> DataFrame:
    """Per one-hour arrival window, the three words with the largest total."""
    totals = tw.windowed(_keyed(spark, data_dir), "arrival_ts", size_s, keys=["word"],
                         aggs=[F.sum(F.col("cnt").cast("long")).alias("total")])
    top = tw.top_n_per_group(totals, ["window_start"], [F.col("total").desc(), F.col("word")], n)
    return top.select("window_start", "window_end", "rnk", "word", "total")


_SH, _EH = _arrival_bucket_sql(3_600_000_000)
WINDOW_TOP_WORDS_SQL = f"""
WITH t AS (SELECT {_SH} AS window_start, {_EH} AS window_end, word, sum(cnt)::BIGINT AS total
           FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, word) AS rnk FROM t)
SELECT window_start, window_end, rnk::INTEGER AS rnk, word, total FROM r WHERE rnk <= 3
"""


def window_reduce(spark: SparkSession, data_dir: str, size_s: float = 30) -> DataFrame:
    """Per word per 30-second arrival window: sum, min and max of cnt."""
    return tw.windowed(_keyed(spark, data_dir), "arrival_ts", size_s, keys=["word"],
                       aggs=[F.sum(F.col("cnt").cast("long")).alias("total"),
                             F.min("cnt").alias("min_cnt"), F.max("cnt").alias("max_cnt")])


WINDOW_REDUCE_SQL = f"""
SELECT word, {_S30} AS window_start, {_E30} AS window_end, sum(cnt)::BIGINT AS total,
       min(cnt) AS min_cnt, max(cnt) AS max_cnt
FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL
"""


def window_apply(spark: SparkSession, data_dir: str, size_s: float = 30) -> DataFrame:
    """Per word per 30-second arrival window, a function of the buffered
    records: their number, sum and cnt list in seq order."""
    return tw.windowed(_keyed(spark, data_dir), "arrival_ts", size_s, keys=["word"],
                       aggs=[F.count(F.lit(1)).alias("records"),
                             F.sum(F.col("cnt").cast("long")).alias("total"),
                             tw.ordered_values("seq", "cnt").alias("cnts")])


WINDOW_APPLY_SQL = f"""
SELECT word, {_S30} AS window_start, {_E30} AS window_end, count(*)::BIGINT AS records,
       sum(cnt)::BIGINT AS total, list(cnt ORDER BY seq) AS cnts
FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL
"""

# ---------------------------------------------------------------- rolling


def rolling_sum_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of cnt per word; each record emits its word's total so far."""
    out = rolling.rolling_sum(_keyed(spark, data_dir).select("seq", "word", "cnt"),
                              ["word"], "seq", "cnt", out="running_sum")
    return out.select("seq", "word", "cnt", "running_sum")


ROLLING_SUM_KEYED_SQL = """
SELECT seq, word, cnt, sum(cnt) OVER (PARTITION BY word ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_sum
FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL
"""

# ---------------------------------------------------------------- stateless


def filter_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each record to branch positive (cnt > 0) or non_positive."""
    ticks = _ticks(spark, data_dir).select("seq", "cnt")
    return records.route_branches(ticks, F.col("cnt") > 0, "positive", "non_positive")


FILTER_BRANCHES_SQL = """
SELECT seq, cnt, CASE WHEN cnt > 0 THEN 'positive' ELSE 'non_positive' END AS branch
FROM word_ticks WHERE cnt IS NOT NULL
"""


def union_times_hundred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two integer streams merged, duplicates kept, every value times 100."""
    ticks = _ticks(spark, data_dir).select(F.col("seq").alias("id"), F.col("cnt").alias("v"))
    sales = read_table(spark, data_dir, "regional_sales").select(
        F.col("sale_id").alias("id"), F.col("amount").alias("v"))
    merged = records.union_tagged([("word_ticks", ticks), ("regional_sales", sales)])
    return merged.select("source", "id", (F.col("v").cast("long") * F.lit(100)).alias("value"))


UNION_TIMES_HUNDRED_SQL = """
SELECT 'word_ticks' AS source, seq AS id, cnt::BIGINT * 100 AS value FROM word_ticks
UNION ALL
SELECT 'regional_sales', sale_id, amount::BIGINT * 100 FROM regional_sales
"""


def iterate_until(spark: SparkSession, data_dir: str, max_passes: int | None = None) -> DataFrame:
    """Each cnt fed back through ``v - 1`` while positive: result and passes.

    The decrement loop has a closed form, so seeds near 2^31 need no 2^31
    rounds; ``riverbed.operators.iterate.iterate_until`` runs the general
    loop for any step and is checked against this form in the tests."""
    ticks = _counted(spark, data_dir)
    seed = F.col("cnt").cast("long")
    result, passes = countdown(seed, max_passes)
    return ticks.select("seq", seed.alias("seed"), result.alias("result"), passes.alias("passes"))


ITERATE_UNTIL_SQL = """
SELECT seq, cnt::BIGINT AS seed,
       CASE WHEN cnt > 0 THEN 0 ELSE cnt::BIGINT - 1 END AS result,
       CASE WHEN cnt > 0 THEN cnt::BIGINT ELSE 1 END AS passes
FROM word_ticks WHERE cnt IS NOT NULL
"""

# ---------------------------------------------------------------- partitioning


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Records redistributed so all records of a word share a partition."""
    return partitioning.by_key(_ticks(spark, data_dir).select("seq", "word", "cnt"), ["word"], n)


def partition_rebalance(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Records spread round-robin over n partitions regardless of word."""
    return partitioning.rebalance(_ticks(spark, data_dir).select("seq", "word", "cnt"), n)


def partition_random(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 17) -> DataFrame:
    """Records placed by a seeded hash of seq: random-looking, stable on retry."""
    return partitioning.random_stable(_ticks(spark, data_dir).select("seq", "word", "cnt"), n, seed, "seq")


def partition_rescale(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Input partitions merged locally down to n, without a shuffle."""
    return partitioning.rescale(_ticks(spark, data_dir).select("seq", "word", "cnt"), n)


def partition_custom(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Five listed words to partitions 1..5, every other word to 6."""
    rule = partitioning.listed_keys_rule("word", LISTED_WORDS, other=6)
    return partitioning.custom(_ticks(spark, data_dir).select("seq", "word", "cnt"), n, rule,
                               min_partitions=7)


PARTITION_CUSTOM_SQL = """
SELECT seq, word, cnt,
       CASE word WHEN 'velora' THEN 1 WHEN 'quandis' THEN 2 WHEN 'morrel' THEN 3
                 WHEN 'taskin' THEN 4 WHEN 'olundra' THEN 5 ELSE 6 END AS partition_id
FROM word_ticks
"""


def partition_skew_report(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition as read and after redistributing by word."""
    ticks = _ticks(spark, data_dir).select("seq", "word")
    before = partitioning.partition_sizes(ticks, "before")
    after = partitioning.partition_sizes(ticks.repartition(n, "word"), "after")
    return before.unionByName(after)

# ---------------------------------------------------------------- event time


def _event_marked(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    ticks = _ticks(spark, data_dir)
    stamped = wm.assign_watermark(ticks, "seq", "ts_ms", delay_ms)
    return wm.mark_late(stamped, "ts_ms", EVENT_WINDOW_MS)


def assign_watermark(spark: SparkSession, data_dir: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Each record with the watermark in force when it arrived."""
    ticks = _ticks(spark, data_dir).select("seq", "ts_ms", "word", "cnt")
    return wm.assign_watermark(ticks, "seq", "ts_ms", delay_ms)


_WM_SQL = """
SELECT *, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay}
          AS watermark_ms
FROM word_ticks
"""
ASSIGN_WATERMARK_SQL = f"""
SELECT seq, ts_ms, word, cnt, watermark_ms FROM ({_WM_SQL.format(delay=2000)})
"""


def event_tumbling_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of cnt per 5-second event-time window, delay 0, late rows dropped."""
    marked = _event_marked(spark, data_dir, 0)
    return wm.fired_window_totals(marked, EVENT_WINDOW_MS, [], "cnt")


_EVENT_SQL = """
WITH m AS ({wm}),
k AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s FROM m)
SELECT {keys} make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       sum(cnt)::BIGINT AS total
FROM k WHERE (watermark_ms IS NULL OR watermark_ms < s + 4999) AND cnt IS NOT NULL {where}
GROUP BY ALL
"""
EVENT_TUMBLING_GLOBAL_SQL = _EVENT_SQL.format(wm=_WM_SQL.format(delay=0), keys="", where="")


def event_tumbling_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of cnt per word per 5-second event-time window, delay 0."""
    marked = _event_marked(spark, data_dir, 0)
    return wm.fired_window_totals(marked, EVENT_WINDOW_MS, ["word"], "cnt")


EVENT_TUMBLING_KEYED_SQL = _EVENT_SQL.format(wm=_WM_SQL.format(delay=0), keys="word,",
                                             where="AND word IS NOT NULL")


def event_tumbling_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word per 5-second event-time window with a 2-second delay."""
    marked = _event_marked(spark, data_dir, LATE_DELAY_MS)
    return wm.fired_window_totals(marked, EVENT_WINDOW_MS, ["word"], "cnt")


EVENT_TUMBLING_LATE_DATA_SQL = _EVENT_SQL.format(wm=_WM_SQL.format(delay=2000), keys="word,",
                                                 where="AND word IS NOT NULL")


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the 2-second-delay window job drops, with their watermark."""
    marked = _event_marked(spark, data_dir, LATE_DELAY_MS)
    return marked.where(F.col("is_late")).select("seq", "word", "cnt", "ts_ms", "window_start_ms",
                                                 "watermark_ms")


LATE_ROWS_REPORT_SQL = f"""
WITH m AS ({_WM_SQL.format(delay=2000)}),
k AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s FROM m)
SELECT seq, word, cnt, ts_ms, s AS window_start_ms, watermark_ms FROM k WHERE watermark_ms >= s + 4999
"""


def late_rate_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and late rows per source partition and arrival hour."""
    marked = _event_marked(spark, data_dir, LATE_DELAY_MS)
    hour = F.window("arrival_ts", "1 hour").start
    return (marked.groupBy("partition_no", hour.alias("hour_start"))
            .agg(F.sum(F.when(~F.col("is_late"), 1).otherwise(0)).cast("long").alias("kept"),
                 F.sum(F.when(F.col("is_late"), 1).otherwise(0)).cast("long").alias("dropped")))


LATE_RATE_PER_PARTITION_SQL = f"""
WITH m AS ({_WM_SQL.format(delay=2000)}),
k AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s FROM m)
SELECT partition_no, make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour_start,
       count(*) FILTER (WHERE NOT coalesce(watermark_ms >= s + 4999, false))::BIGINT AS kept,
       count(*) FILTER (WHERE coalesce(watermark_ms >= s + 4999, false))::BIGINT AS dropped
FROM k GROUP BY ALL
"""


def watermark_multi_partition(spark: SparkSession, data_dir: str,
                              partitions: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """Per word 5-second event-time windows closed by the smallest of four
    per-partition watermarks (delay 0)."""
    ticks = _ticks(spark, data_dir)
    stamped = wm.assign_partition_watermarks(ticks, "seq", "ts_ms", "partition_no", list(partitions))
    marked = wm.mark_late(stamped, "ts_ms", EVENT_WINDOW_MS)
    return wm.fired_window_totals(marked, EVENT_WINDOW_MS, ["word"], "cnt")


_MARK = ("max(CASE WHEN partition_no = {p} THEN ts_ms END) OVER (ORDER BY seq "
         "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m{p}")
WATERMARK_MULTI_PARTITION_SQL = _EVENT_SQL.format(
    wm=("SELECT *, CASE WHEN m0 IS NULL OR m1 IS NULL OR m2 IS NULL OR m3 IS NULL THEN NULL "
        "ELSE least(m0, m1, m2, m3) END AS watermark_ms FROM (SELECT *, "
        + ", ".join(_MARK.format(p=p) for p in range(4)) + " FROM word_ticks)"),
    keys="word,", where="AND word IS NOT NULL")


def event_time_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete per-word hourly event-time totals, each record once, late
    records included."""
    ticks = _keyed(spark, data_dir).dropDuplicates(["seq"])
    start = window_start_ms("ts_ms", 3_600_000)
    grouped = ticks.groupBy("word", start.alias("s")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("cnt").cast("long")).alias("total"))
    return grouped.select("word", F.timestamp_millis("s").alias("window_start"),
                          F.timestamp_millis(F.col("s") + F.lit(3_600_000)).alias("window_end"),
                          "records", "total")


EVENT_TIME_WORD_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM word_ticks WHERE word IS NOT NULL AND cnt IS NOT NULL),
k AS (SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS s FROM d)
SELECT word, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end,
       count(DISTINCT seq)::BIGINT AS records, sum(cnt)::BIGINT AS total
FROM k GROUP BY ALL
"""


def event_window_bounds(spark: SparkSession, data_dir: str, size_ms: int = EVENT_WINDOW_MS) -> DataFrame:
    """Each record's event-time window bounds, right for negative times."""
    ticks = _ticks(spark, data_dir)
    s = window_start_ms("ts_ms", size_ms)
    return ticks.select("seq", "ts_ms", s.alias("window_start_ms"),
                        (s + F.lit(size_ms)).alias("window_end_ms"))


EVENT_WINDOW_BOUNDS_SQL = """
SELECT seq, ts_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms
FROM word_ticks
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words with at least 1% of keyed records, estimated in bounded memory."""
    words = _ticks(spark, data_dir).select("word")
    return sketches.heavy_hitters(words, "word", share)


def live_processing_time_windows(spark: SparkSession, data_dir: str, size_s: float = 10,
                                 slide_s: float = 5, gap_s: float = 5) -> DataFrame:
    """Tumbling, sliding and session windows on the wall clock at which each
    record is processed rather than its recorded arrival time.

    Run as a batch job, every record is processed at the job's start time,
    so each kind yields the window holding that instant; the streaming form
    (``riverbed.streaming.jobs.live_processing_time_windows``) stamps each
    micro-batch as it runs."""
    ticks = _counted(spark, data_dir).withColumn("proc_ts", F.current_timestamp())
    # The records of one instant are always in the same windows, so they are summed up first.
    ticks = ticks.groupBy("proc_ts").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("cnt").cast("long")).alias("cnt"))
    aggs = [F.sum("n").alias("records"), F.sum("cnt").alias("total")]
    tumbling = tw.windowed(ticks, "proc_ts", size_s, aggs=aggs)
    sliding = tw.windowed(ticks, "proc_ts", size_s, slide_s, aggs=aggs)
    session = tw.sessions(ticks, "proc_ts", gap_s, aggs=aggs).withColumnsRenamed(
        {"session_start": "window_start", "session_end": "window_end"})
    return (tumbling.select(F.lit("tumbling").alias("kind"), "*")
            .unionByName(sliding.select(F.lit("sliding").alias("kind"), "*"))
            .unionByName(session.select(F.lit("session").alias("kind"), "*")))


def watermark_delay_choice(spark: SparkSession, data_dir: str,
                           losses_ppm: tuple[int, ...] = (100_000, 10_000, 1_000, 100, 0)) -> DataFrame:
    """For each allowed loss in records per million the smallest watermark
    delay under which 5-second event-time windows drop no more than that.

    A record is dropped under every delay up to its lateness, so the answer
    lies just above the latest records that may not all be lost.
    """
    ticks = _ticks(spark, data_dir).select("seq", "ts_ms").dropDuplicates(["seq"])
    marked = wm.assign_watermark(ticks, "seq", "ts_ms", 0)
    lateness = F.col("watermark_ms") - window_start_ms("ts_ms", EVENT_WINDOW_MS) - (EVENT_WINDOW_MS - 1)
    late = marked.groupBy(F.when(lateness >= 0, lateness).alias("late_ms")).agg(F.count("*").alias("times"))
    path = scratch_folder(spark, "lateness")
    late.write.parquet(path)
    late = spark.read.schema(late.schema).parquet(path)
    records = late.agg(F.sum("times")).first()[0] or 0
    latest_first = late.where("late_ms IS NOT NULL").withColumn("earliness", -F.col("late_ms"))
    lost = running_aggregates(latest_first, [], "earliness", [Running("lost", "sum", F.col("times"))])

    def choice(ppm: int) -> Column:
        fits = F.col("lost") <= ppm * records // 1_000_000
        return F.struct(F.lit(ppm).alias("max_loss_ppm"),
                        F.coalesce(F.max(F.when(~fits, F.col("late_ms"))) + 1, F.lit(0)).alias("delay_ms"),
                        F.lit(records).cast("long").alias("records"),
                        F.coalesce(F.max(F.when(fits, F.col("lost"))), F.lit(0)).alias("dropped"))

    return lost.agg(F.array(*map(choice, losses_ppm)).alias("choices")).select(F.inline("choices"))


WATERMARK_DELAY_CHOICE_SQL = f"""
WITH m AS ({_WM_SQL.format(delay=0)}),
k AS (SELECT watermark_ms - (ts_ms - ((ts_ms % 5000) + 5000) % 5000) - 4999 AS late FROM (SELECT DISTINCT seq, ts_ms, watermark_ms FROM m)),
p AS (SELECT unnest([100000, 10000, 1000, 100, 0])::INTEGER AS max_loss_ppm),
d AS (SELECT 0 AS delay_ms UNION SELECT late + 1 FROM k WHERE late >= 0),
n AS (SELECT delay_ms, (SELECT count(*) FROM k) AS records, (SELECT count(*) FROM k WHERE late >= delay_ms) AS dropped FROM d)
SELECT max_loss_ppm, min(delay_ms) AS delay_ms, any_value(records) AS records, arg_min(dropped, delay_ms) AS dropped
FROM p JOIN n ON dropped * 1000000 <= max_loss_ppm * records GROUP BY max_loss_ppm
"""
