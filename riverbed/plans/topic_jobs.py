"""Jobs over ``inbound_lines``, the recorded message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_decimal_number, parse_int
from riverbed.functions.text import upper_full
from riverbed.functions.time import has_calendar_date, utc_date_of_ms
from riverbed.operators import records
from riverbed.operators import watermarks as wm
from riverbed.plans.order_jobs import enrich_orders_as_of
from riverbed.sources.tables import read_table
from riverbed.sources.topic import distinct_records, topic_records

TICK_SPECS = [("ts_ms", 0, "int64"), ("word", 1, "text"), ("cnt", 2, "int32")]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbound_lines")


def parse_numbers(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Integer lines: (valid rows with value and value_x10, quarantined raw rows)."""
    value = parse_int("value", 32, trim=" \t")
    tagged = recs.select("topic_partition", "msg_offset", "value", value.alias("_v"))
    good = tagged.where(F.col("_v").isNotNull()).select(
        "topic_partition", "msg_offset", F.col("_v").alias("value"),
        (F.col("_v").cast("long") * F.lit(10)).alias("value_x10"))
    bad = tagged.where(F.col("_v").isNull()).select("topic_partition", "msg_offset", "value")
    return good, bad


def numbers_times_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid integer lines of topic ``numbers`` times ten."""
    good, _ = parse_numbers(topic_records(_records(spark, data_dir), "numbers"))
    return good


NUMBERS_TIMES_TEN_SQL = r"""
WITH t AS (SELECT topic_partition, msg_offset,
                  regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS v FROM inbound_lines
           WHERE topic = 'numbers'),
p AS (SELECT topic_partition, msg_offset,
             CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END AS value FROM t)
SELECT topic_partition, msg_offset, value, value::BIGINT * 10 AS value_x10 FROM p WHERE value IS NOT NULL
"""


def parse_ticks(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ts_ms,word,count`` lines: (typed rows, quarantined raw rows)."""
    return records.parse_records(recs, "value", TICK_SPECS, min_fields=3,
                                 keep=["topic_partition", "msg_offset", "msg_ts"],
                                 quarantine=["topic_partition", "msg_offset", "value"])


def parse_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tick records from topic ``ticks``; bad lines are quarantined."""
    good, _ = parse_ticks(topic_records(_records(spark, data_dir), "ticks"))
    return good.select("topic_partition", "msg_offset", "ts_ms", "word", "cnt")


_TICKS_SQL = r"""
WITH s AS (SELECT topic_partition, msg_offset, msg_ts, string_split(value, ',') AS f
           FROM {src} WHERE topic = 'ticks' AND value IS NOT NULL),
c AS (SELECT topic_partition, msg_offset, msg_ts,
             regexp_replace(f[1], '^ +| +$', '', 'g') AS a, f[2] AS word,
             regexp_replace(f[3], '^ +| +$', '', 'g') AS b, len(f) AS n FROM s),
p AS (SELECT topic_partition, msg_offset, msg_ts, word,
             CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS ts_ms,
             CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS INTEGER) END AS cnt, n FROM c)
SELECT topic_partition, msg_offset, msg_ts, ts_ms, word, cnt FROM p
WHERE n >= 3 AND ts_ms IS NOT NULL AND cnt IS NOT NULL AND length(word) > 0
"""
PARSE_TICK_RECORDS_SQL = f"""
SELECT topic_partition, msg_offset, ts_ms, word, cnt FROM ({_TICKS_SQL.format(src='inbound_lines')})
"""


def parse_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tick records as one struct value with named fields."""
    good = parse_tick_records(spark, data_dir)
    return good.select("topic_partition", "msg_offset",
                       F.struct(F.col("ts_ms"), F.col("word"), F.col("cnt").alias("count")).alias("rec"))


def ticks_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid tick records with their UTC event date, the rows of the
    date-partitioned ingest table."""
    recs = distinct_records(topic_records(_records(spark, data_dir), "ticks"))
    good, _ = parse_ticks(recs)
    return good.select("topic_partition", "msg_offset", "ts_ms", "word", "cnt",
                       utc_date_of_ms("ts_ms").alias("event_date"))


TICKS_INGEST_TABLE_SQL = f"""
SELECT topic_partition, msg_offset, ts_ms, word, cnt,
       CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date
FROM ({_TICKS_SQL.format(src='(SELECT DISTINCT * FROM inbound_lines)')})
"""


def topic_lines_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct topic record with its value upper-cased."""
    recs = distinct_records(_records(spark, data_dir))
    return recs.select("topic", "topic_partition", "msg_offset", upper_full("value").alias("value_upper"))


def relational_order_rows(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``order_id,amount,category_name`` lines: (rows for the relational
    table, quarantined raw rows)."""
    parts = F.split(F.col("value"), ",", -1)
    amount = parse_decimal_number(F.get(parts, 1))
    ok = F.coalesce(F.col("value").isNotNull() & (F.size(parts) == 3) & amount.isNotNull(), F.lit(False))
    tagged = recs.select("topic_partition", "msg_offset", "value", ok.alias("_ok"),
                         F.get(parts, 0).alias("order_id"), amount.alias("amount"),
                         F.get(parts, 2).alias("category_name"))
    good = tagged.where("_ok").select("topic_partition", "msg_offset", "order_id", "amount", "category_name")
    bad = tagged.where(~F.col("_ok")).select("topic_partition", "msg_offset", "value")
    return good, bad


def relational_order_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the relational order sink holds: each distinct valid record once."""
    recs = distinct_records(topic_records(_records(spark, data_dir), "order_rows"))
    good, _ = relational_order_rows(recs)
    return good.select("order_id", "amount", "category_name")


RELATIONAL_ORDER_SINK_SQL = r"""
WITH s AS (SELECT string_split(value, ',') AS f FROM (SELECT DISTINCT * FROM inbound_lines)
           WHERE topic = 'order_rows' AND value IS NOT NULL),
c AS (SELECT f[1] AS order_id, regexp_replace(f[2], '^ +| +$', '', 'g') AS a, f[3] AS category_name
      FROM s WHERE len(f) = 3)
SELECT order_id, CAST(a AS DOUBLE) AS amount, category_name FROM c
WHERE regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(a AS DOUBLE))
"""


def orders_topic_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines parsed, enriched with the category name valid at the
    record's time, and joined back into one line."""
    recs = distinct_records(topic_records(_records(spark, data_dir), "orders"))
    parts = F.split(F.col("value"), ",", -1)
    ok = F.coalesce(F.col("value").isNotNull() & (F.size(parts) >= 3), F.lit(False))
    parsed = recs.where(ok).select("topic_partition", "msg_offset", "msg_ts",
                                   F.get(parts, 0).alias("order_id"), F.get(parts, 1).alias("category_id"),
                                   F.get(parts, 2).alias("amount"))
    out = enrich_orders_as_of(parsed, read_table(spark, data_dir, "categories"), time_col="msg_ts")
    return out.select("topic_partition", "msg_offset", "out_line")


ORDERS_TOPIC_ENRICH_SQL = """
WITH r AS (SELECT DISTINCT * FROM inbound_lines WHERE topic = 'orders' AND value IS NOT NULL),
s AS (SELECT topic_partition, msg_offset, msg_ts, string_split(value, ',') AS f FROM r),
o AS (SELECT topic_partition, msg_offset, msg_ts, f[1] AS order_id, f[2] AS category_id, f[3] AS amount
      FROM s WHERE len(f) >= 3),
settled AS (SELECT category_id, updated_at, arg_max_null(name, (name IS NOT NULL, name)) AS name
            FROM categories GROUP BY category_id, updated_at),
iv AS (SELECT category_id, name, updated_at AS f,
              lead(updated_at) OVER (PARTITION BY category_id ORDER BY updated_at) AS t FROM settled)
SELECT o.topic_partition, o.msg_offset,
       concat_ws(',', coalesce(o.order_id, 'null'), coalesce(o.category_id, 'null'),
                 coalesce(o.amount, 'null'), coalesce(iv.name, 'null')) AS out_line
FROM o LEFT JOIN iv ON o.category_id = iv.category_id AND iv.f <= o.msg_ts
     AND (iv.t IS NULL OR o.msg_ts < iv.t)
"""


def event_window_job_from_lines(spark: SparkSession, data_dir: str, delay_ms: int = 2000,
                                size_ms: int = 5000) -> DataFrame:
    """Raw tick lines to fired per-word event-time windows with a 2 s delay:
    parse, stamp, drop late records, sum per window.

    Records without a calendar date take no part; one of them, far ahead, would
    make every later record late."""
    recs = distinct_records(topic_records(_records(spark, data_dir), "ticks"))
    good, _ = parse_ticks(recs)
    good = good.where(has_calendar_date("ts_ms"))
    stamped = wm.assign_watermark(good, "msg_ts", "ts_ms", delay_ms,
                                  tiebreak=["topic_partition", "msg_offset"])
    marked = wm.mark_late(stamped, "ts_ms", size_ms)
    return wm.fired_window_totals(marked, size_ms, ["word"], "cnt")


EVENT_WINDOW_JOB_FROM_LINES_SQL = f"""
WITH p AS ({_TICKS_SQL.format(src='(SELECT DISTINCT * FROM inbound_lines)')}),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY msg_ts, topic_partition, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms FROM p),
k AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s FROM m)
SELECT word, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       sum(cnt)::BIGINT AS total
FROM k WHERE watermark_ms IS NULL OR watermark_ms < s + 4999 GROUP BY ALL
"""


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick records that do not parse, with their raw text."""
    _, bad = parse_ticks(topic_records(_records(spark, data_dir), "ticks"))
    return bad




def numbers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of topic ``numbers`` that are not valid integers, with raw text."""
    _, bad = parse_numbers(topic_records(_records(spark, data_dir), "numbers"))
    return bad


NUMBERS_QUARANTINE_SQL = r"""
WITH t AS (SELECT topic_partition, msg_offset, value,
                  regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS v FROM inbound_lines
           WHERE topic = 'numbers')
SELECT topic_partition, msg_offset, value FROM t
WHERE CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END IS NULL
"""

TICK_QUARANTINE_SQL = f"""
SELECT topic_partition, msg_offset, value FROM inbound_lines i
WHERE topic = 'ticks' AND NOT EXISTS (
  SELECT 1 FROM ({_TICKS_SQL.format(src='inbound_lines')}) p
  WHERE p.topic_partition = i.topic_partition AND p.msg_offset = i.msg_offset)
"""


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: deliveries, distinct records, the range of offsets,
    how many of it never came, and records without a value."""
    record = _records(spark, data_dir).groupBy("topic", "topic_partition", "msg_offset").agg(
        F.count("*").alias("times"), F.count("value").alias("filled"))
    count = F.count("*")
    first, last = F.min("msg_offset"), F.max("msg_offset")
    return record.groupBy("topic", "topic_partition").agg(
        F.sum("times").alias("deliveries"), count.alias("records"), first.alias("first_offset"), last.alias("last_offset"),
        (last - first + 1 - count).alias("missing"), F.count_if(F.col("filled") == 0).alias("tombstones"))


TOPIC_DELIVERY_AUDIT_SQL = """
SELECT topic, topic_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS records, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(DISTINCT msg_offset) FILTER (WHERE value IS NULL) AS tombstones
FROM inbound_lines GROUP BY topic, topic_partition
"""
