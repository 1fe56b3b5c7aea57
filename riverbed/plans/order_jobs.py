"""Jobs over ``category_orders`` and the ``categories`` dimension."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.numbers import is_money_amount, parse_money
from riverbed.functions.time import utc_instant
from riverbed.operators import enrich
from riverbed.sources.tables import read_table

SNAPSHOT_START = "2026-03-01 00:00:00"
ORDER_OUT = ["seq", "order_id", "category_id", "amount", "category_name", "out_line"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_orders")


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "categories")


def enrich_orders_as_of(orders: DataFrame, dim: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Each order with the category name valid when it arrived."""
    out = enrich.as_of_lookup(orders, dim, "category_id", time_col, "category_id", "updated_at",
                              "name", "category_name")
    return out.withColumn("out_line", enrich.join_text(["order_id", "category_id", "amount",
                                                         "category_name"]))


def category_enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the category name valid at their arrival time."""
    return enrich_orders_as_of(_orders(spark, data_dir), _dim(spark, data_dir)).select(*ORDER_OUT)


_SETTLED_SQL = """
settled AS (
  SELECT category_id, updated_at,
         arg_max_null(name, (name IS NOT NULL, name)) AS name
  FROM categories GROUP BY category_id, updated_at)
"""
CATEGORY_ENRICH_LOOKUP_SQL = f"""
WITH {_SETTLED_SQL},
iv AS (SELECT category_id, name, updated_at AS f,
              lead(updated_at) OVER (PARTITION BY category_id ORDER BY updated_at) AS t FROM settled),
j AS (SELECT o.seq, o.order_id, o.category_id, o.amount, coalesce(iv.name, 'null') AS category_name
      FROM category_orders o LEFT JOIN iv ON o.category_id = iv.category_id
           AND iv.f <= o.arrival_ts AND (iv.t IS NULL OR o.arrival_ts < iv.t))
SELECT *, concat_ws(',', coalesce(order_id, 'null'), coalesce(category_id, 'null'),
                    coalesce(amount, 'null'), category_name) AS out_line FROM j
"""


def category_enrich_snapshot(spark: SparkSession, data_dir: str,
                             start: str = SNAPSHOT_START) -> DataFrame:
    """Orders with category names from one snapshot taken at ``start``."""
    orders = _orders(spark, data_dir)
    out = enrich.snapshot_lookup(orders, _dim(spark, data_dir), "category_id", "category_id",
                                 "updated_at", "name", "category_name",
                                 as_of=utc_instant(start))
    return out.withColumn("out_line", enrich.join_text(
        ["order_id", "category_id", "amount", "category_name"])).select(*ORDER_OUT)


CATEGORY_ENRICH_SNAPSHOT_SQL = f"""
WITH snap AS (
  SELECT category_id, arg_max_null(name, (updated_at, name IS NOT NULL, name)) AS name FROM categories
  WHERE updated_at <= TIMESTAMPTZ '{SNAPSHOT_START}+00' GROUP BY category_id),
j AS (SELECT o.seq, o.order_id, o.category_id, o.amount, coalesce(s.name, 'null') AS category_name
      FROM category_orders o LEFT JOIN snap s ON o.category_id = s.category_id)
SELECT *, concat_ws(',', coalesce(order_id, 'null'), coalesce(category_id, 'null'),
                    coalesce(amount, 'null'), category_name) AS out_line FROM j
"""


def order_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order id in its latest received version (largest seq)."""
    orders = _orders(spark, data_dir).select("order_id", "seq", "arrival_ts", "category_id", "amount")
    return enrich.latest_by_key(orders, "order_id", "seq")


ORDER_UPSERT_LATEST_SQL = """
SELECT order_id, seq, arrival_ts, category_id, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS r FROM category_orders)
WHERE r = 1
"""


def category_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of well-formed amounts per current category name, each order once
    in its latest version."""
    latest = order_upsert_latest(spark, data_dir)
    dim = enrich.latest_versions(_dim(spark, data_dir), "category_id", "updated_at", "name",
                                 count_as=None).select(F.col("category_id").alias("_dk"),
                                                       F.col("name").alias("_dname"))
    named = latest.join(dim, latest["category_id"] == dim["_dk"], "left").select(
        "amount", F.coalesce(F.col("_dname"), F.lit(enrich.MISSING)).alias("category_name"))
    valid = is_money_amount("amount")
    return named.groupBy("category_name").agg(
        F.count(F.when(valid, 1)).cast("long").alias("orders"),
        F.count(F.when(~valid, 1)).cast("long").alias("invalid_orders"),
        F.coalesce(F.sum(F.when(valid, parse_money("amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("total"))


CATEGORY_AMOUNT_TOTALS_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS r
                 FROM category_orders) WHERE r = 1),
dim AS (SELECT category_id, arg_max_null(name, (updated_at, name IS NOT NULL, name)) AS name
        FROM categories GROUP BY category_id),
n AS (SELECT coalesce(d.name, 'null') AS category_name,
             coalesce(regexp_full_match(regexp_replace(l.amount, '^ +| +$', '', 'g'),
                                        '[0-9]+(\.[0-9]{1,2})?'), false) AS ok,
             regexp_replace(l.amount, '^ +| +$', '', 'g') AS a
      FROM latest l LEFT JOIN dim d ON l.category_id = d.category_id)
SELECT category_name, count(*) FILTER (WHERE ok)::BIGINT AS orders,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid_orders,
       coalesce(sum(CASE WHEN ok THEN CAST(a AS DECIMAL(20,2)) END), 0)::DECIMAL(20,2) AS total
FROM n GROUP BY category_name
"""


def dimension_latest_versions(spark: SparkSession, data_dir: str,
                              as_of: str | None = None) -> DataFrame:
    """One current row per category id, with its number of versions."""
    cutoff = None if as_of is None else utc_instant(as_of)
    out = enrich.latest_versions(_dim(spark, data_dir), "category_id", "updated_at", "name",
                                 as_of=cutoff)
    return out.select("category_id", "name", "updated_at", "versions")


DIMENSION_LATEST_VERSIONS_SQL = """
SELECT category_id, arg_max_null(name, (updated_at, name IS NOT NULL, name)) AS name,
       max(updated_at) AS updated_at, count(*)::BIGINT AS versions
FROM categories GROUP BY category_id
"""


