"""Jobs over ``regional_sales``: running extremes and two-level totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import partitioning, records, rolling
from riverbed.operators.folds import Aggregate, aggregate_by_key, rolling_fold
from riverbed.operators.scan import plan_bucketing
from riverbed.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regional_sales")


def _with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).where(F.col("amount").isNotNull())


def rolling_reduce(spark: SparkSession, data_dir: str, fold: str = "sum") -> DataFrame:
    """Running fold of amount per province, seeded by its first sale."""
    out = rolling.rolling_reduce(_with_amount(spark, data_dir).select("sale_id", "province", "amount"),
                                 ["province"], "sale_id", "amount", fold=fold, out="acc")
    return out.select("sale_id", "province", "acc")


ROLLING_REDUCE_SQL = """
SELECT sale_id, province, sum(amount) OVER (PARTITION BY province ORDER BY sale_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS acc
FROM regional_sales WHERE amount IS NOT NULL
"""


def amount_alone(sale) -> tuple[int, int, int]:
    """Lowest and highest amount and the largest rise of a single sale."""
    return sale.amount, sale.amount, 0


def join_rises(x: tuple, y: tuple) -> tuple[int, int, int]:
    """The same for two neighbouring stretches of sales, ``x`` the earlier."""
    return min(x[0], y[0]), max(x[1], y[1]), max(x[2], y[2], y[1] - x[0])


def rolling_reduce_custom_fold(spark: SparkSession, data_dir: str, single=amount_alone, merge=join_rises,
                               state: str = "low BIGINT, high BIGINT, rise BIGINT") -> DataFrame:
    """Running fold per province with the given functions; by default the
    largest rise from an earlier to a later amount."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "amount")
    return rolling_fold(sales, ["province"], "sale_id", single, merge, state).drop("amount")


ROLLING_REDUCE_CUSTOM_FOLD_SQL = """
WITH m AS (SELECT sale_id, province, amount, row_number() OVER (ORDER BY sale_id) AS n FROM regional_sales WHERE amount IS NOT NULL),
l AS (SELECT *, min(amount) OVER (PARTITION BY province ORDER BY n) AS low, max(amount) OVER (PARTITION BY province ORDER BY n) AS high FROM m)
SELECT sale_id, province, low::BIGINT AS low, high::BIGINT AS high,
       max(amount - low::BIGINT) OVER (PARTITION BY province ORDER BY n)::BIGINT AS rise FROM l
"""


class DigitSpread(Aggregate):
    """Refunds, and how many other amounts have one digit, two digits and so on up to ten."""

    state = output = "refunds BIGINT, by_digits ARRAY<BIGINT>"

    def empty(self):
        return 0, [0] * 10

    def add(self, state, sale):
        refunds, by_digits = state
        if sale.amount < 0:
            return refunds + 1, by_digits
        by_digits[len(str(sale.amount)) - 1] += 1
        return state

    def merge(self, one, other):
        return one[0] + other[0], [a + b for a, b in zip(one[1], other[1])]


def province_user_aggregate(spark: SparkSession, data_dir: str, agg: Aggregate | None = None) -> DataFrame:
    """Each province's sales under the given aggregate; by default the spread
    of amounts by number of digits."""
    return aggregate_by_key(_with_amount(spark, data_dir).select("province", "amount"), ["province"], agg or DigitSpread())


PROVINCE_USER_AGGREGATE_SQL = """
SELECT province, count(*) FILTER (WHERE amount < 0) AS refunds,
       list_transform(range(1, 11), lambda n: len(list_filter(list(amount), lambda a: a >= 0 AND len(a::VARCHAR) = n))::BIGINT) AS by_digits
FROM regional_sales WHERE amount IS NOT NULL GROUP BY province
"""


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running max amount per province; city stays the province's first."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "city", "amount")
    out = rolling.rolling_extreme(sales, ["province"], "sale_id", "amount", ["city"], "max",
                                  out="max_amount")
    return out.select("sale_id", "province", "city", "max_amount")


_EXTREME_SQL = """
SELECT sale_id, province,
       first_value(city) OVER (PARTITION BY province ORDER BY sale_id) AS city,
       {fn}(amount) OVER (PARTITION BY province ORDER BY sale_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {out}
FROM regional_sales WHERE amount IS NOT NULL
"""
ROLLING_MAX_SQL = _EXTREME_SQL.format(fn="max", out="max_amount")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running min amount per province; city stays the province's first."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "city", "amount")
    out = rolling.rolling_extreme(sales, ["province"], "sale_id", "amount", ["city"], "min",
                                  out="min_amount")
    return out.select("sale_id", "province", "city", "min_amount")


ROLLING_MIN_SQL = _EXTREME_SQL.format(fn="min", out="min_amount")


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, the record holding its province's running max amount."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "city", "amount")
    out = rolling.rolling_extreme_by(sales, ["province"], "sale_id", "amount", ["city"], "max")
    return out.select("sale_id", "province", "best_sale_id", "best_city", "best_amount")


_BY_SQL = """
WITH r AS (
  SELECT sale_id, province, city, amount,
         {fn}({{'v': amount, 't': {t}, 'o': sale_id, 'city': city}}) OVER (PARTITION BY {part} ORDER BY sale_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM regional_sales WHERE amount IS NOT NULL)
SELECT sale_id, province, {extra} b.o AS best_sale_id, {city} b.v AS best_amount FROM r
"""
ROLLING_MAX_BY_SQL = _BY_SQL.format(fn="max", t="-sale_id", part="province", extra="",
                                    city="b.city AS best_city,")


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, the record holding its province's running min amount."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "city", "amount")
    out = rolling.rolling_extreme_by(sales, ["province"], "sale_id", "amount", ["city"], "min")
    return out.select("sale_id", "province", "best_sale_id", "best_city", "best_amount")


ROLLING_MIN_BY_SQL = _BY_SQL.format(fn="min", t="sale_id", part="province", extra="",
                                    city="b.city AS best_city,")


def rolling_max_by_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running max record keyed by (province, city); earliest wins ties."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "city", "amount")
    out = rolling.rolling_extreme_by(sales, ["province", "city"], "sale_id", "amount", [], "max")
    return out.select("sale_id", "province", "city", "best_sale_id", "best_amount")


ROLLING_MAX_BY_COMPOSITE_SQL = _BY_SQL.format(fn="max", t="-sale_id", part="province, city",
                                              extra="city,", city="")


def totals_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per province and, independently, per city name."""
    return rolling.totals_by_levels(_with_amount(spark, data_dir), ["province", "city"], "amount")


TOTALS_TWO_LEVEL_SQL = """
SELECT 'province' AS level, province AS name, sum(amount)::BIGINT AS total
FROM regional_sales WHERE amount IS NOT NULL GROUP BY province
UNION ALL
SELECT 'city', city, sum(amount)::BIGINT FROM regional_sales WHERE amount IS NOT NULL GROUP BY city
"""


def totals_two_level_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each sale, the updated total of its province and its city name."""
    sales = _with_amount(spark, data_dir).select("sale_id", "province", "city", "amount")
    bucketing = plan_bucketing(sales, "sale_id")
    out = rolling.running_totals_by_levels(sales, ["province", "city"], "sale_id", "amount",
                                           ["province_total", "city_total"], bucketing=bucketing)
    return out.select("sale_id", "province", "city", "province_total", "city_total")


TOTALS_TWO_LEVEL_RUNNING_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY sale_id) AS copy_no
           FROM regional_sales WHERE amount IS NOT NULL)
SELECT sale_id, province, city,
       sum(amount) OVER (PARTITION BY province ORDER BY sale_id, copy_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS province_total,
       CASE WHEN city IS NOT NULL THEN sum(amount) OVER (PARTITION BY city ORDER BY sale_id, copy_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT END AS city_total
FROM c
"""


def totals_as_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-level totals as two maps: city name to total, province to total."""
    totals = totals_two_level(spark, data_dir)
    return rolling.totals_as_maps(totals, {"city": "city_totals", "province": "province_totals"})


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """From (province, city, amount) keep amount, then province, by position."""
    sales = _sales(spark, data_dir).select("province", "city", "amount")
    return records.project_by_position(sales, [2, 0])


PROJECT_COLUMNS_SQL = "SELECT amount, province FROM regional_sales"


def partition_by_composite_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Sales redistributed so all records of a (province, city) pair share a
    partition."""
    sales = _sales(spark, data_dir).select("sale_id", "province", "city", "amount")
    return partitioning.by_key(sales, ["province", "city"], n)


def partition_broadcast(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every sale delivered to each of n partitions."""
    sales = _sales(spark, data_dir).select("sale_id", "province", "city", "amount")
    return partitioning.broadcast_rows(sales, n)


PARTITION_BROADCAST_SQL = """
SELECT sale_id, province, city, amount, p::INTEGER AS partition_id
FROM regional_sales, range(4) t(p)
"""
