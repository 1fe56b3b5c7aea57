"""Column functions: strict parsing, window bounds, time literals, casing."""

from pyspark.sql import functions as F

from riverbed.functions.numbers import is_money_amount, parse_decimal_number, parse_int, parse_money
from riverbed.functions.text import upper_full
from riverbed.functions.time import utc_date_of_ms, utc_instant, window_end_ms, window_start_ms


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strict_integers(spark):
    # Deliberately malformed inputs, made up for the test.
    values = ["42", " 7 ", "\t-3\t", "+5", "007", "3.5", "1e3", "", " ", "12 34", "０７",
              "2147483648", "-2147483648", "abc", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_int("v", 32, trim=" \t")).collect()]
    assert got == [42, 7, -3, 5, 7, None, None, None, None, None, None, None, -2147483648, None, None]
    big = [r[0] for r in _one_col(spark, ["9223372036854775807", "9223372036854775808"]).select(
        parse_int("v", 64)).collect()]
    assert big == [9223372036854775807, None]


def test_money_and_decimals(spark):
    values = ["45", " 45 ", "12.5", "12.50", "12.", "12.345", "1,299", "-20", "3e2", "n/a", "", None]
    rows = _one_col(spark, values).select(is_money_amount("v").alias("ok"),
                                          parse_money("v").cast("string").alias("m")).collect()
    assert [r.ok for r in rows] == [True, True, True, True, False, False, False, False, False, False,
                                    False, False]
    assert [r.m for r in rows][:4] == ["45.00", "45.00", "12.50", "12.50"]
    nums = [r[0] for r in _one_col(spark, ["12", " 3.5 ", "-1e3", ".5", "NaN", "Infinity", "free", ""]).select(
        parse_decimal_number("v")).collect()]
    assert nums == [12.0, 3.5, -1000.0, 0.5, None, None, None, None]


def test_window_bounds_and_time_literals(spark):
    rows = _one_col(spark, [2345, 4999, 5000, -1, -5000, -5001], "long").select(
        window_start_ms("v", 5000).alias("s"), window_end_ms("v", 5000).alias("e")).collect()
    assert [(r.s, r.e) for r in rows] == [(0, 5000), (0, 5000), (5000, 10000), (-5000, 0), (-5000, 0),
                                          (-10000, -5000)]
    r = spark.range(1).select(F.unix_micros(utc_instant("2026-03-01 00:00:00")).alias("u"),
                              utc_date_of_ms(F.lit(-1)).cast("string").alias("d")).first()
    assert r.u == 1772323200000000 and r.d == "1969-12-31"


def test_full_unicode_upper(spark):
    values = ["straße", "ﬁne", "ǆ", "日本", "\tmixed Case\x0b"]
    got = [r[0] for r in _one_col(spark, values).select(upper_full("v")).collect()]
    assert got == [v.upper() for v in values]


def test_numbers_reject_line_breaks_and_far_times_have_no_date(spark):
    texts = spark.createDataFrame([("42",), (" 42 ",), ("42\r",), ("42\n",), ("42 \n",)], "v string")
    for check in (parse_int("v").isNotNull(), is_money_amount("v"), parse_decimal_number("v").isNotNull()):
        assert [bool(r[0]) for r in texts.select(check).collect()] == [True, True, False, False, False]
    times = spark.createDataFrame([(0,), (1_772_323_200_000_000_000,), (-1,), (None,)], "ms long")
    assert [str(r[0]) for r in times.select(utc_date_of_ms("ms")).collect()] == ["1970-01-01", "None", "1969-12-31", "None"]
