"""Count windows: windows closed by a number of records rather than by time.

Records are numbered 1, 2, ... in arrival order (per key, or over the whole
input) with the bucketed prefix scan, so numbering never funnels the input
through one task.  A window is then an ordinary group on its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.scan import Bucketing, running_row_number


def tumbling_count_windows(df: DataFrame, keys: list[str], order: str, value: str, size: int,
                           bucketing: Bucketing | None = None) -> DataFrame:
    """Sum of ``value`` over every ``size`` consecutive records of a key.

    Window k holds records ``size*(k-1)+1 .. size*k``; an incomplete tail
    never fires.  Output: keys, window_no, first_<order>, last_<order>, total.
    """
    numbered = running_row_number(df, keys, order, name="_rn", bucketing=bucketing)
    wno = (F.floor((F.col("_rn") - 1) / F.lit(size)) + 1).cast("long")
    return (numbered.withColumn("window_no", wno)
            .groupBy(*keys, "window_no")
            .agg(F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                 F.sum(F.col(value).cast("long")).alias("total"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == F.lit(size))
            .drop("_n"))


def sliding_count_windows(df: DataFrame, keys: list[str], order: str, value: str, size: int,
                          slide: int, bucketing: Bucketing | None = None) -> DataFrame:
    """Every ``slide`` records, the sum over the last ``size`` records at most.

    Firing k happens at record ``slide*k`` and covers records
    ``max(1, slide*k - size + 1) .. slide*k``.  Each record joins the at most
    ``ceil(size/slide)`` firings that cover it, so the work stays a plain
    grouped sum.  Output: keys, window_no, rows, total.
    """
    numbered = running_row_number(df, keys, order, name="_rn", bucketing=bucketing)
    rn = F.col("_rn")
    first_k = F.floor((rn + F.lit(slide - 1)) / F.lit(slide)).cast("long")
    last_k = F.floor((rn + F.lit(size - 1)) / F.lit(slide)).cast("long")
    exploded = numbered.select(*keys, value, "_rn",
                               F.explode(F.sequence(first_k, last_k)).alias("window_no"))
    return (exploded.groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("long")).alias("total"),
                 F.max("_rn").alias("_last"))
            .where(F.col("_last") == F.col("window_no") * F.lit(slide))
            .drop("_last"))

