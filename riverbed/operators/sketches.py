"""Approximate aggregates in bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), merged
  map-side like any other partial aggregate.
* Frequent items of a table use Spark's own sketch; those of a stream use the
  Misra-Gries summary: every task keeps at most
  ``k`` counters, summaries merge by adding counters and subtracting the
  (k+1)-th largest, and each count is under-estimated by at most
  ``N / (k + 1)`` (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, rsd: float = 0.01):
    return F.approx_count_distinct(col, rsd)


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _task_summary(k: int, item: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            vc = batch[item].value_counts()
            total += int(vc.sum())
            counts = _prune(counts.add(vc, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": counts.index.astype(object), "c": counts.values.astype("int64")})
        # One extra row carries the task's item total for N.
        out = pd.concat([out, pd.DataFrame({"item": [None], "c": [total]})], ignore_index=True)
        yield out
    return run


def misra_gries(df: DataFrame, item: str, k: int = 5000) -> tuple[DataFrame, Column]:
    """Misra-Gries counters over the non-null values of ``item``.

    Returns ``(summary, n)``: summary rows (item, c) for at most about ``k``
    items, each count under-estimated by at most ``n / (k + 1)``, and ``n``
    the number of non-null values as a scalar column.  Tasks summarise
    their rows with vectorised counts; the merge adds at most ``k`` counters
    per task and subtracts the (k+1)-th largest merged counter.  The cut and
    the total are scalar subqueries of the same plan, so nothing runs until
    the summary is used.
    """
    values = df.select(F.col(item).cast("string").alias("item")).where(F.col("item").isNotNull())
    per_task = values.mapInPandas(_task_summary(k, "item"), schema="item string, c long")
    merged = per_task.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("c").alias("c"))
    n = per_task.where(F.col("item").isNull()).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")).scalar()
    # The (k+1)-th largest merged counter: a top-(k+1) per partition, merged.
    top = merged.orderBy(F.col("c").desc()).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > F.lit(k), F.min("c")).otherwise(F.lit(0)).alias("cut")).scalar()
    summary = merged.where(F.col("c") > cut).select("item", (F.col("c") - cut).alias("c"))
    return summary, n


def heavy_hitters(df: DataFrame, item: str, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Items making up at least ``share`` of the non-null values, with estimated
    counts.  Reports every item at or above ``share`` and none below half of it.

    Spark's frequent-items sketch tracks ``tracked`` items per task and merges
    them; its counts are off by far less than a thousandth of all values."""
    values = df.select(F.col(item).cast("string").alias("item")).where(F.col("item").isNotNull())
    top = F.expr(f"approx_top_k(item, {int(2 / share)}, {tracked})")
    found = values.agg(F.count("*").alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("count") >= F.col("n") * F.lit(0.75 * share)).select(
        F.col("item").alias(item), F.col("count").cast("double").alias("est_rows"))
