"""Rolling (per-record) aggregates per key and two-level totals.

Each input record emits the updated aggregate of its key, as a keyed
streaming sum/max/min would.  Batch forms run on the bucketed prefix scan in
``riverbed.operators.scan``, so a hot key is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.scan import Bucketing, Running, running_aggregates

_ASSOCIATIVE = ("sum", "max", "min")


def rolling_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str = "running_sum",
                bucketing: Bucketing | None = None) -> DataFrame:
    """Running sum of ``value`` per key, as a 64-bit integer."""
    return running_aggregates(df, keys, order, [Running(out, "sum", F.col(value).cast("long"))],
                              bucketing=bucketing)


def rolling_reduce(df: DataFrame, keys: list[str], order: str, value: str, fold: str = "sum",
                   out: str = "acc", bucketing: Bucketing | None = None) -> DataFrame:
    """Left fold of ``value`` per key, seeded by the key's first record.

    The fold must be associative to be split across tasks; ``sum``, ``max``
    and ``min`` are supported.  Sums are widened to 64 bits.
    """
    if fold not in _ASSOCIATIVE:
        raise ValueError(f"fold must be one of {_ASSOCIATIVE}, got {fold!r}")
    expr = F.col(value).cast("long") if fold == "sum" else F.col(value)
    return running_aggregates(df, keys, order, [Running(out, fold, expr)], bucketing=bucketing)


def rolling_extreme(df: DataFrame, keys: list[str], order: str, value: str, carried: list[str],
                    kind: str = "max", out: str | None = None,
                    bucketing: Bucketing | None = None) -> DataFrame:
    """Running max (or min) of ``value`` per key; the ``carried`` fields stay
    those of the key's first record, whichever record holds the extreme."""
    out = out or f"{kind}_{value}"
    first = F.struct(F.col(order).alias("o"), *[F.col(c) for c in carried])
    result = running_aggregates(
        df, keys, order,
        [Running(out, kind, F.col(value)), Running("_first", "min", first)],
        bucketing=bucketing)
    return result.select(*[c for c in df.columns if c not in carried],
                         *[F.col("_first")[c].alias(c) for c in carried], out)


def rolling_extreme_by(df: DataFrame, keys: list[str], order: str, value: str, payload: list[str],
                       kind: str = "max", prefix: str = "best_",
                       bucketing: Bucketing | None = None) -> DataFrame:
    """For each record, the whole record holding its key's running max (or min)
    of ``value`` so far; among equal values the earliest record wins."""
    if kind == "max":
        winner = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("t"),
                          F.col(order).alias("o"), *[F.col(c) for c in payload])
    elif kind == "min":
        winner = F.struct(F.col(value).alias("v"), F.col(order).alias("t"),
                          F.col(order).alias("o"), *[F.col(c) for c in payload])
    else:
        raise ValueError("kind must be max or min")
    result = running_aggregates(df, keys, order, [Running("_best", kind, winner)], bucketing=bucketing)
    return result.select(
        *df.columns,
        F.col("_best.o").alias(f"{prefix}{order}"),
        *[F.col("_best")[c].alias(f"{prefix}{c}") for c in payload],
        F.col("_best.v").alias(f"{prefix}{value}"))


def totals_by_levels(df: DataFrame, levels: list[str], value: str) -> DataFrame:
    """Totals of ``value`` per each level column independently, in one pass.

    A ``GROUPING SETS`` aggregate: one row per (level, name), where name is
    the level column's value.  Equal names under different parents merge.
    """
    grouped = df.groupingSets([[c] for c in levels], *levels).agg(
        F.sum(F.col(value).cast("long")).alias("total"),
        F.grouping_id().alias("_gid"))
    n = len(levels)
    level = None
    name = None
    for i, c in enumerate(levels):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        level = F.when(cond, F.lit(c)) if level is None else level.when(cond, F.lit(c))
        name = F.when(cond, F.col(c)) if name is None else name.when(cond, F.col(c))
    return grouped.select(level.alias("level"), name.cast("string").alias("name"), "total")


def running_totals_by_levels(df: DataFrame, levels: list[str], order: str, value: str,
                             outs: list[str], bucketing: Bucketing | None = None) -> DataFrame:
    """After each record, the updated total of each of its level values.

    A null level value has no total (null output).  Records tied in
    ``order`` (redelivered copies) are ranked by one shared tiebreak, so the
    n-th copy sees the same records at every level.
    """
    out = df.withColumn("_tie", F.monotonically_increasing_id())
    for level, name in zip(levels, outs):
        out = running_aggregates(out, [level], order,
                                 [Running(name, "sum", F.col(value).cast("long"))],
                                 tiebreak=["_tie"], bucketing=bucketing)
        out = out.withColumn(name, F.when(F.col(level).isNotNull(), F.col(name)))
    return out.drop("_tie")


def totals_as_maps(totals: DataFrame, map_names: dict[str, str]) -> DataFrame:
    """Turn (level, name, total) rows into one row of name-to-total maps.

    The aggregated totals have one row per distinct name, so the maps are as
    large as the set of names, not the input."""
    aggs = []
    for level, out in map_names.items():
        entry = F.when((F.col("level") == level) & F.col("name").isNotNull(),
                       F.struct(F.col("name").alias("k"), F.col("total").alias("v")))
        aggs.append(F.map_from_entries(F.coalesce(F.collect_list(entry),
                                                  F.array().cast("array<struct<k:string,v:bigint>>")))
                    .alias(out))
    return totals.agg(*aggs)
