"""Running (prefix) aggregates in arrival order without a hot task.

A running aggregate per key is naturally a window ``partitionBy(keys)
.orderBy(seq)``.  That plan sends every row of a key to one task, and with
no key at all it sends the whole input to one task.  When one key holds a
third of the rows, that task holds a third of the data.

Here the ordering column is cut into contiguous ranges ("buckets").  Each
(key, bucket) is scanned by its own window task, and what the earlier
buckets of the same key contribute -- their sum, count, maximum or minimum
-- is computed from a small per-bucket summary and added in with one join.
The big input is shuffled once, on (key, bucket).

Only keys with a large share of all rows need that.  The others, however many
there are, are scanned whole in one window task each and have no summary, so
that the second step has a few rows per bucket and not one per rare key.

Frames:
  ``rows``    every row up to and including this one (ties in the order
              column are taken in any order; use it when tied rows are
              identical copies, or add ``tiebreak`` columns);
  ``rows_before`` every row strictly before this one (for an order made
              unique by ``tiebreak`` columns);
  ``before``  rows whose order value is strictly smaller;
  ``upto``    rows whose order value is smaller or equal (ties included).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMBINE_KINDS = ("sum", "count", "max", "min")
WHOLE = -1  # the bucket of keys that are scanned whole


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name`` = ``kind`` of ``expr``."""

    name: str
    kind: str
    expr: Column
    frame: str = "rows"

    def __post_init__(self):
        if self.kind not in _COMBINE_KINDS:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")
        if self.frame not in ("rows", "rows_before", "before", "upto"):
            raise ValueError(f"unsupported frame {self.frame!r}")


@dataclass(frozen=True)
class Bucketing:
    """Contiguous ranges of the numeric ordering value: ``(v - low) div width``.

    ``low`` and ``width`` are numbers or scalar columns (for example scalar
    subqueries measured on the input), so a plan can be built without
    running anything.
    """

    low: Column | int
    width: Column | int

    def bucket(self, ordinal: str, work: DataFrame) -> DataFrame:
        """Add ``_bkt`` to ``work`` from its long column ``ordinal``: integer
        floor division, exact for any long and monotone in the order."""
        lo = self.low if isinstance(self.low, Column) else F.lit(self.low)
        w = self.width if isinstance(self.width, Column) else F.lit(self.width)
        work = work.withColumn("_blo", lo.cast("long")).withColumn("_bw", w.cast("long"))
        off = f"({ordinal} - _blo)"
        expr = f"CASE WHEN {off} >= 0 THEN {off} div _bw ELSE -((_blo - {ordinal} + _bw - 1) div _bw) END"
        return work.withColumn("_bkt", F.expr(expr)).drop("_blo", "_bw")


def ordinal(df: DataFrame, order: str) -> Column:
    """The ordering column as a long: timestamps become epoch microseconds."""
    dtype = df.schema[order].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(order).cast("timestamp"))
    return F.col(order).cast("long")


def key_hash(keys: list[str]) -> Column:
    """One long per key; equal keys have equal ones."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def default_bucket_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


@dataclass(frozen=True)
class QuantileBucketing:
    """Bucket boundaries at approximate quantiles of the ordering value, the
    way a range partitioner picks them: each bucket holds about the same
    number of rows however unevenly the order column is spread.

    With ``split_ties`` every row's value is offset by a random fraction in
    ``[0, 1)`` (the ordering values are integers), so rows sharing one
    ordering value -- interchangeable copies -- can fall into several
    consecutive buckets, and one value holding a third of all rows is still
    spread over many tasks.  A split value is fenced into buckets holding
    only that value.  Valid for the ``rows`` frame without tiebreak columns
    (tied rows in any order) and for the ``before`` frame, whose carry then
    leaves out earlier buckets of the row's own value.

    ``frequent`` has the hashes of the keys whose rows are cut into buckets; rows
    of other keys share the bucket ``WHOLE``.  If it is None, all keys are cut.
    """

    splits: tuple[float, ...]
    split_ties: bool = False
    seed: int = 7
    low: int = 0
    steps: int = 1024
    frequent: tuple[int, ...] | None = None

    def without_tie_splitting(self) -> "QuantileBucketing":
        return replace(self, split_ties=False)

    def value(self, ordinal: str) -> Column:
        """The ordering value above ``low``, with a fraction of ``steps`` parts
        that a double holds exactly, so it never rounds up to the next value."""
        base = (F.col(ordinal) - F.lit(self.low)).cast("double")
        return base + F.floor(F.rand(self.seed) * self.steps) / self.steps if self.split_ties else base

    def bucket(self, ordinal: str, work: DataFrame) -> DataFrame:
        """Add ``_bkt``: the index of the range holding the row's value (a
        JVM binary search over the boundaries)."""
        if not self.splits:
            return work.withColumn("_bkt", F.lit(0).cast("long"))
        from pyspark.ml.feature import Bucketizer

        splits = [float("-inf"), *self.splits, float("inf")]
        tagged = work.withColumn("_bv", self.value(ordinal))
        bucketed = Bucketizer(splits=splits, inputCol="_bv", outputCol="_bvb", handleInvalid="keep").transform(tagged)
        return bucketed.withColumn("_bkt", F.col("_bvb").cast("long")).drop("_bv", "_bvb")


def plan_bucketing(df: DataFrame, order: str, buckets: int | None = None,
                   split_ties: bool = False, keys: list[str] | None = None) -> QuantileBucketing:
    """Choose ``buckets`` contiguous ranges of the ordering column holding
    about equal numbers of rows, for scans per ``keys``.

    One pass over the ordering and key columns sketches the quantiles and the
    keys that hold more rows than a bucket.  Only the boundaries and the hashes
    of those keys, fewer than ``buckets`` of each, reach the driver.  A key that
    the sketch misses has few more rows than a bucket and is scanned whole.
    """
    buckets = buckets or default_bucket_count(df)
    ordinals = df.select(ordinal(df, order).alias("_o"), key_hash(keys or []).alias("_h"))
    shape = QuantileBucketing(())
    if split_ties:
        least, most = ordinals.agg(F.min("_o"), F.max("_o")).first()
        spare = 52 - (0 if least is None else (most - least).bit_length())
        split_ties = spare > 0  # else doubles have no room for a fraction
        if split_ties:
            shape = QuantileBucketing((), True, low=least or 0, steps=1 << min(spare, 20))
    if buckets < 2:
        return shape
    probs = [i / buckets for i in range(1, buckets)]
    sketches = [F.percentile_approx("_bv", probs, max(100, 4 * buckets)), F.count("*")]
    if keys:
        sketches.append(F.expr(f"approx_top_k(_h, {buckets}, {min(16 * buckets, 1_000_000)})"))
    bounds, rows, *top = ordinals.select(shape.value("_o").alias("_bv"), "_h").agg(*sketches).first()
    inner = set(bounds or [])
    if keys:
        shape = replace(shape, frequent=tuple(t["item"] for t in top[0] or [] if t["count"] * buckets > rows))
    if split_ties:
        # A boundary inside [v, v + 1) splits the rows tied at v; fencing
        # that range with boundaries at v and v + 1 keeps the split rows in
        # buckets of their own, apart from any other ordering value.
        inner |= {float(math.floor(b)) for b in inner} | {float(math.floor(b)) + 1.0 for b in inner}
    return replace(shape, splits=tuple(sorted(inner)))


def _row_order_is_reproducible(df: DataFrame) -> bool:
    """True when every partition of ``df`` yields its rows in the same order
    on every evaluation: no shuffle or sort sits between the scan and here."""
    if df.isStreaming:
        return False
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    unstable = ("Repartition", "Aggregate", "Join", "Window", "Sort", "Distinct", "Deduplicate",
                "Union", "Sample", "MapPartitions", "FlatMapGroups")
    return not any(name in plan for name in unstable)


def _default_literal(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    raise TypeError(f"unsupported key type {dtype}")


def null_safe_keys(df: DataFrame, keys: list[str], prefix: str = "_key") -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by (value-or-default, is-null) column pairs so that
    plain equality, hash partitioning and joins all treat nulls as one key."""
    cols: list[str] = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if field.nullable:
            v, n = f"{prefix}{i}v", f"{prefix}{i}n"
            df = df.withColumn(v, F.coalesce(F.col(k), _default_literal(field.dataType)))
            df = df.withColumn(n, F.col(k).isNull())
            cols += [v, n]
        else:
            cols.append(k)
    return df, cols


def _bucket_agg(kind: str, c: Column) -> Column:
    if kind == "count":
        return F.count(c)
    return getattr(F, kind)(c)


def _carry_agg(kind: str, c: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    return getattr(F, kind)(c)


def _window_agg(kind: str, c: Column) -> Column:
    return _bucket_agg(kind, c)


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0)))
    if kind == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def _strict_carry(summary: DataFrame, kcols: list[str], specs: list[Running]) -> DataFrame:
    """Carry for the ``before`` frame when tied rows were split: what buckets
    whose largest ordering value is below the bucket's smallest contribute.

    Each bucket appears twice in one small table: as a summary entry at its
    largest value and as a probe at its smallest; ordered by (value, probe
    first), the probe's preceding rows are exactly those buckets.
    """
    strict = [(i, s) for i, s in enumerate(specs) if s.frame == "before"]
    entries = summary.select(*kcols, F.col("_mx").alias("_po"), F.lit(1).alias("_pk"),
                             F.col("_bkt").alias("_pb"), *[F.col(f"_s{i}") for i, _ in strict])
    probes = summary.select(*kcols, F.col("_mn").alias("_po"), F.lit(0).alias("_pk"),
                            F.col("_bkt").alias("_pb"),
                            *[F.lit(None).cast(summary.schema[f"_s{i}"].dataType).alias(f"_s{i}")
                              for i, _ in strict])
    w = Window.partitionBy(*kcols).orderBy("_po", "_pk", "_pb").rowsBetween(Window.unboundedPreceding, -1)
    both = entries.unionByName(probes)
    out = both.select(*kcols, "_pk", F.col("_pb").alias("_bkt"),
                      *[_carry_agg(s.kind, F.col(f"_s{i}")).over(w).alias(f"_b{i}") for i, s in strict])
    return out.where(F.col("_pk") == 0).drop("_pk")


def running_aggregates(df: DataFrame, keys: list[str], order: str, specs: list[Running],
                       tiebreak: list[str] | None = None,
                       bucketing: "Bucketing | QuantileBucketing | None" = None) -> DataFrame:
    """Add one column per spec holding the running aggregate of each row.

    ``keys`` may be empty for a running aggregate over the whole input.
    Nulls in key columns form one key of their own.
    """
    original = df.columns
    work = df.withColumn("_ord", ordinal(df, order))
    # Splitting tied copies gives each row a random offset, evaluated once on
    # the summary side and once on the scan side; the two agree only when
    # rows reach this point in a reproducible order (straight from a scan).
    ties_free = (all(s.frame in ("rows", "before") for s in specs) and not tiebreak
                 and _row_order_is_reproducible(df))
    if "_bkt" not in original:
        bucketing = bucketing or plan_bucketing(df, order, split_ties=ties_free, keys=keys)
        if isinstance(bucketing, QuantileBucketing) and bucketing.split_ties and not ties_free:
            bucketing = bucketing.without_tie_splitting()
        work = bucketing.bucket("_ord", work)
    frequent = bucketing.frequent if isinstance(bucketing, QuantileBucketing) else None
    if frequent is not None:
        work = work.withColumn("_bkt", F.when(key_hash(keys).isin(*frequent), F.col("_bkt")).otherwise(F.lit(WHOLE)))
    work, kcols = null_safe_keys(work, keys)
    for i, s in enumerate(specs):
        work = work.withColumn(f"_v{i}", s.expr)

    # Two passes over the (column-pruned) input: the per-bucket summary is
    # combined map-side, so only one row per frequent key, bucket and task
    # crosses the network; the within-bucket scan is the one full shuffle.
    group = kcols + ["_bkt"]
    split = isinstance(bucketing, QuantileBucketing) and bucketing.split_ties
    strict = split and any(s.frame == "before" for s in specs)
    extents = [F.min("_ord").alias("_mn"), F.max("_ord").alias("_mx")] if strict else []
    cut = work if frequent is None else work.where(F.col("_bkt") != WHOLE)
    summary = cut.groupBy(*group).agg(
        *[_bucket_agg(s.kind, F.col(f"_v{i}")).alias(f"_s{i}") for i, s in enumerate(specs)], *extents)
    earlier = Window.partitionBy(*kcols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *group,
        *[_carry_agg(s.kind, F.col(f"_s{i}")).over(earlier).alias(f"_c{i}") for i, s in enumerate(specs)])
    if strict:
        carry = carry.join(_strict_carry(summary, kcols, specs), on=group, how="left")
        for i, s in enumerate(specs):
            if s.frame == "before":
                carry = carry.withColumn(f"_c{i}", F.col(f"_b{i}"))
        carry = carry.drop(*[f"_b{i}" for i, s in enumerate(specs) if s.frame == "before"])

    within_order = [F.col("_ord")] + [F.col(c) for c in (tiebreak or [])]
    base = Window.partitionBy(*group).orderBy(*within_order)
    frames = {
        "rows": base.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "rows_before": base.rowsBetween(Window.unboundedPreceding, -1),
        "before": Window.partitionBy(*group).orderBy("_ord").rangeBetween(Window.unboundedPreceding, -1),
        "upto": Window.partitionBy(*group).orderBy("_ord").rangeBetween(Window.unboundedPreceding, 0),
    }
    keep = [c for c in original if c not in group]
    scanned = work.select(
        *keep, *group,
        *[_window_agg(s.kind, F.col(f"_v{i}")).over(frames[s.frame]).alias(f"_w{i}")
          for i, s in enumerate(specs)])
    joined = scanned.join(carry, on=group, how="left")
    return joined.select(
        *original,
        *[_combine(s.kind, F.col(f"_c{i}"), F.col(f"_w{i}")).alias(s.name) for i, s in enumerate(specs)])


def running_row_number(df: DataFrame, keys: list[str], order: str, name: str = "rn",
                       tiebreak: list[str] | None = None,
                       bucketing: "Bucketing | QuantileBucketing | None" = None) -> DataFrame:
    """1-based position of each row within its key in ``order`` (ties arbitrary)."""
    return running_aggregates(df, keys, order, [Running(name, "count", F.lit(1))],
                              tiebreak=tiebreak, bucketing=bucketing)
