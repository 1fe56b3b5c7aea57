"""Dimension enrichment and latest-version tables.

A dimension table holds one row per *version* of a key.  Enrichment either
looks up the version valid when each fact arrived (``as_of_lookup``), or a
snapshot frozen at job start (``snapshot_lookup``).  Each fact yields exactly
one output row, with the text ``null`` for a miss.

The joins carry no hint: Spark broadcasts the dimension when its size at run
time allows that, and otherwise shuffles, splitting a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = "null"


def _version_rank(key: str, version: str, name: str) -> Window:
    # Newest version first; among equal versions the greatest name, null lowest.
    return Window.partitionBy(key).orderBy(F.col(version).desc(), F.col(name).desc_nulls_last())


def settle_versions(dim: DataFrame, key: str, version: str, name: str) -> DataFrame:
    """One row per (key, version): duplicate rows sharing a version are settled
    by taking the greatest name (null lowest)."""
    best = F.max_by(F.col(name), F.struct(F.col(name).isNotNull(), F.col(name)))
    return dim.groupBy(key, version).agg(best.alias(name))


def latest_versions(dim: DataFrame, key: str, version: str, name: str,
                    as_of: Column | str | None = None, count_as: str | None = "versions") -> DataFrame:
    """Current row per key among versions at or before ``as_of`` (all rows when
    None): the newest version, ties broken by the greatest name, null lowest.
    With ``count_as`` the number of such versions is added."""
    if as_of is not None:
        cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
        dim = dim.where(F.col(version) <= cutoff)
    pick = F.max(F.struct(F.col(version).alias("v"), F.col(name).isNotNull().alias("n"),
                          F.col(name).alias("name")))
    aggs = [pick.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = dim.groupBy(key).agg(*aggs)
    return grouped.select(key, F.col("_best.name").alias(name), F.col("_best.v").alias(version),
                          *([count_as] if count_as else []))


def version_intervals(dim: DataFrame, key: str, version: str, name: str) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of each settled version."""
    settled = settle_versions(dim, key, version, name)
    nxt = F.lead(F.col(version)).over(Window.partitionBy(key).orderBy(version))
    return settled.select(key, F.col(name), F.col(version).alias("valid_from"), nxt.alias("valid_to"))


def as_of_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, fact_time: str, key: str,
                 version: str, name: str, out: str) -> DataFrame:
    """Append the dimension ``name`` valid at each fact's ``fact_time``.

    Equi-join on the exact key plus the validity interval; at most one
    version matches, so every fact keeps exactly one row.  Misses, null keys
    and null names give the text ``null``.
    """
    iv = version_intervals(dim, key, version, name).select(
        F.col(key).alias("_dk"), F.col(name).alias("_dname"), "valid_from", "valid_to")
    cond = ((facts[fact_key] == iv["_dk"]) & (iv["valid_from"] <= facts[fact_time])
            & (iv["valid_to"].isNull() | (facts[fact_time] < iv["valid_to"])))
    joined = facts.join(iv, cond, "left")
    return joined.select(*facts.columns, F.coalesce(F.col("_dname"), F.lit(MISSING)).alias(out))


def snapshot_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, key: str, version: str,
                    name: str, out: str, as_of: str | Column | None = None) -> DataFrame:
    """Append the dimension ``name`` from one snapshot (latest versions at
    ``as_of``), the same for every fact; misses give ``null``."""
    snap = latest_versions(dim, key, version, name, as_of=as_of, count_as=None).select(
        F.col(key).alias("_dk"), F.col(name).alias("_dname"))
    joined = facts.join(snap, facts[fact_key] == snap["_dk"], "left")
    return joined.select(*facts.columns, F.coalesce(F.col("_dname"), F.lit(MISSING)).alias(out))


def join_text(cols: list[str], sep: str = ",") -> Column:
    """Fields joined by ``sep``, a null written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in cols])


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Each key's row with the largest ``order`` (copies of it are one row).

    A grouped max over a struct: partial aggregation keeps one candidate per
    key per task before the shuffle, so re-sent keys never pile up."""
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in others]))
    return df.groupBy(key).agg(best.alias("_b")).select(key, "_b.*")
