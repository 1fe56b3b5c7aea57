"""Map columns and record identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def get_or_default(m: str | Column, key: str | Column, default) -> Column:
    """Value of ``key`` in map ``m``, or ``default`` when absent."""
    k = F.lit(key) if not isinstance(key, Column) else key
    return F.coalesce(F.try_element_at(_col(m), k), F.lit(default))


def has_key(m: str | Column, key: str | Column) -> Column:
    k = F.lit(key) if not isinstance(key, Column) else key
    return F.map_contains_key(_col(m), k)


def key_list(m: str | Column) -> Column:
    return F.map_keys(_col(m))


def record_uuid() -> Column:
    """A random identifier per record (not stable across re-execution; use a
    hash of the record's own key where stability matters)."""
    return F.expr("uuid()")


def pair_with_one(c: str | Column, name: str = "one") -> list[Column]:
    """``x`` to ``(x, 1)``, the input of a counting aggregate."""
    return [_col(c), F.lit(1).alias(name)]
