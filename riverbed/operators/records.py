"""Stateless record operators: projections, filters, branches, unions, parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_int
from riverbed.functions.text import raw_fields


def project_by_position(df: DataFrame, positions: list[int]) -> DataFrame:
    """Pick and reorder columns by 0-based position."""
    cols = df.columns
    return df.select(*[F.col(cols[i]) for i in positions])


def filter_prefix(df: DataFrame, column: str, prefix: str, keep: bool = True) -> DataFrame:
    """Rows whose ``column`` starts (``keep``) or does not start with ``prefix``.

    Case-sensitive.  Rows with a null value are dropped either way.
    """
    starts = F.col(column).startswith(prefix)
    return df.where(starts if keep else ~starts)


def route_branches(df: DataFrame, predicate: Column, yes: str, no: str, name: str = "branch") -> DataFrame:
    """Tag every row with the branch of the two complementary predicates it
    satisfies; rows where the predicate is null go to neither branch."""
    tag = F.when(predicate, F.lit(yes)).when(~predicate, F.lit(no))
    return df.withColumn(name, tag).where(F.col(name).isNotNull())


def union_tagged(parts: list[tuple[str, DataFrame]], tag: str = "source") -> DataFrame:
    """Merge same-shaped inputs, keeping duplicates, with a column naming each
    row's input."""
    out = None
    for label, frame in parts:
        tagged = frame.select(F.lit(label).alias(tag), *frame.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def parse_delimited(df: DataFrame, value: str, specs: list[tuple[str, int, str]],
                    min_fields: int, exact_fields: bool = False,
                    delimiter: str = ",") -> tuple[Column, list[Column]]:
    """Cut ``value`` at every ``delimiter`` and pull typed fields.

    ``specs`` lists (name, 0-based index, kind) with kind ``int32``,
    ``int64``, ``text`` (non-empty, as received) or ``raw`` (as received).
    Returns the validity test and the parsed columns.
    """
    parts = raw_fields(value, delimiter)
    n = F.size(parts)
    valid = F.col(value).isNotNull() & ((n == min_fields) if exact_fields else (n >= min_fields))
    out = []
    for name, idx, kind in specs:
        raw = F.get(parts, idx)
        if kind == "int32":
            parsed = parse_int(raw, 32, trim=" ")
            valid = valid & parsed.isNotNull()
        elif kind == "int64":
            parsed = parse_int(raw, 64, trim=" ")
            valid = valid & parsed.isNotNull()
        elif kind == "text":
            parsed = raw
            valid = valid & (F.coalesce(F.length(raw), F.lit(0)) > 0)
        else:
            parsed = raw
        out.append(parsed.alias(name))
    return F.coalesce(valid, F.lit(False)), out


def parse_records(df: DataFrame, value: str, specs: list[tuple[str, int, str]],
                  min_fields: int, keep: list[str], quarantine: list[str],
                  exact_fields: bool = False, delimiter: str = ",") -> tuple[DataFrame, DataFrame]:
    """Parse delimited records into typed rows and quarantine the rest.

    Returns ``(parsed, quarantined)``: ``keep`` columns plus the fields of
    ``specs`` for valid records, and the ``quarantine`` columns (raw text
    included) for every other record.  Both read the same input plan.
    """
    valid, parsed = parse_delimited(df, value, specs, min_fields, exact_fields, delimiter)
    names = [name for name, _, _ in specs]
    extra = [c for c in quarantine if c not in keep]
    tagged = df.select(*keep, *extra, valid.alias("_valid"), *parsed)
    good = tagged.where(F.col("_valid")).select(*keep, *names)
    bad = tagged.where(~F.col("_valid")).select(*quarantine)
    return good, bad


def fail_on_invalid(df: DataFrame, valid: Column, message: str) -> DataFrame:
    """Strict mode: the job fails on the first row where ``valid`` is false."""
    return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit(message))))
