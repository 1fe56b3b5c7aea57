"""User functions, from cheapest to most general.

Prefer a Column expression.  When user code must run in Python, these
helpers run it on Arrow batches (pandas UDFs, ``mapInPandas``) rather than
row by row, and give per-partition setup and teardown where a resource
(a connection, a model) must be opened once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function as a pandas UDF usable in ``select``,
    ``where`` (boolean result) or ``groupBy`` (as a key expression)."""
    return F.pandas_udf(fn, return_type)


def map_partitions_with_resource(df: DataFrame, open_resource: Callable[[], object],
                                 apply: Callable[[object, pd.DataFrame], pd.DataFrame],
                                 schema: str, close_resource: Callable[[object], None] | None = None) -> DataFrame:
    """Run ``apply(resource, batch)`` over Arrow batches, opening the resource
    once per task before the first batch and closing it after the last, also
    when the task fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield apply(resource, batch)
        finally:
            if close_resource is not None:
                close_resource(resource)
    return df.mapInPandas(run, schema)


def table_function(cls: type, return_type: str):
    """Register a Python class with ``eval(self, *args)`` yielding tuples as a
    table function: one input row to any number of typed rows, used with a
    lateral join (``df.lateralJoin(fn(F.col(...).outer()))``) or in SQL."""
    return F.udtf(cls, returnType=return_type)


def grouped_fold(df: DataFrame, keys: list[str], value: str, fold: Callable[[pd.Series], object],
                 return_type: DataType | str, out: str = "acc") -> DataFrame:
    """Aggregate each group's ``value`` with a user function over the group's
    values (a grouped-aggregate pandas UDF).  The whole group is one pandas
    Series, so use it for bounded groups; for running or hot-key folds use
    the built-in aggregates in ``riverbed.operators.rolling``."""
    def fold_group(values: pd.Series) -> object:
        return fold(values)

    agg = F.pandas_udf(fold_group, return_type)
    return df.groupBy(*keys).agg(agg(F.col(value)).alias(out))


def transform_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One-to-one (or one-to-many) custom operator over Arrow batches; the
    function receives and returns pandas frames, so columns such as a
    record's timestamp can be carried through unchanged."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)
