"""Folds with a user's own functions, for keys of any size.

Both forms fold pieces of a key in separate tasks and merge the results, so the
user's merge function must be associative.  States are tuples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from riverbed.session import scratch_folder

Merge = Callable[[tuple, tuple], tuple]
_HELD = 100_000  # states that a task holds before it passes them on


def _arrow(schema: StructType) -> pa.Schema:
    return to_arrow_schema(schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in batch.columns)) if batch.num_columns else iter(())


# ------------------------------------------------------------ running folds

def _fold_part(batches: Iterator[pa.RecordBatch], single: Callable[[Row], tuple], merge: Merge, n_keys: int, names: list[str],
               schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each row with its key's fold within this part of the order; at the end each key's last fold."""
    part, shape, folds = TaskContext.get().partitionId(), Row(*names), {}
    nothing = (None,) * (len(names) - n_keys)
    for batch in batches:
        out = []
        for values in _rows(batch):
            key, state = values[:n_keys], single(shape(*values))
            state = folds[key] = merge(folds[key], state) if key in folds else state
            out.append((part, False, *values, *state))
        yield _batch(out, schema)
    yield _batch([(part, True, *key, *nothing, *state) for key, state in folds.items()], schema)


def _carry(batches: Iterator[pa.RecordBatch], merge: Merge, n_keys: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """For each part but a key's first, the fold of all parts before; rows come by key and part."""
    key = state = None
    for batch in batches:
        out = []
        for part, *values in _rows(batch):
            own, last = tuple(values[:n_keys]), tuple(values[n_keys:])
            if own != key:
                key, state = own, last
                continue
            out.append((part, *own, *state))
            state = merge(state, last)
        yield _batch(out, schema)


def _add_carry(batches: Iterator[pa.RecordBatch], merge: Merge, width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for values in _rows(batch):
            row, state, before, carried = values[:-2 * width - 1], values[-2 * width - 1:-width - 1], values[-width - 1:-1], values[-1]
            out.append((*row, *(merge(before, state) if carried else state)))
        yield _batch(out, schema)


def rolling_fold(df: DataFrame, keys: list[str], order: str, single: Callable[[Row], tuple], merge: Merge, state: str) -> DataFrame:
    """``df`` with the running fold of each key's rows by ``order``, the row's own included.

    ``single`` gives the state of one row, ``merge`` joins the states of two
    neighbouring stretches of rows, the earlier first; it need not be commutative.
    ``state`` lists the state's columns, which are added.  Rows that tie in
    ``order`` are taken in any order.

    The order is cut into parts of about equal size, one task each.  Only keys
    found in several parts need the second step, which has a row per key and part.
    """
    spark = df.sparkSession
    state_type = _parse_datatype_string(state)
    added = [f"_f{k}" for k in range(len(state_type))]
    others = [c for c in df.columns if c not in keys]
    # Repeated rows may hold a large share of all, so that a part can end between them.
    cut = df.select(*keys, *others, F.monotonically_increasing_id().alias("_tie")).repartitionByRange(order, "_tie")
    rows = cut.sortWithinPartitions(order, "_tie").drop("_tie")
    folded = StructType(_parse_datatype_string("_part INT, _last BOOLEAN").fields + [rows.schema[c] for c in rows.columns])
    for name, field in zip(added, state_type):
        folded = folded.add(name, field.dataType)
    folded = StructType([type(f)(f.name, f.dataType, True) for f in folded])
    path = scratch_folder(spark, "folds")
    rows.mapInArrow(partial(_fold_part, single=single, merge=merge, n_keys=len(keys), names=rows.columns, schema=_arrow(folded)), folded).write.parquet(path)
    done = spark.read.schema(folded).parquet(path)

    last = done.where("_last").select("_part", *keys, *added)
    last = last.repartition(*keys).sortWithinPartitions(*keys, "_part")
    carry = last.mapInArrow(partial(_carry, merge=merge, n_keys=len(keys), schema=_arrow(last.schema)), last.schema)
    carry = carry.select(F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                         *[F.col(a).alias(f"_c{a}") for a in added], F.lit(True).alias("_carried"))
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = done.where("NOT _last").join(carry, same, "left").select(
        *df.columns, *added, *[f"_c{a}" for a in added], F.coalesce("_carried", F.lit(False)).alias("_carried"))
    result = StructType([*df.schema.fields, *state_type.fields])
    return joined.mapInArrow(partial(_add_carry, merge=merge, width=len(added), schema=_arrow(result)), result)


# ------------------------------------------------------------ aggregates

class Aggregate:
    """A user's aggregate: ``state`` and ``output`` list the columns of both.

    The result must not depend on how rows are dealt into states, nor on the order
    of merging.
    """

    state: str
    output: str

    def empty(self) -> tuple:
        raise NotImplementedError

    def add(self, state: tuple, row: Row) -> tuple:
        raise NotImplementedError

    def merge(self, one: tuple, other: tuple) -> tuple:
        raise NotImplementedError

    def result(self, state: tuple) -> tuple:
        return state


def _partial_states(batches: Iterator[pa.RecordBatch], agg: Aggregate, n_keys: int, names: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    states, shape = {}, Row(*names)
    for batch in batches:
        for values in _rows(batch):
            key = values[:n_keys]
            states[key] = agg.add(states[key] if key in states else agg.empty(), shape(*values))
        if len(states) > _HELD:
            yield _batch([(*k, *s) for k, s in states.items()], schema)
            states = {}
    yield _batch([(*k, *s) for k, s in states.items()], schema)


def _merge_states(batches: Iterator[pa.RecordBatch], agg: Aggregate, n_keys: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Merge the states of each key; rows come by key."""
    key = state = None
    for batch in batches:
        out = []
        for values in _rows(batch):
            own, other = values[:n_keys], values[n_keys:]
            if own == key:
                state = agg.merge(state, other)
                continue
            if key is not None:
                out.append((*key, *agg.result(state)))
            key, state = own, other
        yield _batch(out, schema)
    if key is not None:
        yield _batch([(*key, *agg.result(state))], schema)


def aggregate_by_key(df: DataFrame, keys: list[str], agg: Aggregate) -> DataFrame:
    """One row per key: the keys and what ``agg`` makes of their rows.

    Each task folds its rows into one state per key before anything is shuffled,
    so a key with very many rows brings only a state per task.
    """
    rows = df.select(*keys, *[c for c in df.columns if c not in keys])
    names = [rows.schema[k] for k in keys]
    kept, result = (StructType(names + _parse_datatype_string(part).fields) for part in (agg.state, agg.output))
    states = rows.mapInArrow(partial(_partial_states, agg=agg, n_keys=len(keys), names=rows.columns, schema=_arrow(kept)), kept)
    states = states.repartition(*keys).sortWithinPartitions(*keys)
    return states.mapInArrow(partial(_merge_states, agg=agg, n_keys=len(keys), schema=_arrow(result)), result)
