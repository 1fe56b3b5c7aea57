"""Keyed result tables maintained by a streaming query.

A micro-batch of changed keys is merged into the table's previous snapshot
and written as a new snapshot named by the batch id.  Replaying a batch
after a restart writes an equivalent snapshot from the same inputs into a
new attempt folder (nothing is deleted), so merges are idempotent; readers
take the newest complete snapshot.  Per-batch outputs of foreachBatch
sinks use the same attempt folders under ``batch_id=<id>``.  (On a lakehouse
format with MERGE INTO, the merge is a single statement; the logic is the
same.)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot="
BATCH_PREFIX = "batch_id="
ATTEMPT_PREFIX = "attempt="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _complete_attempts(spark: SparkSession, folder) -> list[str]:
    """Attempt sub-folders of ``folder`` that finished writing (have _SUCCESS)."""
    fs, root = _fs(spark, folder) if isinstance(folder, str) else folder
    out = []
    if not fs.exists(root):
        return out
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(ATTEMPT_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(status.getPath().toString())
    return sorted(out)


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and _complete_attempts(spark, status.getPath().toString()):
            found[int(name[len(prefix):])] = status.getPath().toString()
    return found


def _new_attempt(folder: str) -> str:
    return f"{folder.rstrip('/')}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"


def snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete snapshots under ``path``, ascending."""
    return sorted(_numbered_folders(spark, path, SNAPSHOT_PREFIX))


def snapshot_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id:012d}"


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write snapshot ``batch_id`` into a new attempt folder.  Nothing is
    replaced: a replayed batch adds an equivalent attempt, and readers take
    any complete one."""
    df.write.mode("errorifexists").parquet(_new_attempt(snapshot_path(path, batch_id)))


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete snapshot (older than ``before`` when given), or an
    empty table."""
    found = _numbered_folders(spark, path, SNAPSHOT_PREFIX)
    ids = [i for i in found if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    attempt = _complete_attempts(spark, found[max(ids)])[-1]
    return spark.read.schema(schema).parquet(attempt)


def write_batch_output(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>`` in a new attempt
    folder; a replayed batch adds an equivalent attempt instead of deleting
    the earlier one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_new_attempt(f"{path.rstrip('/')}/{BATCH_PREFIX}{batch_id}"))


def read_batch_outputs(spark: SparkSession, path: str) -> DataFrame | None:
    """Every batch's rows, one complete attempt per batch, with ``batch_id``."""
    found = _numbered_folders(spark, path, BATCH_PREFIX)
    paths = [_complete_attempts(spark, folder)[-1] for _, folder in sorted(found.items())]
    if not paths:
        return None
    frames = [spark.read.parquet(p).withColumn("batch_id", F.lit(i).cast("long"))
              for i, p in zip(sorted(found), paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_batch(batch: DataFrame, batch_id: int, path: str, schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge one micro-batch into the table at ``path``: ``merge(previous,
    batch)`` gives the new contents, written as snapshot ``batch_id``."""
    spark = batch.sparkSession
    previous = read_latest(spark, path, schema, before=batch_id)
    write_snapshot(merge(previous, batch), path, batch_id)


def replace_by_key(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: a key's row in the batch replaces its previous row."""
    def run(previous: DataFrame, batch: DataFrame) -> DataFrame:
        kept = previous.join(batch.select(*keys).distinct(), keys, "left_anti")
        return kept.unionByName(batch.select(*previous.columns))
    return run


def newer_by_key(keys: list[str], order: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: per key keep the row with the largest ``order`` among the
    previous row and the batch's rows."""
    from riverbed.operators.enrich import latest_by_key

    def run(previous: DataFrame, batch: DataFrame) -> DataFrame:
        both = previous.unionByName(batch.select(*previous.columns))
        if len(keys) != 1:
            raise ValueError("newer_by_key takes one key column")
        return latest_by_key(both, keys[0], order).select(*previous.columns)
    return run
