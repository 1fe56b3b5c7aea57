"""Sinks: text folders, topics, relational tables, key-value hashes and
custom per-partition writers.

Every streaming sink is either idempotent (writes absolute values keyed by
record) or keyed by micro-batch id, so a replayed batch after a restart
never writes a row twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# ------------------------------------------------------------ text folder

def write_text_files(df: DataFrame, column: str, path: str, files: int = 3) -> None:
    """Write one text line per row of ``column`` into exactly ``files`` part
    files.  Rows are spread round-robin, so no file is skewed by key."""
    df.select(F.col(column).alias("value")).repartition(files).write.mode("errorifexists").text(path)


# ------------------------------------------------------------ topics

def to_topic_records(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Rows shaped as topic records: ``key`` (null when absent) and ``value``."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def publish_stream_to_topic(df: DataFrame, value: str, bootstrap_servers: str, topic: str,
                            checkpoint: str):
    """Start a streaming query writing each row as one topic record (needs
    the Kafka connector)."""
    return (to_topic_records(df, value).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


# ------------------------------------------------------------ key-value hash

def upsert_hash_fields(store: DataFrame, updates: DataFrame, hash_name: str) -> DataFrame:
    """The store ``(hash_name, field, value)`` after setting each update's
    field in ``hash_name`` to its absolute value.

    Other fields and other hashes keep their values.  Writing absolute
    values makes a replayed batch harmless: the last write per field wins.
    """
    target = store.where(F.col("hash_name") == F.lit(hash_name)).select(
        "field", F.col("value").alias("_old"))
    others = store.where(~(F.col("hash_name") == F.lit(hash_name)) | F.col("hash_name").isNull())
    merged = target.join(updates.select("field", F.col("value").alias("_new")), "field", "full_outer")
    updated = merged.select(F.lit(hash_name).alias("hash_name"), "field",
                            F.coalesce(F.col("_new"), F.col("_old")).alias("value"))
    return others.select("hash_name", "field", "value").unionByName(updated)


class HashStore:
    """Minimal client interface of a key-value store with hashes."""

    def hset_many(self, hash_name: str, mapping: dict[str, str]) -> None:  # pragma: no cover
        raise NotImplementedError

    def close(self) -> None:
        pass


def write_hash_partitions(df: DataFrame, hash_name: str, client_factory: Callable[[], HashStore],
                          batch_size: int = 500) -> None:
    """Upsert ``(field, value)`` rows into ``hash_name``, one client per task,
    writes grouped into batches."""
    def run(rows: Iterator) -> None:
        client = client_factory()
        try:
            pending: dict[str, str] = {}
            for row in rows:
                pending[row["field"]] = row["value"]
                if len(pending) >= batch_size:
                    client.hset_many(hash_name, pending)
                    pending = {}
            if pending:
                client.hset_many(hash_name, pending)
        finally:
            client.close()
    df.select("field", "value").foreachPartition(run)


# ------------------------------------------------------------ relational table

def write_jdbc_batch(df: DataFrame, url: str, table: str, batch_id: int,
                     properties: dict[str, str] | None = None, rows_per_insert: int = 100,
                     retries: int = 5) -> None:
    """Append one micro-batch to a relational table, at most once per batch.

    Rows carry their ``batch_id``; before writing, rows of that batch left
    by an earlier failed attempt are deleted through a JDBC connection on
    the driver, so a retry or a replay after restart never duplicates rows.
    Inserts go out in groups of ``rows_per_insert``; a failed batch is
    retried up to ``retries`` times.
    """
    props = dict(properties or {})
    staged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    attempt = 0
    while True:
        try:
            _delete_batch(df.sparkSession, url, table, batch_id, props)
            (staged.write.mode("append").option("batchsize", rows_per_insert)
             .option("isolationLevel", "READ_COMMITTED").jdbc(url, table, properties=props))
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(min(0.1 * 2 ** attempt, 5.0))


def _delete_batch(spark, url: str, table: str, batch_id: int, props: dict[str, str]) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        meta = conn.getMetaData()
        # Databases store unquoted names in upper, lower or given case.
        name = table.split(".")[-1].strip('"`')
        exists = False
        for stored_name in {name, name.upper(), name.lower()}:
            found = meta.getTables(None, None, stored_name, None)
            exists = found.next() or exists
            found.close()
        if exists:
            # Spark creates the column with a quoted, case-preserved name.
            q = meta.getIdentifierQuoteString().strip() or '"'
            stmt = conn.createStatement()
            stmt.executeUpdate(f"DELETE FROM {table} WHERE {q}batch_id{q} = {int(batch_id)}")
            stmt.close()
    finally:
        conn.close()


# ------------------------------------------------------------ custom writer

class PrefixPrintWriter:
    """``foreach`` writer that opens a resource once per partition and epoch
    and emits ``<partition> > <UPPER(line)>`` for each row."""

    def __init__(self, emit_factory: Callable[[int, int], Callable[[str], None]]):
        self.emit_factory = emit_factory
        self.emit = None
        self.partition_id = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition_id = partition_id
        self.emit = self.emit_factory(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        self.emit(f"{self.partition_id} > {row['line'].upper()}")

    def close(self, error) -> None:
        closer = getattr(self.emit, "close", None)
        if closer:
            closer()
