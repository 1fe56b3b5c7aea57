"""A custom parallel source: a recorded message topic read partition by
partition, the way a broker client reads a live topic.

Each topic partition becomes one input partition of the scan, read by its
own task.  The streaming reader tracks the next offset of every topic
partition; Spark stores those offsets in the query checkpoint, so a
restarted query resumes after the last committed offset of each partition.

Register once per session with ``register(spark)``; then read with
``spark.read.format("recorded_topic").option("path", ...).option("topic", ...)``.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, msg_key STRING, msg_ts TIMESTAMP, "
          "value STRING")
COLUMNS = ["topic", "topic_partition", "msg_offset", "msg_key", "msg_ts", "value"]


class OffsetRange(InputPartition):
    def __init__(self, partition: int, start: int, end: int | None):
        super().__init__(partition)
        self.partition, self.start, self.end = partition, start, end


def _dataset(path: str):
    import pyarrow.dataset as ds

    return ds.dataset(path, format="parquet")


def _read_range(path: str, topic: str, part: OffsetRange):
    import pyarrow.dataset as ds

    cond = (ds.field("topic") == topic) & (ds.field("topic_partition") == part.partition) \
        & (ds.field("msg_offset") >= part.start)
    if part.end is not None:
        cond = cond & (ds.field("msg_offset") < part.end)
    for batch in _dataset(path).to_batches(columns=COLUMNS, filter=cond):
        cols = [batch.column(c).to_pylist() for c in COLUMNS]
        yield from zip(*cols)


def _partition_ends(path: str, topic: str) -> dict[int, int]:
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    table = _dataset(path).to_table(columns=["topic_partition", "msg_offset"], filter=ds.field("topic") == topic)
    if table.num_rows == 0:
        return {}
    grouped = table.group_by("topic_partition").aggregate([("msg_offset", "max")])
    parts = grouped.column("topic_partition").to_pylist()
    ends = pc.add(grouped.column("msg_offset_max"), 1).to_pylist()
    return dict(zip(parts, ends))


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.path, self.topic = options["path"], options["topic"]

    def partitions(self):
        return [OffsetRange(p, 0, None) for p in sorted(_partition_ends(self.path, self.topic))]

    def read(self, partition):
        yield from _read_range(self.path, self.topic, partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.path, self.topic = options["path"], options["topic"]

    def initialOffset(self):
        return {str(p): 0 for p in _partition_ends(self.path, self.topic)}

    def latestOffset(self):
        return {str(p): e for p, e in _partition_ends(self.path, self.topic).items()}

    def partitions(self, start, end):
        start = json.loads(start) if isinstance(start, str) else start
        end = json.loads(end) if isinstance(end, str) else end
        return [OffsetRange(int(p), int(start.get(p, 0)), int(e)) for p, e in sorted(end.items())
                if int(e) > int(start.get(p, 0))]

    def read(self, partition):
        yield from _read_range(self.path, self.topic, partition)

    def commit(self, end):
        pass


class RecordedTopicSource(DataSource):
    @classmethod
    def name(cls):
        return "recorded_topic"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RecordedTopicSource)
