"""Event-time windows on a stream with the per-record watermark rule.

Spark's native streaming watermark advances between micro-batches, so a
record arriving in the same micro-batch as a much later one is still
counted.  This operator applies the rule record by record, as the batch
jobs do: a record's watermark is the largest event time among records
before it minus the delay, and it is late only when its own window has
fired.  Late records go to a side table with the watermark that dropped
them; each window is written once, in the micro-batch in which it fires.

State lives in small tables next to the outputs, one snapshot per batch
id: the largest event time seen (per source partition when the watermark
is the smallest of several) and the totals of windows still open.  A
replayed batch writes equivalent snapshots and outputs into new attempt
folders, and readers take one attempt per batch, so a restart neither
loses nor repeats a window.  Read results with
``riverbed.streaming.tables.read_batch_outputs``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import watermarks as wm
from riverbed.streaming import tables

MARKS_SCHEMA = "part BIGINT, mark BIGINT"


@dataclass
class EventWindowJob:
    """Per-key tumbling event-time windows of ``size_ms`` with ``delay_ms``.

    ``order`` names the arrival order within a micro-batch (with optional
    ``tiebreak`` columns); micro-batches are assumed to arrive in order.
    With ``partition_col`` and ``partitions`` each source partition keeps
    its own mark and the watermark is the smallest of them.
    """

    result_path: str
    late_path: str
    state_path: str
    keys: tuple[str, ...] = ("word",)
    event_ms: str = "ts_ms"
    value: str = "cnt"
    order: str = "seq"
    tiebreak: tuple[str, ...] = ()
    size_ms: int = 5000
    delay_ms: int = 2000
    partition_col: str | None = None
    partitions: tuple[int, ...] = ()

    @property
    def open_schema(self) -> str:
        return ", ".join([f"{k} STRING" for k in self.keys] + ["window_start_ms BIGINT", "total BIGINT"])

    def _marks_path(self) -> str:
        return self.state_path.rstrip("/") + "/marks"

    def _open_path(self) -> str:
        return self.state_path.rstrip("/") + "/open"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = tables.read_latest(spark, self._marks_path(), MARKS_SCHEMA, before=batch_id)
        previous = {r.part: r.mark for r in marks.collect()}
        stamped = self._stamp(batch, previous)
        marked = wm.mark_late(stamped, self.event_ms, self.size_ms)

        late = marked.where(F.col("is_late")).drop("is_late")
        self._write_partition(late, self.late_path, batch_id)

        kept = marked.where(~F.col("is_late"))
        for k in self.keys:
            kept = kept.where(F.col(k).isNotNull())
        kept = kept.where(F.col(self.value).isNotNull())
        fresh = kept.groupBy(*self.keys, "window_start_ms").agg(
            F.sum(F.col(self.value).cast("long")).alias("total"))
        prior_open = tables.read_latest(spark, self._open_path(), self.open_schema, before=batch_id)
        both = prior_open.unionByName(fresh).groupBy(*self.keys, "window_start_ms").agg(
            F.sum("total").alias("total"))

        new_marks = self._advance(batch, previous)
        watermark = self._watermark(new_marks)
        if watermark is None:
            fired = both.where(F.lit(False))
            still_open = both
        else:
            closes = F.col("window_start_ms") + F.lit(self.size_ms - 1) <= F.lit(watermark)
            fired = both.where(closes)
            still_open = both.where(~closes)
        self._write_partition(self._shape(fired), self.result_path, batch_id)
        tables.write_snapshot(still_open, self._open_path(), batch_id)
        tables.write_snapshot(spark.createDataFrame(sorted(new_marks.items()), MARKS_SCHEMA).coalesce(1),
                              self._marks_path(), batch_id)

    def flush(self, spark, batch_id: int) -> None:
        """End of input: write every window still open, as batch ``batch_id``
        (one past the last processed batch)."""
        open_ = tables.read_latest(spark, self._open_path(), self.open_schema, before=batch_id)
        self._write_partition(self._shape(open_), self.result_path, batch_id)
        tables.write_snapshot(open_.where(F.lit(False)), self._open_path(), batch_id)

    # -- helpers -------------------------------------------------------

    def _stamp(self, batch: DataFrame, previous: dict[int, int]) -> DataFrame:
        tiebreak = list(self.tiebreak) or None
        if self.partition_col is None:
            stamped = wm.assign_watermark(batch, self.order, self.event_ms, 0, out="_inbatch",
                                          tiebreak=tiebreak)
            carry = previous.get(-1)
            mark = F.greatest(F.col("_inbatch"), F.lit(carry)) if carry is not None else F.col("_inbatch")
            return stamped.withColumn("watermark_ms", mark - F.lit(self.delay_ms)).drop("_inbatch")
        from riverbed.operators.scan import Running, running_aggregates

        specs = [Running(f"_m{p}", "max", F.when(F.col(self.partition_col) == F.lit(p), F.col(self.event_ms)),
                         frame="rows_before" if tiebreak else "before") for p in self.partitions]
        scanned = running_aggregates(batch, [], self.order, specs, tiebreak=tiebreak)
        marks = []
        for p in self.partitions:
            m = F.col(f"_m{p}")
            if previous.get(p) is not None:
                m = F.greatest(m, F.lit(previous[p]))
            marks.append(m)
        missing = None
        for m in marks:
            missing = m.isNull() if missing is None else (missing | m.isNull())
        watermark = F.when(missing, F.lit(None).cast("long")).otherwise(F.least(*marks) - F.lit(self.delay_ms))
        return scanned.withColumn("watermark_ms", watermark).drop(*[f"_m{p}" for p in self.partitions])

    def _advance(self, batch: DataFrame, previous: dict[int, int]) -> dict[int, int]:
        marks = dict(previous)
        if self.partition_col is None:
            top = batch.agg(F.max(self.event_ms)).first()[0]
            if top is not None:
                marks[-1] = max(top, marks.get(-1, top))
            return marks
        for part, top in batch.groupBy(self.partition_col).agg(F.max(self.event_ms)).collect():
            if part is not None and top is not None:
                marks[part] = max(top, marks.get(part, top))
        return marks

    def _watermark(self, marks: dict[int, int]) -> int | None:
        if self.partition_col is None:
            return None if -1 not in marks else marks[-1] - self.delay_ms
        if any(p not in marks for p in self.partitions):
            return None
        return min(marks[p] for p in self.partitions) - self.delay_ms

    def _shape(self, windows: DataFrame) -> DataFrame:
        return windows.select(*self.keys,
                              F.timestamp_millis("window_start_ms").alias("window_start"),
                              F.timestamp_millis(F.col("window_start_ms") + F.lit(self.size_ms)).alias("window_end"),
                              "total")

    @staticmethod
    def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
        tables.write_batch_output(df, path, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def flush_at_end(job: EventWindowJob, spark) -> None:
    """Emit the windows still open after the last processed micro-batch.

    Use once the input has ended (for example after an ``availableNow``
    run).  If the stream is later resumed, its next batch replaces this
    flush and the windows fire again with the new records included.
    """
    ids = tables.snapshot_ids(spark, job._open_path())
    job.flush(spark, (ids[-1] + 1) if ids else 0)
