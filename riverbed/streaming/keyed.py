"""Run a user's function over each key's rows, with state that outlives micro-batches.

A ``KeyedJob`` says what one row, or the passing of time, does to a key's state
and what comes out.  Spark keeps the state with the query's checkpoint, so a
stopped query goes on where it was.  ``kept_state`` reads it back, for example
for what is still open when the input has ended.

A key's rows of one micro-batch are sorted in one task; the source's limit per
trigger bounds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyedJob:
    """What to do with a key's rows.

    ``state`` and ``output`` are the types of both as column lists.  Between calls
    a state is a tuple of these columns; ``load`` and ``save`` may give it another
    form to work with.
    """

    state: str
    output: str

    def load(self, state: tuple | None):
        """The state to work with; None stands for a new key."""
        return state

    def save(self, state) -> tuple | None:
        """The columns to keep; None forgets the key."""
        return state

    def row(self, key: tuple, state, row: Row) -> tuple[object, Iterable[tuple]]:
        """The state after ``row``, and the rows that come out."""
        raise NotImplementedError

    def time(self, key: tuple, state, now_ms: int) -> tuple[object, Iterable[tuple], bool]:
        """The state once no row up to ``now_ms`` can come any more, the rows that come out, and whether
        to call again later.  Only jobs with an event time are called."""
        return state, (), False


class FoldedByKey(KeyedJob):
    """A job made of one function ``(state, row) -> (state, rows out)``."""

    def __init__(self, function, state: str, output: str):
        self.function, self.state, self.output = function, state, output

    def row(self, key, state, row):
        return self.function(state, row)


class _Processor(StatefulProcessor):
    def __init__(self, job: KeyedJob, order: str, timed: bool):
        self.job, self.order, self.timed = job, order, timed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.names = [c.strip().split(":")[0].split(" ")[0] for c in _top_level(self.job.output)]
        self.kept = handle.getValueState("kept", f"last_place BIGINT, {self.job.state}")

    def _rows(self, out: Iterable[tuple]) -> Iterator[Row]:
        shape = Row(*self.names)
        return (shape(*values) for values in out)

    def _load(self) -> tuple:
        last, *state = self.kept.get() if self.kept.exists() else (None,)
        return last, self.job.load(tuple(state) or None)

    def _save(self, last: int | None, state) -> None:
        columns = self.job.save(state)
        self.kept.clear() if columns is None else self.kept.update((last, *columns))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last, state = self._load()
        for row in sorted(rows, key=lambda r: (r[self.order] is not None, r[self.order])):
            place = row[self.order]
            if place is not None:
                if last is not None and place <= last:
                    continue  # delivered before
                last = place
            state, out = self.job.row(key, state, row)
            yield from self._rows(out)
        self._save(last, state)
        if self.timed and not any(True for _ in self.handle.listTimers()):
            self.handle.registerTimer(max(0, timerValues.getCurrentWatermarkInMs()) + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last, state = self._load()
        now = timerValues.getCurrentWatermarkInMs()
        state, out, again = self.job.time(key, state, now)
        self._save(last, state)
        if again:
            self.handle.registerTimer(now + 1)
        yield from self._rows(out)

    def close(self) -> None:
        pass


def _top_level(columns: str) -> list[str]:
    """Split a column list at its outer commas."""
    out, depth = [""], 0
    for sign in columns:
        depth += (sign in "<(") - (sign in ">)")
        if sign == "," and not depth:
            out.append("")
        else:
            out[-1] += sign
    return out


def process_by_key(stream: DataFrame, keys: list[str], order: str, job: KeyedJob, timed: bool = False) -> DataFrame:
    """Apply ``job`` to the rows of each key by rising ``order``, a whole number.

    The stream delivers a key's rows in this order; a row at or before the last
    place seen is a repeated delivery and is skipped.  Rows with a null place come
    first and are never skipped.  With ``timed`` the stream must have a watermark.
    """
    return stream.groupBy(*keys).transformWithState(
        _Processor(job, order, timed), job.output, "Append", "EventTime" if timed else "None")


def start_keyed(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``result`` to the Parquet table at ``path``, each row once, also after a restart."""
    spark = result.sparkSession
    before = spark.conf.get(STORE, None)
    spark.conf.set(STORE, ROCKSDB)  # the only store that stateful processors can use
    try:
        return (result.writeStream.format("parquet").outputMode("append").option("path", path)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    finally:
        spark.conf.set(STORE, before) if before else spark.conf.unset(STORE)


def kept_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The key columns and the state of every key, as of the last finished micro-batch."""
    kept = spark.read.format("statestore").option("stateVarName", "kept").load(checkpoint)
    return kept.select("key.*", F.col("value").dropFields("last_place").alias("value")).select("*", "value.*").drop("value")
