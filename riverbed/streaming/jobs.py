"""Streaming forms of the jobs.

Each ``start_*`` function wires a streaming source (a folder that receives
Parquet files, or a live topic read into the same shape) to a checkpointed
sink and returns the running ``StreamingQuery``.  Restarting with the same
checkpoint resumes where the query stopped: source offsets, operator state
and the sink's commits all live in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.operators import text
from riverbed.operators import time_windows as tw
from riverbed.plans.topic_jobs import parse_numbers, parse_ticks, relational_order_rows
from riverbed.functions.time import utc_date_of_ms
from riverbed.sources.topic import RECORD_ID, topic_records
from riverbed.streaming import tables


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


# ------------------------------------------------------------ word counts

WORD_COUNT_SCHEMA = "word STRING, cnt BIGINT"


def start_word_count(lines: DataFrame, result_path: str, checkpoint: str,
                     dedupe_by: str | None = None, redelivery_window: str | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the count of every word of a line stream in a result table.

    Counts are operator state; each micro-batch emits the words whose
    counts changed (update mode) and merges them into the result table.
    With ``dedupe_by`` a redelivered line (same id, seen before, also before
    a restart) counts once.  The ids seen are state; when redeliveries are
    known to arrive within ``redelivery_window`` (e.g. ``"2 days"``) of the
    first delivery's ``arrival_ts``, ids older than that are dropped from
    state, which keeps it bounded on an endless stream.
    """
    if dedupe_by and redelivery_window:
        lines = lines.withWatermark("arrival_ts", redelivery_window).dropDuplicatesWithinWatermark([dedupe_by])
    elif dedupe_by:
        lines = lines.dropDuplicates([dedupe_by])
    counts = text.count_words(text.tokenize(lines.select("line")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(batch, batch_id, result_path, WORD_COUNT_SCHEMA, tables.replace_by_key(["word"]))

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def read_word_counts(spark, result_path: str) -> DataFrame:
    return tables.read_latest(spark, result_path, WORD_COUNT_SCHEMA)


def start_kv_word_count(lines: DataFrame, client_factory, checkpoint: str, hash_name: str = "word_totals",
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert each word's latest count into a key-value hash.  Each
    micro-batch writes the absolute counts of the words it changed, so a
    replayed batch writes the same values again and other fields and hashes
    are never touched."""
    from riverbed.streaming.sinks import write_hash_partitions

    counts = text.count_words(text.tokenize(lines.select("line")))

    def write(batch: DataFrame, batch_id: int) -> None:
        fields = batch.select(F.col("word").alias("field"), F.col("cnt").cast("string").alias("value"))
        write_hash_partitions(fields, hash_name, client_factory)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


HOURLY_SCHEMA = "word STRING, window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT, total BIGINT"


def start_event_time_totals(ticks: DataFrame, result_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Complete per-word hourly event-time totals, each record (seq) once and
    late records included; every micro-batch replaces the (word, hour)
    rows it changed in a new snapshot of the result table."""
    from riverbed.functions.time import window_start_ms

    keyed = ticks.where(F.col("word").isNotNull() & F.col("cnt").isNotNull()).dropDuplicates(["seq"])
    start = window_start_ms("ts_ms", 3_600_000)
    hourly = keyed.groupBy("word", start.alias("s")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("cnt").cast("long")).alias("total"))
    shaped = hourly.select("word", F.timestamp_millis("s").alias("window_start"),
                           F.timestamp_millis(F.col("s") + F.lit(3_600_000)).alias("window_end"),
                           "records", "total")

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(batch, batch_id, result_path, HOURLY_SCHEMA,
                           tables.replace_by_key(["word", "window_start"]))

    writer = (shaped.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


# ------------------------------------------------------------ keyed state

ROLLING_OUT = "seq LONG, word STRING, cnt INT, running_sum LONG"


def _rolling_sum_state(key, chunks: Iterator[pd.DataFrame], state: GroupState):
    total = state.get[0] if state.exists else 0
    frame = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
    sums = frame["cnt"].astype("int64").cumsum() + total
    state.update((int(sums.iloc[-1]),))
    yield pd.DataFrame({"seq": frame["seq"].astype("int64"), "word": frame["word"],
                        "cnt": frame["cnt"].astype("int32"), "running_sum": sums.astype("int64")})


def start_rolling_sum(ticks: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Per record, its word's updated running sum, with the per-word total
    kept as state across micro-batches and restarts.  Records within a
    micro-batch are folded in ``seq`` order; across batches the source's
    delivery order holds."""
    keyed = ticks.where(F.col("word").isNotNull() & F.col("cnt").isNotNull()).select("seq", "word", "cnt")
    out = keyed.groupBy("word").applyInPandasWithState(
        _rolling_sum_state, ROLLING_OUT, "total LONG", "Append", GroupStateTimeout.NoTimeout)
    writer = (out.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


COUNT_WINDOW_OUT = "word STRING, window_no LONG, total LONG"


def _count_window_state(size: int):
    def run(key, chunks: Iterator[pd.DataFrame], state: GroupState):
        seen, partial = state.get if state.exists else (0, 0)
        frame = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
        out_no, out_total = [], []
        for c in frame["cnt"].astype("int64"):
            seen += 1
            partial += int(c)
            if seen % size == 0:
                out_no.append(seen // size)
                out_total.append(partial)
                partial = 0
        state.update((seen, partial))
        yield pd.DataFrame({"word": [key[0]] * len(out_no), "window_no": out_no, "total": out_total},
                           columns=["word", "window_no", "total"]).astype(
                               {"window_no": "int64", "total": "int64"})
    return run


def start_count_window_keyed(ticks: DataFrame, out_path: str, checkpoint: str, size: int = 5,
                             trigger: dict | None = None) -> StreamingQuery:
    """Sum over every ``size`` records of each word, keeping each word's
    partial window (records seen, partial sum) as state."""
    keyed = ticks.where(F.col("word").isNotNull() & F.col("cnt").isNotNull()).select("seq", "word", "cnt")
    out = keyed.groupBy("word").applyInPandasWithState(
        _count_window_state(size), COUNT_WINDOW_OUT, "seen LONG, partial LONG", "Append",
        GroupStateTimeout.NoTimeout)
    writer = (out.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


# ------------------------------------------------------------ time windows

def start_event_windows(ticks: DataFrame, out_path: str, checkpoint: str, delay: str = "2 seconds",
                        size: str = "5 seconds", keys: tuple[str, ...] = ("word",),
                        trigger: dict | None = None) -> StreamingQuery:
    """Per key event-time windows written once, when the watermark passes
    their end (append mode); rows for windows already closed are dropped."""
    stamped = ticks.withColumn("event_ts", F.timestamp_millis("ts_ms"))
    kept = stamped.where(F.col("cnt").isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    agg = (kept.withWatermark("event_ts", delay)
           .groupBy(*keys, F.window("event_ts", size).alias("w"))
           .agg(F.sum(F.col("cnt").cast("long")).alias("total"))
           .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "total"))
    writer = (agg.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


def start_arrival_windows(ticks: DataFrame, out_path: str, checkpoint: str, size: str = "8 seconds",
                          delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Total per arrival-time window, each window emitted once when it closes."""
    agg = (ticks.where(F.col("cnt").isNotNull()).withWatermark("arrival_ts", delay)
           .groupBy(F.window("arrival_ts", size).alias("w"))
           .agg(F.sum(F.col("cnt").cast("long")).alias("total"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"))
    writer = (agg.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


SESSION_OUT = "word STRING, session_start TIMESTAMP, session_end TIMESTAMP, rows LONG, total LONG"


def _session_state(gap_ms: int):
    def run(key, chunks: Iterator[pd.DataFrame], state: GroupState):
        if state.hasTimedOut:
            start, last, rows, total = state.get
            state.remove()
            yield _session_row(key[0], start, last, rows, total, gap_ms)
            return
        frame = pd.concat(list(chunks), ignore_index=True)
        stamps = pd.to_datetime(frame["arrival_ts"], utc=True)
        times = ((stamps - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(milliseconds=1)).to_numpy()
        order = times.argsort(kind="stable")
        times = times[order]
        cnts = frame["cnt"].astype("int64").to_numpy()[order]
        open_ = state.get if state.exists else None
        closed = []
        for t, c in zip(times, cnts):
            if open_ is not None and t - open_[1] > gap_ms:
                closed.append(open_)
                open_ = None
            open_ = (t, t, 1, int(c)) if open_ is None else (open_[0], t, open_[2] + 1, open_[3] + int(c))
        state.update(tuple(int(x) for x in open_))
        state.setTimeoutDuration(gap_ms)
        for s in closed:
            yield _session_row(key[0], *s, gap_ms)
    return run


def _session_row(word, start, last, rows, total, gap_ms):
    return pd.DataFrame({"word": [word], "session_start": [pd.Timestamp(start, unit="ms", tz="UTC")],
                         "session_end": [pd.Timestamp(last + gap_ms, unit="ms", tz="UTC")],
                         "rows": [rows], "total": [total]})


def start_session_keyed(ticks: DataFrame, out_path: str, checkpoint: str, gap_s: int = 10,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per word sessions closed after ``gap_s`` without the word.  The open
    session is state with a processing-time timeout, so it is emitted once
    the gap has passed even while no input arrives.  Sessions are cut by
    the recorded arrival time; input is assumed to arrive in order."""
    keyed = ticks.where(F.col("word").isNotNull() & F.col("cnt").isNotNull()).select(
        "word", "arrival_ts", "cnt")
    out = keyed.groupBy("word").applyInPandasWithState(
        _session_state(gap_s * 1000), SESSION_OUT, "start LONG, last LONG, rows LONG, total LONG",
        "Append", GroupStateTimeout.ProcessingTimeTimeout)
    writer = (out.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger or {"processingTime": "1 second"})


def live_processing_time_windows(stream: DataFrame, size: str = "10 seconds",
                                 slide: str = "5 seconds", gap: str = "5 seconds") -> dict[str, DataFrame]:
    """Tumbling, sliding and session windows on the wall clock at which each
    record is processed (``current_timestamp()``), for a live stream."""
    clocked = stream.withColumn("proc_ts", F.current_timestamp()).withWatermark("proc_ts", "0 seconds")
    total = F.sum(F.col("cnt").cast("long")).alias("total")
    return {
        "tumbling": tw.windowed(clocked, "proc_ts", _to_seconds(size), aggs=[total]),
        "sliding": tw.windowed(clocked, "proc_ts", _to_seconds(size), _to_seconds(slide), aggs=[total]),
        "session": tw.streaming_sessions(clocked, "proc_ts", _to_seconds(gap), aggs=[total]),
    }


def _to_seconds(text_: str) -> float:
    n, unit = text_.split()
    return float(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit]


# ------------------------------------------------------------ topic ingestion

def start_ticks_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Typed tick table partitioned by event date, each record once across
    redeliveries and restarts; unparseable lines go to the quarantine folder
    with their raw text.  Both outputs are written per micro-batch under the
    batch id in attempt folders (``tables.read_batch_outputs`` takes one
    attempt per batch), so a replayed batch is never counted twice."""
    distinct = topic_records(records, "ticks").dropDuplicates(RECORD_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_ticks(batch)
        good = good.select("topic_partition", "msg_offset", "ts_ms", "word", "cnt",
                           utc_date_of_ms("ts_ms").alias("event_date"))
        tables.write_batch_output(good, table_path, batch_id, partition_by=["event_date"])
        tables.write_batch_output(bad, quarantine_path, batch_id)

    writer = distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def start_numbers(records: DataFrame, out_path: str, quarantine_path: str, checkpoint: str,
                  strict: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Integer lines times ten; invalid lines to quarantine, or, in strict
    mode, the query fails on the first invalid line."""
    numbers = topic_records(records, "numbers")

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_numbers(batch)
        if strict and bad.limit(1).count():
            raise ValueError(f"invalid integer line in batch {batch_id}")
        tables.write_batch_output(good, out_path, batch_id)
        tables.write_batch_output(bad, quarantine_path, batch_id)

    writer = numbers.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def start_topic_upper(records: DataFrame, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Every distinct topic record upper-cased; a record redelivered after it
    was processed, also after a restart, is not emitted again."""
    distinct = records.dropDuplicates(RECORD_ID).select(
        "topic", "topic_partition", "msg_offset", F.upper("value").alias("value_upper"))
    writer = (distinct.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


ORDER_SCHEMA = "order_id STRING, seq BIGINT, arrival_ts TIMESTAMP, category_id STRING, amount STRING"


def start_order_upsert(orders: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep each order id in its latest version: every micro-batch is merged
    into the order table by order_id, the larger seq winning."""
    shaped = orders.select("order_id", "seq", "arrival_ts", "category_id", "amount")

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.merge_batch(batch, batch_id, table_path, ORDER_SCHEMA,
                           tables.newer_by_key(["order_id"], "seq"))

    writer = shaped.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def start_relational_order_sink(records: DataFrame, url: str, table: str, quarantine_path: str,
                                checkpoint: str, properties: dict[str, str] | None = None,
                                trigger: dict | None = None) -> StreamingQuery:
    """Valid order rows inserted into a relational table in batches of at
    most 100 rows, each record once (redeliveries dropped by record id,
    replayed micro-batches replaced by batch id)."""
    from riverbed.streaming.sinks import write_jdbc_batch

    distinct = topic_records(records, "order_rows").dropDuplicates(RECORD_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = relational_order_rows(batch)
        write_jdbc_batch(good.select("order_id", "amount", "category_name"), url, table, batch_id,
                         properties)
        tables.write_batch_output(bad, quarantine_path, batch_id)

    writer = distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ------------------------------------------------------------ two-level totals

LEVEL_OUT = "rid LONG, sale_id LONG, level STRING, name STRING, total LONG"


def _level_totals_state(key, chunks: Iterator[pd.DataFrame], state: GroupState):
    total = state.get[0] if state.exists else 0
    frame = pd.concat(list(chunks), ignore_index=True).sort_values(["sale_id", "rid"], kind="stable")
    sums = frame["amount"].astype("int64").cumsum() + total
    state.update((int(sums.iloc[-1]),))
    yield pd.DataFrame({"rid": frame["rid"].astype("int64"), "sale_id": frame["sale_id"].astype("int64"),
                        "level": frame["level"], "name": frame["name"], "total": sums.astype("int64")})


def start_two_level_running_totals(sales: DataFrame, out_path: str, checkpoint: str,
                                   record_id=None, trigger: dict | None = None) -> StreamingQuery:
    """After each sale, the updated total of its province and of its city name,
    with one running total per (level, name) kept as state across
    micro-batches and restarts.

    Each sale becomes one row per level, so a single stateful operator keyed
    by (level, name) serves both levels; each micro-batch then pairs the two
    level rows of every sale again by a per-record id.  ``record_id``
    defaults to a hash of the file and row position of a file source; pass
    e.g. ``xxhash64(topic, partition, offset)`` for a topic.
    """
    if record_id is None:
        record_id = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    records = (sales.withColumn("rid", record_id).where(F.col("amount").isNotNull())
               .select("rid", "sale_id", "province", "city", "amount"))
    levels = records.select("rid", "sale_id", "amount", F.explode(F.array(
        F.struct(F.lit("province").alias("level"), F.col("province").alias("name")),
        F.struct(F.lit("city").alias("level"), F.col("city").alias("name")))).alias("l")) \
        .select("rid", "sale_id", "amount", "l.level", "l.name").where(F.col("name").isNotNull())
    totals = levels.groupBy("level", "name").applyInPandasWithState(
        _level_totals_state, LEVEL_OUT, "total LONG", "Append", GroupStateTimeout.NoTimeout)
    def write(batch: DataFrame, batch_id: int) -> None:
        p = batch.where(F.col("level") == "province").select(
            "rid", "sale_id", F.col("name").alias("province"), F.col("total").alias("province_total"))
        c = batch.where(F.col("level") == "city").select(
            "rid", F.col("name").alias("city"), F.col("total").alias("city_total"))
        paired = p.join(c, "rid", "left").select("sale_id", "province", "city", "province_total", "city_total")
        tables.write_batch_output(paired, out_path, batch_id)

    writer = totals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ------------------------------------------------------------ heavy hitters

HH_SCHEMA = "item STRING, c BIGINT"


def start_heavy_hitters(ticks: DataFrame, state_path: str, checkpoint: str, k: int = 5000,
                        trigger: dict | None = None) -> StreamingQuery:
    """Misra-Gries counters over the whole word stream in bounded memory:
    every micro-batch is summarised across tasks, merged with the previous
    summary (at most ``k`` counters plus the running total), and stored as a
    snapshot named by the batch id.  ``read_heavy_hitters`` reports the
    frequent words."""
    from riverbed.operators.sketches import misra_gries

    words = ticks.select("word")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        summary, n_col = misra_gries(batch, "word", k)
        n = batch.sparkSession.range(1).select(n_col).first()[0] or 0
        prev = tables.read_latest(spark, state_path, HH_SCHEMA, before=batch_id)
        prev_n = prev.where(F.col("item").isNull()).agg(F.sum("c")).first()[0] or 0
        both = prev.where(F.col("item").isNotNull()).unionByName(summary).groupBy("item").agg(
            F.sum("c").alias("c"))
        top = both.orderBy(F.col("c").desc()).limit(k + 1).collect()
        cut = top[k]["c"] if len(top) > k else 0
        kept = both.where(F.col("c") > F.lit(cut)).select("item", (F.col("c") - F.lit(cut)).alias("c"))
        total = spark.createDataFrame([(None, int(prev_n + n))], HH_SCHEMA)
        tables.write_snapshot(kept.unionByName(total), state_path, batch_id)

    writer = words.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_heavy_hitters(spark, state_path: str, share: float = 0.01) -> DataFrame:
    """Words whose estimated share of the stream so far reaches 0.75 * share."""
    state = tables.read_latest(spark, state_path, HH_SCHEMA)
    n = state.where(F.col("item").isNull()).agg(F.sum("c")).first()[0] or 0
    return state.where(F.col("item").isNotNull() & (F.col("c") >= F.lit(n * 0.75 * share))).select(
        F.col("item").alias("word"), F.col("c").cast("double").alias("est_rows"))


# ------------------------------------------------------------ hourly distinct words

def start_hourly_distinct_words(lines: DataFrame, out_path: str, checkpoint: str,
                                lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Distinct words per hour of arrival on a live line stream.

    (hour, word) pairs are deduplicated with state that the watermark on
    arrival time evicts once an hour can receive no more lines, then counted
    per hour; each hour's count is written once, when the hour closes.
    """

    tokens = text.tokenize(lines.withWatermark("arrival_ts", lateness), keep=["arrival_ts"])
    pairs = tokens.select(F.window("arrival_ts", "1 hour").alias("w"), "word").dropDuplicates(["w", "word"])
    counts = (pairs.groupBy("w").agg(F.count(F.lit(1)).cast("double").alias("distinct_est"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "distinct_est"))
    writer = (counts.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)
