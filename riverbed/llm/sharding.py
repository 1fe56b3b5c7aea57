"""Deal documents into shards of equal bytes, tokens and rows by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.measures import byte_size, word_count
from riverbed.llm.storage import stored

SHARDS = 8
_CELLS = 4096
_HEAVY = 512
_SLOTS = 64


def place_groups(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group (a row of ``loads``, one column per measure).

    Larger groups go first.  Each goes where the dot product of its loads with
    the residual capacity is highest, ties to the lower shard.
    """
    total = loads.sum(0)
    scaled = loads / np.where(total > 0, total / shards, 1)
    residual = np.ones((shards, loads.shape[1]))
    chosen = np.zeros(len(loads), np.int32)
    for k in np.lexsort((np.arange(len(loads)), -scaled.max(1))):
        chosen[k] = int(np.argmax(residual @ scaled[k]))
        residual[chosen[k]] -= scaled[k]
    return chosen


def pack_into_shards(docs: DataFrame, shards: int = SHARDS, group: Column | None = None, loads: list[Column] | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) added.

    ``group`` tells rows that stay together, by default equal texts; ``loads``
    are the measures to balance, by default bytes plus one, words and rows.
    Only a group that exceeds a whole shard's part of some measure is split, by
    id, into pieces that fit.  Groups that are a small part of a shard are
    packed as cells of several groups by hash, so that the packing itself sees a
    bounded number of items, whatever the size of the table.

    Null and empty texts form one group of zero words.  Repeated rows are kept.  Columns
    named ``shard`` or ``slot`` are replaced; none may start with ``_pack_``.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    loads = loads or [byte_size(text) + 1, word_count(text), F.lit(1)]
    measures = [f"load_{k}" for k in range(len(loads))]
    name = F.xxhash64(F.coalesce(text, F.lit("")) if group is None else group)
    docs = docs.drop("shard", "slot")
    items = docs.select(F.col(id_col).alias("id"), name.alias("group"), *[c.cast("double").alias(m) for c, m in zip(loads, measures)])
    sums = lambda: [F.sum(m).alias(m) for m in measures]
    groups = stored(items.groupBy("group").agg(*sums()), "groups")
    total = groups.agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures]).first()

    # A shard's part of a measure that a group takes; heavy ones are at most _HEAVY for each measure.
    part = F.greatest(F.lit(0.0), *[F.col(m) / F.lit(max(total[m], 1e-9) / shards) for m in measures])
    heavy = groups.where(part * _HEAVY > shards).withColumn("pieces", F.ceil(part).cast("int"))
    large = heavy.toPandas()
    light = groups.where(part * _HEAVY <= shards).groupBy(F.pmod("group", F.lit(_CELLS)).alias("cell")).agg(*sums()).toPandas()
    pieces = large.loc[large.index.repeat(large.pieces)].reset_index(drop=True) if len(large) else large
    weights = np.concatenate([(pieces[measures].to_numpy(float) / pieces[["pieces"]].to_numpy(float)),
                              light[measures].to_numpy(float)]) if len(pieces) + len(light) else np.zeros((0, len(measures)))
    chosen = place_groups(weights, shards)
    order = pieces.groupby("group").cumcount() if len(pieces) else []
    placed = [(int(g), int(k), int(s)) for g, k, s in zip(pieces.group, order, chosen)]
    placed_cells = [(int(c), int(s)) for c, s in zip(light.cell, chosen[len(pieces):])]
    split = spark.createDataFrame(placed, "_pack_heavy_group long, piece int, _pack_heavy_shard int")
    split = split.groupBy("_pack_heavy_group").agg(F.map_from_entries(F.collect_list(F.struct("piece", "_pack_heavy_shard"))).alias("_pack_heavy_shards"))
    cells = spark.createDataFrame(placed_cells, "_pack_light_cell long, _pack_light_shard int")

    named = docs.withColumn("_pack_group", name).join(F.broadcast(split), F.col("_pack_group") == F.col("_pack_heavy_group"), "left")
    named = named.join(F.broadcast(cells), F.pmod("_pack_group", F.lit(_CELLS)) == F.col("_pack_light_cell"), "left")
    by_id = F.xxhash64(F.col(id_col))
    shard = F.coalesce(F.element_at("_pack_heavy_shards", F.pmod(by_id, F.size("_pack_heavy_shards")).cast("int")), F.col("_pack_light_shard"))
    named = named.withColumn("shard", shard).withColumn("_pack_slot", F.pmod(F.xxhash64("_pack_group", by_id), F.lit(_SLOTS * shards)))
    return number_slots(named, F.col(id_col)).drop("_pack_group", "_pack_heavy_group", "_pack_heavy_shards", "_pack_light_cell", "_pack_light_shard")


def number_slots(docs: DataFrame, order: Column) -> DataFrame:
    """Number the rows of each ``shard`` from 0, from counts of its ``_pack_slot`` sections."""
    counts = docs.groupBy("shard", "_pack_slot").count()
    earlier = Window.partitionBy("shard").orderBy("_pack_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("shard").alias("_pack_in_shard"), F.col("_pack_slot").alias("_pack_section"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_pack_section_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "_pack_slot").orderBy(order)) - 1
    ranked = docs.withColumn("slot", rank)
    joined = ranked.join(starts, (F.col("shard") == F.col("_pack_in_shard")) & (F.col("_pack_slot") == F.col("_pack_section")))
    return joined.withColumn("slot", F.col("slot") + F.col("_pack_section_start")).drop(
        "_pack_in_shard", "_pack_section", "_pack_section_start", "_pack_slot")


def balanced_shards(spark, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; copies of a text share a shard."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.col("text")
    sized = stored(docs.select("doc_id", (byte_size(text) + 1).alias("size"), word_count(text).alias("words"),
                               F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("copies")), "sized")
    packed = pack_into_shards(sized, group=F.col("copies"), loads=[F.col("size"), F.col("words"), F.lit(1)])
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
