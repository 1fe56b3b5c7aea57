"""Mix the documents of several sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.measures import word_count
from riverbed.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_CELLS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target size of each source, from a table ``(source, source_size)`` with one row per source.

    Sources take the weights in turn, by code point with the null source last.
    They share the sum of all sizes by weight; a source stops at ``most`` times
    its own size and leaves the excess to the others, again by weight, until
    none is above.  That is ``least(most * size, level * weight)`` for the one
    level that uses everything up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size").cast("double"))
    # A source is capped when the level that the others would share exceeds its cap per unit of weight.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = sized.withColumn("level", (total - capped) / others)
    open_level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True).over(
        by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least("cap", open_level * F.col("weight")).alias("target"))


def mix_to_weights(docs: DataFrame, size: Column | None = None, source_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                   seed: int = 1) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies`` added to each row.

    A source's documents are each expected ``target / source_size`` times.
    These expectations are summed up in order of size, one random offset is
    added, and a document is taken once for each whole number that its sum
    passes: so copies differ by one at most within a source, and the taken size
    misses the target by no more than about the largest document.  The order is
    found from counts per source, size and hash of the id, so no task sees a
    whole source.

    ``size`` defaults to the number of words.  Rows with equal ids take part
    one by one.  Null, empty and blank texts have size 0; a source of size 0 has
    target 0 and is taken 0 times.  Runs on the same rows agree.  Column names of
    ``docs`` that start with ``mix_`` are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.startswith("mix_")])
    cell = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_CELLS)).cast("int")
    sized = docs.withColumns({"mix_size": word_count(F.col(text_col)) if size is None else size, "mix_cell": cell})
    counts = stored(sized.groupBy(F.col(source_col).alias("source"), "mix_size", "mix_cell").count(), "mix-counts")

    sources = counts.groupBy("source").agg(F.sum(F.col("mix_size") * F.col("count")).alias("source_size"))
    targets = source_targets(sources, weights, most)
    by_size = counts.groupBy("source", "mix_size").agg(F.sum("count").alias("rows"))
    earlier = Window.partitionBy("source").orderBy("mix_size").rowsBetween(Window.unboundedPreceding, -1)
    by_size = by_size.withColumn("smaller", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows")
    by_cell = Window.partitionBy("source", "mix_size").orderBy("mix_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.withColumn("in_size", F.coalesce(F.sum("count").over(by_cell), F.lit(0)))
    cells = cells.alias("c").join(by_size.alias("s"), (F.col("c.source").eqNullSafe(F.col("s.source")))
                                  & (F.col("c.mix_size") == F.col("s.mix_size")))
    cells = cells.select("c.source", "c.mix_size", "c.mix_cell", (F.col("in_size") + F.col("smaller")).alias("mix_before"))
    cells = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        F.col("c.source").alias("mix_source"), F.col("mix_size").alias("mix_cell_size"), F.col("mix_cell").alias("mix_cell_name"),
        "mix_before", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))

    ranked = sized.withColumn("mix_rank", F.row_number().over(
        Window.partitionBy(source_col, "mix_size", "mix_cell").orderBy(id_col)))
    joined = ranked.join(cells, F.col(source_col).eqNullSafe(F.col("mix_source"))
                         & (F.col("mix_size") == F.col("mix_cell_size")) & (F.col("mix_cell") == F.col("mix_cell_name")))
    # A dyadic offset keeps sums with a whole rate exact.
    offset = F.pmod(F.xxhash64(F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    place = F.col("mix_before") + F.col("mix_rank")
    copies = F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))
    return joined.withColumn("mix_copies", copies.cast("int")).drop(
        "mix_rank", "mix_cell", "mix_source", "mix_cell_size", "mix_cell_name", "mix_before")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns but those that start with ``mix_``."""
    taken = mix_to_weights(docs, **options).where("mix_copies > 0")
    return taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(
        *[c for c in docs.columns if not c.startswith("mix_")])


def source_mixture(spark, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mixture of all sources takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_to_weights(sized, size=F.col("size"))
    return mixed.select("doc_id", "size", F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"))
