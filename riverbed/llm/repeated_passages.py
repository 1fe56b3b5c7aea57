"""Find passages that repeat within or across documents, by hashing their units.

A unit is a sentence or the rest of a line.  Units are normalised and hashed,
digests are grouped over all documents, and each unit's earliest occurrence (by
document id, then by place) stays.  Later occurrences that form a run of enough
words are reported with their places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest


LEAST_WORDS = 25
_UNIT = re.compile(r"[^\n.!?]+[.!?]*")


def text_units(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each unit; case, white space and outer punctuation don't count."""
    for found in _UNIT.finditer(text):
        words = found[0].rstrip(".!?").lower().split()
        if words:
            yield found.start(), found.end(), len(words), xxh3_64_intdigest(" ".join(words)) - (1 << 63)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            rows, owner = [], []
            for k, text in enumerate(part.column(1).to_pylist()):
                units = list(text_units(text or ""))
                rows += [(place, *unit) for place, unit in enumerate(units)]
                owner.append(np.full(len(units), k))
            place, start, end, words, digest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([part.column(0).take(pa.array(np.concatenate(owner))), pa.array(place.astype(np.int32)),
                                   pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                                   pa.array(words.astype(np.int32)), pa.array(digest)],
                                  ["id", "place", "start", "end", "words", "digest"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per passage to remove: ``(id_col, start, end, n_words, kept_id)``.

    ``start`` and ``end`` count characters of the original text, end exclusive.
    A passage is a run of neighbouring units that all occurred earlier, with
    ``least_words`` words or more; shorter runs, such as a common short
    sentence, stay.  ``kept_id`` is the document that keeps the passage's first
    unit.  Documents that lose nothing, null and empty texts have no rows.  Of
    rows with equal ids the texts are told apart only by place, so a repeated row
    keeps what its first copy keeps.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    units = rows.mapInArrow(_units, f"id {id_type}, place int, start int, end int, words int, digest long")
    first = units.groupBy("digest").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("times"))
    first = first.where("times > 1").select("digest", "first")
    later = units.join(first, "digest").where(F.struct("id", "place") != F.col("first"))
    later = later.select("id", "place", "start", "end", "words", F.col("first.id").alias("kept_id")).distinct()
    # Neighbouring places of one document share the difference between place and rank.
    run = F.col("place") - F.row_number().over(Window.partitionBy("id").orderBy("place"))
    runs = later.withColumn("run", run).groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.min_by("kept_id", "place").alias("kept_id"))
    return runs.where(F.col("n_words") >= least_words).select(F.col("id").alias(id_col), "start", "end", "n_words", "kept_id")


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the passages cut out of their texts; ``removed`` lists their original places."""
    spans = passages.groupBy(F.col(id_col).alias("_cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    joined = docs.drop("removed").join(spans, F.col(id_col) == F.col("_cut_id"), "left").drop("_cut_id")
    text = F.col(text_col)
    kept = F.aggregate("removed", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), lambda done, cut: F.struct(
        F.concat(done["text"], F.substring(text, done["at"] + 1, cut["start"] - done["at"])).alias("text"), cut["end"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return joined.withColumn(text_col, F.when(F.col("removed").isNull(), text).otherwise(kept))


def repeated_document_passages(spark, data_dir: str) -> DataFrame:
    """The passages of all documents that an earlier document, or an earlier part, holds already."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
