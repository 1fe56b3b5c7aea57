"""Near-duplicate texts by MinHash signatures.

A signature holds the least value of each of many universal hashes over a text's
word shingles; two texts agree in about as many places as their sets' Jaccard
similarity says.  Texts that agree in a whole band of places become candidates,
signatures drop the chance ones, and the rest is confirmed on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import components
from riverbed.llm.linking import Clusters, centres, confirmed_pairs, links_left, set_digest
from riverbed.llm.shingles import U64, mix, shingle_set, text_bytes
from riverbed.llm.storage import stored

# Sets link when 100 * intersection >= 85 * union.  Such a pair shares no band
# with a probability below 1e-8, and agrees in too few places with one of 1e-9.
SHARE, WIDTH = 85, 3
BANDS, ROWS, LEAST_EQUAL = 32, 5, 104
_FACTORS, _OFFSETS = np.random.default_rng(3).integers(0, 2**64, (2, BANDS * ROWS), U64)
_FACTORS |= U64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set."""
    least = np.full(BANDS * ROWS, 2**64 - 1, U64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start:start + 1024, None] * _FACTORS + _OFFSETS).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band of minima."""
    key = np.arange(BANDS, dtype=U64)
    for column in least.reshape(BANDS, ROWS).T:
        key = mix(key ^ column)
    return key


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, digest, sketch, keys = [], [], [], []
        for s in (shingle_set(data, WIDTH) for data in text_bytes(batch.column(1))):
            size.append(len(s))
            least = minima(s) if len(s) else None
            digest.append(set_digest(s) if len(s) else None)
            # The top byte of a minimum tells little, as minima are small; the lowest is evenly spread.
            sketch.append(least.astype(np.uint8).tobytes() if len(s) else None)
            keys.append(band_keys(least).view(np.int64) if len(s) else None)
        yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.int64()), pa.array(sketch, pa.binary()),
                               pa.array(keys, pa.list_(pa.int64()))], ["id", "size", "digest", "sketch", "keys"])


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        equal = (_signatures(batch.column(2)) == _signatures(batch.column(3))).sum(1)
        yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(equal >= LEAST_EQUAL))


def _near_members(group: pa.Table, crossing: bool) -> Clusters:
    """Join members of different components with similar signatures."""
    sketch, size, root, block = _signatures(group["sketch"]), *(group[c].to_numpy() for c in ("size", "root", "block"))
    near = Clusters(len(group))
    for k in range(len(group) - 1):
        other = np.arange(k + 1, len(group))
        other = other[(root[other] != root[k]) & ((block[other] != block[k]) | (not crossing))]
        other = other[100 * np.minimum(size[other], size[k]) >= SHARE * np.maximum(size[other], size[k])]
        near.join(k, other[(sketch[other] == sketch[k]).sum(1) >= LEAST_EQUAL])
    return near


def minhash_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``(id_col, n_shingles, component_id, kept)``.

    Texts link when their sets of distinct three-word shingles have a Jaccard
    similarity of 0.85 or more.  ``component_id`` is the smallest id that links
    lead to, the row's own included; ``kept`` marks that row of each component.
    Texts that are null, empty or white space have no shingles and link with
    nothing.  Repeated rows are each returned and share their component.  A row
    without an id takes its component's smallest id, if any has one, and is not
    kept.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(_describe, f"id {id_type}, size long, digest long, sketch binary, keys array<long>"), "signatures")
    classes = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys")), "classes")

    keys = classes.select("digest", F.explode("keys").alias("key"))
    met = keys.groupBy("key").count().where("count > 1").select("key")
    shared = stored(keys.join(met, "key").select("key", "digest"), "shared")
    pairs = shared.join(centres(shared), "key").where("digest <> centre").select(
        F.least("digest", "centre").alias("a"), F.greatest("digest", "centre").alias("b")).distinct()
    side = lambda c, sketch: classes.select(F.col("digest").alias(c), F.col("sketch").alias(sketch))
    pairs = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", "left", "right")
    links = stored(confirmed_pairs(pairs.mapInArrow(_near_pairs, "a long, b long"), classes, docs, SHARE, WIDTH), "links")
    more = links_left(shared, components(links), classes, docs, _near_members, SHARE, WIDTH)

    roots = components(links.unionByName(more)).withColumnRenamed("node", "digest")
    least = classes.join(roots, "digest").groupBy("root").agg(F.min("id").alias("first_id"))
    final = classes.select("digest", "id").join(roots.join(least, "root").select("digest", "first_id"), "digest", "left")
    final = final.select("digest", F.coalesce("first_id", "id").alias("first_id"))
    component = F.coalesce("first_id", "id")
    return rows.select("id", "size", "digest").join(final, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def minhash_duplicates(spark, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return minhash_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
