"""Near-duplicate texts by an exact Jaccard join on word shingles.

Every text's shingle hashes are dealt into parts, and each part is reduced to
the XOR of its hashes.  Two sets that differ in ``d`` shingles differ in at most
``d`` parts, so among the ``d + 1`` least part values of either set at least one
is shared: joining on those values finds every pair that can reach the wanted
similarity.  The number of parts depends on the size band of a set; a set near
the top of its band also joins in the next one.

Pairs are then filtered with parity sketches (one bit flipped per shingle),
whose Hamming distance never exceeds the number of differing shingles, and the
rest is verified on the shingle sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.components import components
from riverbed.llm.linking import Clusters, centres, confirmed_pairs, links_left, set_digest
from riverbed.llm.shingles import U64, mix, shingle_set, text_bytes
from riverbed.llm.storage import stored

# Sets link when 100 * intersection >= 75 * union: sizes then differ by a
# factor of 3/4 at most, and at most a seventh of both sizes' sum differs.
SHARE, WIDTH = 75, 5
_BAND = 4


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One parity bit per residue of the hashes; at least two bits per shingle."""
    bits = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    ones = np.bincount((shingles & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(ones.astype(np.uint8)).tobytes()


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Join keys of a set (see the module's description)."""
    size, out, top = len(shingles), [], _BAND
    while top <= size:
        top *= _BAND
    largest = size * 4 // 3
    for top, partner in ((top, min(largest, top - 1)), (top * _BAND, largest if largest >= top else 0)):
        if not partner:
            continue
        parts, differ = max(1, top // 3), (size + partner) // 7
        part = ((shingles >> U64(32)) * U64(parts)) >> U64(32)
        first = np.flatnonzero(np.diff(part, prepend=U64(parts)))
        keys = mix(np.bitwise_xor.reduceat(shingles, first) + U64(top))
        if len(keys) > differ:
            keys = np.partition(keys, differ)[:differ + 1]
        else:  # too few filled parts to promise a shared one: empty parts count as well
            empty = np.setdiff1d(np.arange(parts, dtype=U64), part[first])
            keys = np.concatenate([keys, mix(mix(empty + U64(1)) ^ U64(top))])
        out.append(keys)
    return np.concatenate(out)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), set_digest(s), parity_sketch(s)) if len(s) else (0, None, None)
                for s in map(shingle_set, text_bytes(batch.column(1)))]
        sizes, digests, sketches = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                               pa.array(sketches, pa.binary())], ["id", "size", "digest", "sketch"])


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, digest, size) rows; copies within a batch are sent once."""
    for batch in batches:
        seen, keys, digests, sizes, waiting = set(), [], [], [], 0
        for s in map(shingle_set, text_bytes(batch.column(0))):
            if len(s) and (digest := set_digest(s)) not in seen:
                seen.add(digest)
                keys.append(part_keys(s))
                digests.append(np.full(len(keys[-1]), digest, np.int64))
                sizes.append(np.full(len(keys[-1]), len(s), np.int32))
                waiting += len(keys[-1])
            if waiting > 200_000:
                yield _key_rows(keys, digests, sizes)
                keys, digests, sizes, waiting = [], [], [], 0
        if keys:
            yield _key_rows(keys, digests, sizes)


def _key_rows(keys: list, digests: list, sizes: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(digests)),
                            pa.array(np.concatenate(sizes))], ["key", "digest", "size"])


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """Sketches (rows of 64-bit words) folded to fewer words; parities add up."""
    while sketch.shape[-1] > words:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def _near(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    x, y = np.frombuffer(a, U64), np.frombuffer(b, U64)
    words = min(len(x), len(y))
    return int(np.bitwise_count(_folded(x, words) ^ _folded(y, words)).sum()) <= (size_a + size_b) // 7


def _filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size_a, size_b, left, right = (batch.column(k).to_pylist() for k in range(6))
        keep = [_near(*x) for x in zip(left, right, size_a, size_b)]
        yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _near_members(group: pa.Table, crossing: bool) -> Clusters:
    """Join members of different components whose sketches allow a link."""
    size = group["size"].to_numpy()
    order = np.argsort(size, kind="stable")
    size, root, block = size[order], *(group[c].to_numpy()[order] for c in ("root", "block"))
    sketches = group["sketch"].to_pylist()
    lengths = np.array([len(sketches[k]) // 8 for k in order])
    # Sizes rise, so the partners of a row have sketches of its own length or the double one.
    width = {w: _folded_rows(sketches, order, lengths, w) for w in np.unique(lengths)}
    near = Clusters(len(order))
    for k in range(len(order) - 1):
        other = np.arange(k + 1, int(np.searchsorted(size, size[k] * 4 // 3, "right")))
        other = other[(root[other] != root[k]) & ((block[other] != block[k]) | (not crossing))]
        if len(other):
            base, rows = width[lengths[k]]
            apart = np.bitwise_count(rows[other - base] ^ rows[k - base]).sum(1)
            near.join(order[k], order[other[apart <= (size[other] + size[k]) // 7]])
    return near


def _folded_rows(sketches: list[bytes], order: np.ndarray, lengths: np.ndarray, words: int) -> tuple[int, np.ndarray]:
    """Rows of the given sketch length and of twice that length, folded; and the first one's place."""
    rows = np.flatnonzero((lengths == words) | (lengths == 2 * words))
    return int(rows[0]), np.stack([_folded(np.frombuffer(sketches[order[k]], U64), words) for k in rows])


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the size of its shingle set and its class.

    Returns ``(id_col, n_shingles long, component_id)``.  Texts link when their
    sets of distinct five-word shingles have a Jaccard similarity of 0.75 or
    more; ``component_id`` is the smallest id that links lead to, the row's own
    included.  Texts that are null, empty or white space have no shingles, link
    with nothing and keep their own id.  Repeated rows are each returned.  A row
    without an id is returned with the smallest id of its class, if any has one.

    Copies are joined by the digest of their set before pairs are sought.  Each
    group of texts sharing a key is first compared with one centre; what this
    leaves unlinked is compared in tasks of bounded size.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(_describe, f"id {id_type}, size long, digest long, sketch binary"), "sketches")
    classes = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "classes")

    keys = docs.select("text").mapInArrow(_emit_keys, "key long, digest long, size int")
    by_size = Window.partitionBy("key").orderBy("size")
    shared = keys.withColumns({"before": F.lag("size").over(by_size), "after": F.lead("size").over(by_size)})
    shared = shared.where("4 * before >= 3 * size or 4 * size >= 3 * after").select("key", "digest").distinct()
    shared = stored(shared, "shared")

    side = lambda c, k: classes.select(F.col("digest").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(k))
    tries = shared.join(centres(shared), "key").where("digest <> centre").select(
        F.least("digest", "centre").alias("a"), F.greatest("digest", "centre").alias("b")).distinct()
    tries = tries.join(side("a", "left"), "a").join(side("b", "right"), "b").where("4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)")
    near = tries.select("a", "b", "size_a", "size_b", "left", "right").mapInArrow(_filter_pairs, "a long, b long")
    links = stored(confirmed_pairs(near, classes, docs, SHARE, WIDTH), "links")
    links = links.unionByName(links_left(shared, components(links), classes, docs, _near_members, SHARE, WIDTH))

    roots = components(links).withColumnRenamed("node", "digest")
    least = classes.join(roots, "digest").groupBy("root").agg(F.min("id").alias("first_id"))
    joined = roots.join(least, "root").select("digest", "first_id")
    final = classes.select("digest", "id").join(joined, "digest", "left")
    final = final.select("digest", F.coalesce("first_id", "id").alias("component_id"))
    return rows.select("id", "size", "digest").join(final, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id.

    Rows that share an id count as one document; rows without an id stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    extra = classes.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
