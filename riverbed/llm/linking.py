"""Confirm links between similar texts on their whole shingle sets.

Candidates come in groups that share a key.  Listing a group's pairs would grow
with the square of its size, so each member is first tried against one centre.
Members of groups that still fall into several components are then compared in
tasks of bounded size: by sketch, and, where sketches allow a link, on the sets.
Only links that join two components leave a task: fewer than members came in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.shingles import U64, mix, shingle_set, text_bytes
from riverbed.llm.storage import stored

GROUP = ["key", "low", "high"]
_BLOCK, _BLOCK_SHINGLES = 2048, 1 << 21


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set; equal sets have equal names."""
    both = np.array([np.bitwise_xor.reduce(shingles), np.add.reduce(shingles)], U64)
    return int(mix(mix(both[:1]) + both[1:]).view(np.int64)[0])


def _named_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in (shingle_set(data, width) for data in text_bytes(batch.column(0))) if len(s)]
        yield pa.record_batch([pa.array([set_digest(s) for s in sets], pa.int64()),
                               pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "shingles"])


def shingle_sets(digests: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``(digest, shingles)`` of the named sets; only one text of each is read again.

    ``classes`` has ``(digest, id)``, ``docs`` has ``(id, text)``.
    """
    wanted = classes.join(digests.distinct(), "digest").select(F.col("id").alias("wanted")).distinct()
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = texts.mapInArrow(partial(_named_sets, width=width), "digest long, shingles array<long>")
    return stored(sets.dropDuplicates(["digest"]), "sets")


def confirmed_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, share: int, width: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have ``100 * intersection >= share * union``."""
    pairs = stored(pairs.distinct(), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("digest"))
    sets = shingle_sets(ends, classes, docs, width)
    both = (pairs.join(sets.select(F.col("digest").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("digest").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= share * (F.size("x") + F.size("y") - common)).select("a", "b")


def centres(shared: DataFrame) -> DataFrame:
    """``(key, centre)``: the member that meets most others over all its groups.

    The text that others were copied from shares keys with every copy, two
    copies with separate edits share fewer.
    """
    sizes = shared.groupBy("key").agg(F.count("*").alias("members"))
    meets = shared.join(sizes, "key").groupBy("digest").agg(F.sum("members").alias("meets"))
    return shared.join(meets, "digest").groupBy("key").agg(F.max(F.struct("meets", "digest"))["digest"].alias("centre"))


def groups_of(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Split a stream that is sorted by ``columns`` into tables of whole groups."""
    tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([tail, table]) if tail is not None else table
        last = np.ones(len(table), bool)
        for c in columns:
            values = table[c].to_numpy()
            last &= values == values[-1]
        cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
        if cut:
            yield table.slice(0, cut)
        tail = table.slice(cut)
    if tail is not None:
        yield tail


def _each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Each (key, low, high) group, and whether it compares two blocks with each other."""
    for table in groups_of(batches, GROUP):
        names = np.stack([table[c].to_numpy() for c in GROUP])
        starts = np.flatnonzero(np.r_[True, (names[:, 1:] != names[:, :-1]).any(0)])
        for start, end in zip(starts, np.r_[starts[1:], len(table)]):
            yield table.slice(start, end - start), bool(names[1, start] != names[2, start])


class Clusters:
    """Members of a group that may be linked, directly or through others."""

    def __init__(self, members: int):
        self.label = np.arange(members)

    def join(self, member: int, others: np.ndarray) -> None:
        if len(others):
            labels = np.append(self.label[others], self.label[member])
            self.label[np.isin(self.label, labels)] = labels.min()

    def named(self, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members that are not alone, and a name for each one's cluster, the same wherever these members meet."""
        times = np.bincount(self.label, minlength=len(digest))
        some = np.flatnonzero(times[self.label] > 1)
        names = np.zeros(len(digest), U64)
        np.add.at(names, self.label[some], mix(digest[some].view(U64)))
        return some, names[self.label[some]].view(np.int64)


def _near_clusters(batches: Iterator[pa.RecordBatch], near: Callable[[pa.Table, bool], Clusters]) -> Iterator[pa.RecordBatch]:
    for group, crossing in _each_group(batches):
        digest, root = group["digest"].to_numpy(), group["root"].to_numpy()
        some, names = near(group, crossing).named(digest)
        if len(some):
            yield pa.record_batch([pa.array(names), pa.array(digest[some]), pa.array(root[some])], ["cluster", "digest", "root"])


def link_group(digest: np.ndarray, root: np.ndarray, sets: list[np.ndarray], share: int) -> list[tuple[int, int]]:
    """Links of a cluster that join two components; members that are joined already are not compared."""
    length = np.array([len(s) for s in sets])
    start = np.cumsum(length) - length
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mark, root, found = np.zeros(int(flat.max()) + 1, np.int32), root.copy(), []
    for k in range(len(sets) - 1):
        others = np.flatnonzero(root[k + 1:] != root[k]) + k + 1
        if not len(others):
            continue
        own = flat[start[k]:start[k + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[flat[start[k + 1]:]], start[k + 1:] - start[k + 1])[others - k - 1]
        mark[own] = 0
        for other in others[100 * common >= share * (length[k] + length[others] - common)]:
            if root[other] != root[k]:
                found.append((int(digest[k]), int(digest[other])))
                root[root == root[other]] = root[k]
    return found


def _link_clusters(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    for table in groups_of(batches, ["cluster"]):
        found, names = [], table["cluster"].to_numpy()
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(table)]):
            shingles = table["shingles"].slice(start, end - start).combine_chunks()
            sets = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
            found += link_group(table["digest"].to_numpy()[start:end], table["root"].to_numpy()[start:end], sets, share)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(pairs.min(1)), pa.array(pairs.max(1))], ["a", "b"])


def links_left(shared: DataFrame, roots: DataFrame, classes: DataFrame, docs: DataFrame,
               near: Callable[[pa.Table, bool], Clusters], share: int, width: int) -> DataFrame:
    """Links ``(a, b)`` that groups of ``shared`` ``(key, digest)`` still need, given the components so far.

    ``roots`` has ``(node, root)`` for linked digests, ``classes`` ``(digest, id,
    size, sketch)``.  ``near`` takes a group and joins those members of different
    components that may be linked, by size and sketch.  The same members often meet
    in many groups; their sets are compared once.
    """
    rest = shared.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    rest = rest.select("key", "digest", F.coalesce("root", "digest").alias("root")).join(classes.select("digest", "size"), "digest")
    blocks = F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("size") / _BLOCK_SHINGLES)).cast("int")
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("digest")), F.sum(F.hash("digest")))
    mixed = rest.groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("other"), blocks.alias("blocks"),
                                    members.alias("members")).where("one <> other")
    # Similar texts share many keys; of groups with the same members one is enough.
    mixed = mixed.groupBy("members", "blocks").agg(F.min("key").alias("key"))
    rest = rest.join(mixed.select("key", "blocks"), "key").join(classes.select("digest", "sketch"), "digest")
    rest = rest.withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    rest = rest.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rest.select("key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                       "block", "digest", "size", "root", "sketch")
    clusters = rest.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(
        partial(_near_clusters, near=near), "cluster long, digest long, root long")
    clusters = stored(clusters.distinct(), "clusters")
    whole = clusters.join(shingle_sets(clusters.select("digest"), classes, docs, width), "digest")
    return whole.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(
        partial(_link_clusters, share=share), "a long, b long").distinct()
