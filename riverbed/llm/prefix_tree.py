"""The tree of beginnings that conversations share, with what sharing them saves.

A node is a distinct sequence of first turns.  Conversations are sorted by their
turns and dealt into shards of neighbours.  A shard's tree is a sequence of
balanced parentheses: blocks that know their least excess find where a subtree
closes, and sums up to there give its conversations, leaves and savings.

Only nodes on the path to a shard's first or last conversation can occur in other
shards as well.  These paths are few; they are merged afterwards by a digest of
their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import stored

NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, "
        "parent_conv_id long, shard long, node long, up long, digest binary, up_digest binary, size long, has_child boolean")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def find_close(excess: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each place ``at`` the next one with less excess: where the parenthesis opened there closes."""
    height = max(1, int(len(excess)).bit_length())
    least = [np.full(1 << height, -1, np.int64)]
    least[0][:len(excess)] = excess
    while len(least[-1]) > 1:
        least.append(least[-1].reshape(-1, 2).min(1))
    block, want = at.copy(), excess[at]
    level = np.full(len(at), -1)
    for k in range(height):
        climbs = np.flatnonzero(level < 0)
        right = climbs[(block[climbs] & 1 == 0) & (least[k][block[climbs] | 1] < want[climbs])]
        level[right] = k
        block[right] |= 1
        block[climbs[level[climbs] < 0]] >>= 1
    for k in range(height - 1, 0, -1):
        falls = np.flatnonzero(level >= k)
        left = block[falls] * 2
        block[falls] = left + (least[k - 1][left] >= want[falls])
    return block


def _shared_turns(path: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before."""
    both = np.r_[0, np.minimum(length[1:], length[:-1])]
    owner = np.repeat(np.arange(len(length)), both)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(both) - both, both)
    differ = (path[start[owner] + turn] != path[start[owner - 1] + turn]).any(1)
    np.minimum.at(both, owner[differ], turn[differ])
    return both


def _path_digests(turns: np.ndarray) -> list[bytes]:
    """A digest of each beginning of a path, the empty one first."""
    running = blake2b(digest_size=16)
    out = [running.digest()]
    for turn in turns:
        running.update(turn.tobytes())
        out.append(running.digest())
    return out


def shard_tree(ids: np.ndarray, length: np.ndarray, path: np.ndarray, sizes: np.ndarray, shard: int) -> pa.RecordBatch:
    """The nodes of one shard: conversations sorted by path, then by id; two hashes and a text size per turn.

    Nodes that other shards may hold too have a digest, and count only what lies
    below them in nodes without one.
    """
    start = np.cumsum(length) - length
    shared = _shared_turns(path, start, length)
    opens, closes = length - shared, np.r_[0, length[:-1] - shared[1:]]
    opens[0] += 1  # the root
    runs = np.column_stack([closes, opens]).ravel()
    signs = np.append(np.repeat(np.tile([-1, 1], len(ids)), runs), np.full(length[-1] + 1, -1))
    excess, opened = np.cumsum(signs), np.flatnonzero(signs > 0)

    nodes = len(opened)
    depth = excess[opened] - 1
    end = np.arange(nodes) + (find_close(excess, opened) - opened + 1) // 2
    last = np.cumsum(opens) - 1  # each conversation's own node
    first_conv = np.repeat(np.arange(len(ids)), opens)
    n_convs = np.searchsorted(last, end) - first_conv
    bounds = np.column_stack([first_conv, first_conv + n_convs]).ravel()
    least_id = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), bounds)[::2]
    by_depth = np.sort(depth * nodes + np.arange(nodes))
    up = by_depth[np.searchsorted(by_depth, (depth - 1) * nodes + np.arange(nodes)) - 1] % nodes
    size = np.where(depth > 0, np.append(sizes, 0)[start[first_conv] + depth - 1], 0)

    edge = (first_conv == 0) | (end > last[-1])
    inner = ~edge
    leaf = signs[opened + 1] < 0
    total = lambda values: (lambda sums: sums[end] - sums[:-1])(np.r_[0, np.cumsum(np.where(inner, values, 0))])
    children = np.bincount(up[1:][inner[1:]], minlength=nodes)

    ends: list[str | None] = [None] * nodes
    own, first = np.unique(last, return_index=True)
    for node, a, b in zip(own.tolist(), first, np.append(first[1:], len(ids))):
        ends[node] = ",".join(map(str, ids[a:b].tolist()))
    nothing = sha256(b"").hexdigest()
    ends = [own if at_edge else sha256(own.encode()).hexdigest() if own else nothing for own, at_edge in zip(ends, edge.tolist())]

    digest: list[bytes | None] = [None] * nodes
    for conv in (0, len(ids) - 1):
        names = _path_digests(path[start[conv]:start[conv] + length[conv]])
        on_path = np.flatnonzero((first_conv <= conv) & (first_conv + n_convs > conv) & edge)
        for node in on_path.tolist():
            digest[node] = names[depth[node]]
    up_digest = [digest[p] if name and k else None for k, (name, p) in enumerate(zip(digest, up.tolist()))]
    return pa.record_batch({
        "conv_id": least_id, "depth": depth, "n_convs": n_convs, "n_children": children, "n_leaves": total(leaf),
        "saved_tokens": total((n_convs - 1) * size), "ends": pa.array(ends, pa.string()),
        "parent_conv_id": pa.array(least_id[up], mask=edge | edge[up]), "shard": np.full(nodes, shard), "node": np.arange(nodes),
        "up": pa.array(up, mask=edge | ~edge[up]), "digest": pa.array(digest, pa.binary()),
        "up_digest": pa.array(up_digest, pa.binary()), "size": size, "has_child": ~leaf})


def _shard_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree per batch of sorted conversations."""
    for k, batch in enumerate(batches):
        if batch.num_rows:
            length = batch.column("sizes").value_lengths().to_numpy().astype(np.int64)
            path = batch.column("path").flatten().to_numpy().reshape(-1, 2)
            sizes = batch.column("sizes").flatten().to_numpy().astype(np.int64)
            yield shard_tree(batch.column("conv_id").to_numpy(), length, path, sizes, (TaskContext.get().partitionId() << 32) + k)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Add what a shard's shared nodes bring themselves to the nodes above them there."""
    rows = rows.sort_values("node", ignore_index=True)
    home = (rows["shard"] == rows["home"]).to_numpy()
    place = {name: k for k, name in enumerate(rows["digest"])}
    leaves = np.where(home & ~rows["inside"], 1, 0)
    saved = np.where(home, (rows["all_convs"] - 1) * rows["size"], 0)
    children = np.zeros(len(rows), np.int64)
    for k in range(len(rows) - 1, 0, -1):
        up = place[rows["up_digest"][k]]
        leaves[up] += leaves[k]
        saved[up] += saved[k]
        children[up] += home[k]
    return pd.DataFrame({"digest": rows["digest"], "n_leaves": rows["n_leaves"] + leaves,
                         "saved_tokens": rows["saved_tokens"] + saved, "n_children": rows["n_children"] + children})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node, from parts sorted by digest and shard."""
    name, running = None, None
    for batch in batches:
        done = []
        for digest, ends in zip(batch.column("digest").to_pylist(), batch.column("ends").to_pylist()):
            if digest != name:
                done += [(name, running.hexdigest())] if running else []
                name, running = digest, sha256()
            else:
                running.update(b",")
            running.update(ends.encode())
        yield pa.record_batch([pa.array([d for d, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())], ["digest", "sha"])
    if running:
        yield pa.record_batch([pa.array([name], pa.binary()), pa.array([running.hexdigest()])], ["digest", "sha"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns of the conversations.

    Returns, all long but the last: ``conv_id``, the smallest one that begins so;
    ``depth``, the number of turns, 0 for the root; ``parent_conv_id``, that of
    the node above (root: null); ``n_convs``, how many begin so; ``n_children``;
    ``n_leaves``, childless nodes in its subtree, itself included;
    ``saved_tokens``, for its subtree, the characters of each node's last text
    times the conversations that need not repeat it; ``ends_sha256``, the hash of
    the comma-joined, ascending ids that end here.

    Turns are taken by ``turn_col``, nulls first, ties in a fixed order of their
    contents.  Null roles and texts are empty.  Rows without a conversation id are
    left out.  ``conversations`` may list ids that have no turns; they end at the
    root.  An empty table gives no rows.  A conversation travels as one row of 20
    bytes a turn, its texts don't travel at all.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("at"), F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"),
                    F.length(text).alias("size"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
        rows = rows.unionByName(ids)
    sorted_turns = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = stored(sorted_turns.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["one"], t["two"]))).alias("path"),
                                       F.col("turns.size").alias("sizes")), "paths")
    sharded = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(sharded.mapInArrow(_shard_trees, NODE), "tree-nodes")

    edges = nodes.where("digest is not null")
    merged = stored(edges.groupBy("digest").agg(
        F.min("conv_id").alias("least_id"), F.sum("n_convs").alias("all_convs"), F.min("shard").alias("home"),
        F.max("has_child").alias("inside"), F.first("depth").alias("depth"), F.first("up_digest").alias("up_digest")), "shared-nodes")
    sums = edges.join(merged.select("digest", "all_convs", "home", "inside"), "digest").groupBy("shard").applyInPandas(
        _add_up, "digest binary, n_leaves long, saved_tokens long, n_children long")
    sums = sums.groupBy("digest").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")])
    hashes = edges.where("ends is not null").select("digest", "shard", "ends").repartition("digest").sortWithinPartitions("digest", "shard")
    hashes = hashes.mapInArrow(_hash_ends, "digest binary, sha string")
    above = merged.select(F.col("digest").alias("up_digest"), F.col("least_id").alias("parent_conv_id"))
    shared = (merged.join(sums, "digest").join(hashes, "digest", "left").join(above, "up_digest", "left")
              .withColumns({"conv_id": F.col("least_id"), "n_convs": F.col("all_convs"),
                            "ends_sha256": F.coalesce("sha", F.lit(sha256(b"").hexdigest()))}))

    inner = nodes.where("digest is null").withColumnRenamed("ends", "ends_sha256")
    parents = edges.join(merged.select("digest", "least_id"), "digest").select("shard", F.col("node").alias("up"), "least_id")
    hanging = inner.where("up is not null").join(parents, ["shard", "up"]).withColumn("parent_conv_id", F.col("least_id"))
    return shared.select(*RESULT).unionByName(inner.where("up is null").select(*RESULT)).unionByName(hanging.select(*RESULT))
