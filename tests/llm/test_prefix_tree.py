"""The tree of shared beginnings against a plain dictionary of all beginnings.

The conversations are made up for the test.
"""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from riverbed.llm.prefix_tree import find_close, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth int, node long, digest string"


def plain_tree(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    rows = set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        rows.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                  len(children[path]), leaves[path], saved[path], sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("batch", [3, 10_000])
def test_tree_equals_all_beginnings(spark, batch):
    rng = random.Random(batch)
    conversations = {}
    for conv in range(150):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é 語", "", "hello there"])) for _ in range(rng.randint(1, 5))]
        conversations[conv] = tuple([("user", "hi")] * (conv % 3) + turns)
    # A third of all are the same, one is long, two have no turns.
    conversations |= {conv: (("user", "hi"), ("assistant", "hello")) for conv in range(200, 270)}
    conversations |= {300: (("user", "hi"),) * 500, 301: (), 302: ()}
    rows = [(c, k or None, role or None, text or None, 1, 2, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1, 2, "x"))
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = prefix_tree(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_tree(conversations)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", 1, 2, "x")] * 2 + [(2, 0, "user", "a", 1, 2, "x")]
    found = {(r.conv_id, r.depth, r.n_convs) for r in prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_parentheses_close_where_the_excess_falls():
    rng, signs, level = random.Random(1), [1], 1
    while len(signs) < 3000 or level:
        step = -1 if level > 1 and rng.random() < (0.5 if len(signs) < 3000 else 1) or len(signs) >= 3000 else 1
        signs.append(step)
        level += step
    excess = np.cumsum(signs)
    opened = np.flatnonzero(np.array(signs) > 0)
    closes = [next(k for k in range(at + 1, len(excess)) if excess[k] < excess[at]) for at in opened]
    assert find_close(excess, opened).tolist() == closes
