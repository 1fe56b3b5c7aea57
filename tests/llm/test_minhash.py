"""MinHash components against brute force over all pairs.  All texts are made up for the test."""

import random
import re

import numpy as np
import pytest

from riverbed.llm.linking import link_group
from riverbed.llm.minhash import minhash_classes

DOCS = "doc_id long, text string, size long, digest long, sketch string, keys int, kept string"
WORDS = [a + b for a in "ba de ki lo mu na".split() for b in "pe ri so tu va we zo".split()]


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def components(sets):
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(1, 250))) for _ in range(80)]
    base = rng.choices(WORDS, k=120)
    for _ in range(300):  # several hundred copies, each with edits of its own; many pairs are just too far apart
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
        out.append(" ".join(words))
    for k in range(40):  # chains: each text differs from the one before by an edit
        words = out[-1 if k % 20 else k].split()
        words[rng.randrange(len(words))] = "edited"
        out.append(" ".join(words))
    return out + [None, "", " \t\n", "one", "ONE", "two words", " ".join(rng.choices(WORDS, k=20_000))] + [out[3]] * 60


def test_components_equal_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    root = components(sets)
    table = spark.createDataFrame([(k, t, 1, 2, "x", 3, "y") for k, t in enumerate(texts)], DOCS)
    rows = sorted(map(tuple, minhash_classes(table).collect()))
    assert rows == [(k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)]
    assert 80 < len(set(root)) < len(texts) - 150


def test_rows_without_an_id_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "a b c d", 1, 2, "x", 3, "y"), (5, "A b c d", 1, 2, "x", 3, "y"), (5, "a b c d", 1, 2, "x", 3, "y")], DOCS)
    assert sorted(map(str, map(tuple, minhash_classes(table).collect()))) == ["(5, 2, 5, True)"] * 2 + ["(None, 2, 5, False)"]
    assert minhash_classes(table.limit(0)).count() == 0


def test_a_group_yields_fewer_links_than_members():
    rng = np.random.default_rng(4)
    base = np.arange(1000)
    sets = [np.sort(np.r_[rng.choice(base, 960, replace=False), 10_000 + k]) for k in range(50)] + [np.arange(5000, 5010)]
    names = np.arange(51)
    links = link_group(names, names, sets, 85)
    assert len(links) == 49 and {x for link in links for x in link} == set(range(50))
    assert len(link_group(names[:50], names[:50] % 2, sets[:50], 85)) == 1
