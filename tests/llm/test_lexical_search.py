"""Ranked search against a plain score of every text.  All texts are made up for the test."""

import math
import random
import re

from riverbed.llm import lexical_search
from riverbed.llm.lexical_search import ranked_search

DOCS = "doc_id long, text string, id string, n int, terms string, score int, rank int"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, top):
    found = {k: terms(t) for k, t in enumerate(texts)}
    n_texts, total = sum(map(bool, found.values())), sum(map(len, found.values()))
    rows = []
    for item, query in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * sum(t in words for words in found.values()) + 1))) for t in set(terms(query))}
        scores = []
        for doc, words in found.items():
            m = 50 + 50 * len(words) * n_texts // total
            times = {t: words.count(t) for t in weights if t in words}
            score = sum(weights[t] * (10**9 * n // (1000 * n + 20 * m)) for t, n in times.items())
            scores += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_ranking_equals_a_score_of_every_text(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "bdk É7".split(" ") + list("lmnp") for b in ("a", "ee", "i", "oo", "ü", "語", "9")]
    pick = lambda n: rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    texts = [pick(rng.randint(1, 80)) for _ in range(400)] + [None, "", " .,-", "A a a!", pick(9000), "b" + "a" * 3000] + ["ba dee ki"] * 90
    texts += [" ".join(["bee"] * 300)]
    items = {k: pick(12) for k in range(12)} | {50: "ba DEE", 51: "nothing-of-this", 52: None, 53: "bee"}
    docs = spark.createDataFrame([(k, t, "x", 1, "y", 2, 3) for k, t in enumerate(texts)], DOCS).repartition(5)
    rows = [(k, t, "x", 1) for k, t in items.items()]
    bench = spark.createDataFrame(rows + rows[:1], "item_id long, text string, number string, item int")
    expected = plain_ranking(texts, items, 20)
    assert sorted(map(tuple, ranked_search(docs, bench, 20).collect())) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    assert sorted(map(tuple, ranked_search(docs, bench, 20).collect())) == expected
    assert ranked_search(docs.limit(0), bench).count() == ranked_search(docs, bench.limit(0)).count() == 0


def test_rows_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "one two", "x", 1, "y", 2, 3), (8, "one two", "x", 1, "y", 2, 3), (9, "three", "x", 1, "y", 2, 3)], DOCS)
    found = ranked_search(docs, spark.createDataFrame([(None, "two")], "item_id long, text string"))
    assert [(r.item_id, r["rank"], r.doc_id) for r in found.orderBy("rank").collect()] == [(None, 1, 8), (None, 2, None)]
