"""Very long runs, short benchmark items, and tables whose columns are named as an operator's own.

All texts are made up for the test.
"""

import time

import numpy as np

from riverbed.llm import deobfuscation, leak_scan, mixing, parity_join, repeated_passages, sharding


def test_long_runs_take_seconds():
    started = time.monotonic()
    assert not list(repeated_passages.text_units(" " * 1_000_000))
    assert [u[2] for u in repeated_passages.text_units("One two.  . \n" + "\t " * 500_000 + "x")] == [2, 1]
    restorer = deobfuscation.Restorer(np.zeros((28, 28, 28)))
    digits = "3141592653" * 100_000
    assert restorer.word(digits) == digits
    assert len(restorer.word(digits + "a")) == len(digits) + 1
    assert time.monotonic() - started < 60


def test_short_items_are_found_as_whole_words(spark):
    docs = ["Well, what is 2+2? Four.", "what is 2+22", "That is whatever", None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is 2+2?"), (2, "?!"), (3, "four")], "item_id long, text string")
    rows = leak_scan.benchmark_leaks(table, bench).collect()
    assert {(r.doc_id, r.item_id, docs[r.doc_id][r.start:r.end]) for r in rows} == {(0, 1, "what is 2+2"), (0, 3, "Four")}


def test_columns_named_like_helpers(spark):
    names = ["section", "section_start", "heavy_group", "pack_slot", "cell", "before", "cell_size", "extra_id", "cut_id", "group", "id", "digest", "count"]
    rows = [(k, f"text number {k % 7} of a few", "a", *["x"] * len(names)) for k in range(40)] + [(40, None, None, *["x"] * len(names)), (41, "", None, *["x"] * len(names))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    packed = sharding.pack_into_shards(docs).collect()
    assert len(packed) == 42 and packed[0].section == "x"
    assert len({r.shard for r in packed if not r.text}) == 1
    assert mixing.mixed_documents(docs).columns == docs.columns
    kept = parity_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 9
    found = repeated_passages.repeated_passages(docs, least_words=3)
    assert repeated_passages.without_passages(docs, found).where("removed is null").count() == 9
