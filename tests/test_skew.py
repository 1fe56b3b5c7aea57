"""Hot keys and hot groups of copies are spread over many buckets (tasks),
and results stay exact."""

from collections import Counter

from pyspark.sql import functions as F

from riverbed.operators import rolling
from riverbed.operators.scan import ordinal, plan_bucketing


def _skewed(spark):
    # Made-up rows for the test: a key with a third of all rows, and one
    # record redelivered so often that its copies are another third.
    rows = [(i, "hot", i % 7) for i in range(0, 3000, 3)]
    rows += [(1500, "copied", 5)] * 1000
    rows += [(i, f"k{i % 50}", i % 11 - 3) for i in range(1, 3000, 3)]
    return spark.createDataFrame(rows, "seq long, word string, cnt int")


def test_hot_key_and_hot_copies_span_many_buckets(spark):
    df = _skewed(spark)
    plan = plan_bucketing(df, "seq", buckets=32, split_ties=True)
    tagged = plan.bucket("_ord", df.withColumn("_ord", ordinal(df, "seq")))
    per_word = {r.word: r.n for r in tagged.groupBy("word").agg(F.countDistinct("_bkt").alias("n")).collect()}
    assert per_word["hot"] >= 16
    assert per_word["copied"] >= 4
    sizes = [r["count"] for r in tagged.groupBy("word", "_bkt").count().collect()]
    assert max(sizes) <= 400  # no (key, bucket) task holds a third of the 3000 rows


def test_running_sum_exact_under_skew(spark):
    df = _skewed(spark)
    got = Counter((r.seq, r.word, r.running_sum) for r in
                  rolling.rolling_sum(df, ["word"], "seq", "cnt").collect())
    expected, totals = Counter(), {}
    for seq, word, cnt in sorted(((r.seq, r.word, r.cnt) for r in df.collect())):
        totals[word] = totals.get(word, 0) + cnt
        expected[(seq, word, totals[word])] += 1
    assert got == expected


def test_ties_are_split_only_for_reproducible_row_order(spark):
    from riverbed.operators.scan import _row_order_is_reproducible
    df = _skewed(spark)
    assert _row_order_is_reproducible(df)
    assert _row_order_is_reproducible(df.where("cnt > 0").select("seq", "word"))
    assert not _row_order_is_reproducible(df.repartition(4))
    assert not _row_order_is_reproducible(df.dropDuplicates(["seq"]))


def test_changelog_numbers_every_copy_of_a_redelivered_line(spark):
    from riverbed.operators import text

    # Made-up lines: one is delivered more often than a block of copies holds.
    tokens = spark.range(70_000).select(F.lit(1 << 40).alias("line_id"), F.lit(3).alias("pos"), F.lit("w").alias("word"))
    ends = spark.createDataFrame([(5, 1 << 25, "w"), ((1 << 40) + 1, 0, "w"), (6, 0, None)], "line_id long, pos int, word string")
    log = text.word_count_changelog(tokens.unionByName(ends))
    assert log.where("word is null").select("n").first()[0] == 1
    seen = {r.line_id: (r.least, r.most, r.times) for r in log.where("word = 'w'").groupBy("line_id").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.countDistinct("n").alias("times")).collect()}
    assert seen == {5: (1, 1, 1), 1 << 40: (2, 70_001, 70_000), (1 << 40) + 1: (70_002, 70_002, 1)}


def test_only_frequent_keys_are_cut_into_buckets(spark):
    # Made-up rows for the test: one key with a third of all rows, and thousands with two each.
    rows = spark.range(9000).selectExpr("id AS seq", "IF(id % 3 = 0, 'hot', concat('w', id % 3001)) AS word", "CAST(id % 7 AS INT) AS cnt")
    plan = plan_bucketing(rows, "seq", buckets=16, keys=["word"])
    hot = rows.where("word = 'hot'").select(F.xxhash64("word")).first()[0]
    assert plan.frequent == (hot,)
    got = {(r.seq, r.running_sum) for r in rolling.rolling_sum(rows, ["word"], "seq", "cnt").collect()}
    totals, expected = Counter(), set()
    for r in rows.orderBy("seq").collect():
        totals[r.word] += r.cnt
        expected.add((r.seq, totals[r.word]))
    assert got == expected
