"""Folds with a user's functions on small tables, hot keys and repeated rows included."""

import random

from riverbed.operators.folds import Aggregate, aggregate_by_key, rolling_fold


def test_a_fold_that_does_not_commute(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "rare", None]), k, rng.choice("abc")) for k in range(600)]
    df = spark.createDataFrame(rows, "k string, n int, sign string").repartition(4)
    found = rolling_fold(df, ["k"], "n", lambda r: (r.sign, 1), lambda x, y: (x[0] + y[0], x[1] + y[1]), "word STRING, size LONG")
    words, expected = {}, set()
    for key, n, sign in rows:
        words[key] = words.get(key, "") + sign
        expected.add((key, n, sign, words[key], len(words[key])))
    assert {tuple(r) for r in found.collect()} == expected
    assert rolling_fold(df.limit(0), ["k"], "n", lambda r: (r.sign,), max, "word STRING").count() == 0


def test_one_repeated_row_is_spread_over_parts(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("'k' AS k", "7 AS n")
    found = rolling_fold(df, ["k"], "n", lambda r: (1,), lambda x, y: (x[0] + y[0],), "place LONG")
    assert sorted(r.place for r in found.collect()) == list(range(1, 1001))


class Longest(Aggregate):
    state = "word STRING"
    output = "word STRING, size INT"

    def empty(self):
        return ("",)

    def add(self, state, row):
        return self.merge(state, (row.word or "",))

    def merge(self, one, other):
        return max(one, other, key=lambda s: (len(s[0]), s[0]))

    def result(self, state):
        return state[0], len(state[0])


def test_an_aggregate_merges_states_of_all_tasks(spark):
    rows = [("a", "x" * (k % 50)) for k in range(500)] + [(None, "yy"), ("b", None)]
    found = aggregate_by_key(spark.createDataFrame(rows, "k string, word string").repartition(7), ["k"], Longest())
    assert {tuple(r) for r in found.collect()} == {("a", "x" * 49, 49), (None, "yy", 2), ("b", "", 0)}
