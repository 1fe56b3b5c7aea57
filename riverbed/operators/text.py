"""Tokenising lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import split_fields, split_tokens
from riverbed.operators.scan import Running, plan_bucketing, running_aggregates


def tokenize(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
             token: str = "word", pos: str = "pos") -> DataFrame:
    """One row per whitespace token of ``line_col``, with its 0-based position.

    ``keep`` columns of the line (for example its arrival time) ride along on
    every token row.
    """
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_tokens(line_col)).alias(pos, token))


def fields(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
           delimiter: str = ",", field: str = "field", pos: str = "pos") -> DataFrame:
    """One row per ``delimiter``-separated field, trailing empty fields dropped."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_fields(line_col, delimiter)).alias(pos, field))


def count_words(tokens: DataFrame, token: str = "word", out: str = "cnt") -> DataFrame:
    """Occurrences per distinct token (exact string comparison).

    Partial counts are combined map-side before the shuffle, so a hot word
    costs one row per task, not one row per occurrence.
    """
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias(out))


# Copies of one token are numbered in blocks of this many.
COPY_BLOCK = 1 << 16


def word_count_changelog(tokens: DataFrame, order: str = "line_id", pos: str = "pos",
                         token: str = "word", out: str = "n") -> DataFrame:
    """For each token occurrence, how many occurrences of the same word came at or
    before it in (order, pos) order: the update stream of a running word count.

    Redelivered copies of a line are interchangeable: equal rows are counted
    first, the counts are summed up in order, and each row is then expanded
    into its copies again.  So a heavily redelivered line is one row per token
    for the scan, however many copies there are.
    """
    bucketing = plan_bucketing(tokens, order, keys=[token])
    counted = tokens.groupBy(*tokens.columns).agg(F.count(F.lit(1)).alias("_copies"))
    summed = running_aggregates(counted, [token], order, [Running("_upto", "sum", F.col("_copies"))],
                                tiebreak=[pos], bucketing=bucketing)
    blocked = summed.withColumn("_first", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPY_BLOCK))))
    within = F.sequence(F.lit(1), F.least(F.col("_copies") - F.col("_first"), F.lit(COPY_BLOCK)))
    numbered = blocked.withColumn("_copy", F.explode(within))
    return numbered.select(*tokens.columns, (
        F.col("_upto") - F.col("_copies") + F.col("_first") + F.col("_copy")).alias(out))
