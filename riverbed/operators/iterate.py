"""Iteration with feedback: apply a step to each value and feed it back while
a condition holds, emitting it once the condition fails.

The loop runs as rounds over a shrinking DataFrame of values still in
flight.  Lineage is cut with ``checkpoint()`` every few rounds so deep loops
do not grow the plan without bound.  An optional pass limit turns a runaway
loop into an error instead of a wrong row.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import checkpoint_root


class PassLimitReached(RuntimeError):
    pass


def iterate_until(df: DataFrame, value: str, step: Callable[[Column], Column],
                  keep_going: Callable[[Column], Column], max_passes: int | None = None,
                  checkpoint_every: int = 10) -> DataFrame:
    """Do-while loop per row: ``v = step(v)`` at least once, again while
    ``keep_going(v)``.  Adds ``result`` and ``passes`` columns.

    Every round is one distributed job over the rows still looping; the
    loop stops when none are left.  With ``max_passes``, raises
    ``PassLimitReached`` if rows are still looping after so many rounds.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    state = df.withColumn("result", F.col(value)).withColumn("passes", F.lit(0).cast("long"))
    done = None
    for i in count(1):
        if max_passes is not None and i > max_passes:
            raise PassLimitReached(f"values still looping after {max_passes} passes")
        state = state.withColumn("result", step(F.col("result"))).withColumn(
            "passes", F.col("passes") + F.lit(1))
        flag = keep_going(F.col("result"))
        finished = state.where(~flag)
        done = finished if done is None else done.unionByName(finished)
        state = state.where(flag)
        if i % checkpoint_every == 0:
            state = state.checkpoint()
            done = done.checkpoint()
        if state.isEmpty():
            return done


def countdown(seed: Column, max_passes: int | None = None) -> tuple[Column, Column]:
    """Closed form of the decrement loop ``v = v - 1`` while ``v > 0``.

    A seed ``n > 0`` leaves at 0 after ``n`` passes; a seed ``n <= 0`` leaves
    at ``n - 1`` after one pass.  With ``max_passes`` a row that would need
    more passes fails the job.  Returns ``(result, passes)``.
    """
    positive = seed > F.lit(0)
    result = F.when(positive, F.lit(0).cast("long")).otherwise(seed - F.lit(1))
    passes = F.when(positive, seed).otherwise(F.lit(1).cast("long"))
    if max_passes is not None:
        passes = F.when(passes <= F.lit(max_passes), passes).otherwise(
            F.raise_error(F.concat(F.lit("pass limit reached for seed "), seed.cast("string"))))
    return result, passes
