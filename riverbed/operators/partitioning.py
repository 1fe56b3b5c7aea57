"""Physical layout controls: how records are spread over partitions.

Each function returns the redistributed rows plus the id of the partition
that holds each row after the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def by_key(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Co-locate equal keys: hash exchange into ``n`` partitions."""
    return with_partition_id(df.repartition(n, *keys))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin into ``n`` partitions regardless of key."""
    return with_partition_id(df.repartition(n))


def random_stable(df: DataFrame, n: int, seed: int, on: str) -> DataFrame:
    """A pseudo-random partition that depends only on ``on`` and ``seed``, so a
    retried task or a rerun places every row the same way."""
    target = F.pmod(F.xxhash64(F.col(on), F.lit(seed)), F.lit(n)).cast("int")
    return df.repartitionById(n, target).withColumn("partition_id", F.spark_partition_id())


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Merge neighbouring partitions down to ``n`` without a shuffle."""
    return with_partition_id(df.coalesce(n))


def broadcast_rows(df: DataFrame, n: int) -> DataFrame:
    """Deliver every row to each of ``n`` partitions: each partition ends up
    holding a full copy of the input."""
    fanned = df.withColumn("partition_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return fanned.repartitionById(n, F.col("partition_id"))


def custom(df: DataFrame, n: int, rule: Column, min_partitions: int = 1) -> DataFrame:
    """Place each row in the partition that ``rule`` names.

    ``rule`` must produce ids in ``[0, n)``; ``n`` below ``min_partitions``
    is rejected rather than wrapped."""
    if n < min_partitions:
        raise ValueError(f"rule needs at least {min_partitions} partitions, got {n}")
    return with_partition_id(df.repartitionById(n, rule))


def listed_keys_rule(key: str, listed: list[str], other: int) -> Column:
    """Partition ``i + 1`` for the i-th listed key, ``other`` for every other
    key (null included)."""
    rule = None
    for i, k in enumerate(listed):
        cond = F.col(key) == F.lit(k)
        rule = F.when(cond, F.lit(i + 1)) if rule is None else rule.when(cond, F.lit(i + 1))
    return rule.otherwise(F.lit(other)).cast("int")


def partition_sizes(df: DataFrame, stage: str) -> DataFrame:
    """Rows per non-empty partition of ``df`` as it stands."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(stage).alias("stage"), "partition_id", "rows"))


def trace_exchange(df: DataFrame, exchange, before: str = "partition_before",
                   after: str = "partition_after") -> DataFrame:
    """Tag each row with the partition it sat in before ``exchange`` (a
    function from DataFrame to DataFrame that redistributes rows) and the
    one it sits in afterwards."""
    tagged = df.withColumn(before, F.spark_partition_id())
    return exchange(tagged).withColumn(after, F.spark_partition_id())
