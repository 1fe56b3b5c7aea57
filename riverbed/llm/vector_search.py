"""Approximate nearest neighbours by an adaptive scan over rotated dimensions.

Vectors are dealt into lists around centroids.  Within each probed list the
rotated vectors are read in blocks of columns; after a block, a hypothesis test
on the partial distance abandons candidates that are very unlikely to come
among the nearest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.llm.storage import stored

SAMPLE = 20_000      # vectors that the centroids are fitted on
MOST_LISTS = 16_384
RECALL = 0.95        # of the sample's neighbours that the probed lists must hold
LIST_BLOCK = 4_000   # vectors of a list that one task group holds
COLUMNS = 16         # dimensions added between two tests
CONFIDENCE = 2.1     # standard deviations that a partial distance may fall short


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 0, steps: int = 8) -> np.ndarray:
    """k-means centroids of a bounded sample."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(steps):
        own = nearest_lists(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        counts = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest_lists(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centroids of each vector, in blocks of rows."""
    n, out = min(n, len(centres)), []
    for k in range(0, len(vectors), 1024):
        apart = (centres**2).sum(1) - 2 * vectors[k:k + 1024] @ centres.T
        out.append(np.argpartition(apart, n - 1, axis=1)[:, :n])
    return np.concatenate(out) if out else np.zeros((0, n), np.int64)


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, recall: float = RECALL, tests: int = 200) -> int:
    """How many lists hold the wanted share of the ``k`` nearest, measured by brute force on the sample."""
    own, place = nearest_lists(sample, centres, 1)[:, 0], []
    for query in sample[:tests]:
        apart = ((sample - query) ** 2).sum(1)
        near = np.argpartition(apart, min(k, len(sample) - 1))[:k + 1]
        order = np.argsort(np.argsort(((centres - query) ** 2).sum(1)))
        place.extend(order[own[near]])
    return int(np.quantile(place, recall, method="higher")) + 1


def rotation(dims: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def scan_list(query: np.ndarray, rotated: np.ndarray, keep: int) -> np.ndarray:
    """Rows of ``rotated`` that are likely among the ``keep`` nearest to the query."""
    dims = rotated.shape[1]
    first = min(len(rotated), 4 * keep)
    apart = np.full(len(rotated), np.inf)
    apart[:first] = ((rotated[:first] - query) ** 2).sum(1)
    if first < len(rotated):
        bound = np.partition(apart[:first], keep - 1)[keep - 1]
        alive, so_far = np.arange(first, len(rotated)), np.zeros(len(rotated) - first)
        for start in range(0, dims, COLUMNS):
            end = min(start + COLUMNS, dims)
            so_far = so_far + ((rotated[alive, start:end] - query[start:end]) ** 2).sum(1)
            likely = so_far * (dims / end) <= bound * (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < dims else so_far <= bound
            alive, so_far = alive[likely], so_far[likely]
        apart[alive] = so_far
    best = np.argpartition(apart, keep - 1)[:keep] if len(apart) > keep else np.arange(len(apart))
    return best[np.isfinite(apart[best])]


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, keep: int) -> pd.DataFrame:
    found = [pd.DataFrame({"query": np.zeros(0, np.int64), "score": np.zeros(0), "ids": np.zeros(0, object)})]
    if len(queries) and len(candidates):
        vectors = np.stack(candidates["vector"]).astype(float)
        turn = rotation(vectors.shape[1])
        rotated = np.ascontiguousarray(vectors @ turn)
        for name, query in zip(queries["query"], queries["vector"]):
            query = np.asarray(query, float)
            rows = scan_list(query @ turn, rotated, keep)
            score = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
            found.append(pd.DataFrame({"query": name, "score": score, "ids": candidates["ids"].to_numpy()[rows]}))
    return pd.concat(found[1:] or found)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       probes: int | None = None) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns ``(query_id, rank from 1, id_col, score)``; score is the Euclidean
    distance in double precision, ties go to the smaller id.  Rows without an
    id and vectors that are null, zero, or hold a null or non-finite component
    take no part; all others must have one length.  A table with fewer than
    ``k`` other rows gives them all, an empty one nothing.

    The number of lists to probe is measured on the sample, unless given: vectors
    without any structure need about half of all lists, clustered ones a few.

    Equal vectors are searched once and stand for their ``k + 1`` smallest ids,
    which is all that any query can return of them.  Centroids are fitted on at
    most ``SAMPLE`` vectors; every vector is indexed.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    rows = stored(rows, "vectors")

    by_id = Window.partitionBy("vector").orderBy("id")
    first = rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    points = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "points")
    count = points.count()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = points.where(F.pmod(F.xxhash64("ids"), F.lit(max(1, count // SAMPLE))) == 0).select("vector").limit(SAMPLE)
    sample = np.array([r[0] for r in sample.collect()])
    centres = fit_centroids(sample, min(MOST_LISTS, max(1, int(np.sqrt(count)))))

    probes = probes or lists_to_probe(sample, centres, k)

    @pandas_udf("array<int>")
    def lists(column: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(list(nearest_lists(np.stack(column), centres, int(n.iloc[0]))))

    listed = stored(points.withColumn("list", lists("vector", F.lit(1))[0]), "lists")
    blocks = listed.groupBy("list").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    dealt = listed.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks")).cast("int"))
    asked = rows.where("is_query").select("id", "vector").distinct()
    probing = points.join(asked.select("vector").distinct(), "vector", "left_semi").select(
        F.col("ids")[0].alias("query"), "vector", F.explode(lists("vector", F.lit(probes))).alias("list"))
    probing = probing.join(F.broadcast(blocks), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = (probing.select("query", "vector", "list", "block").groupBy("list", "block")
             .cogroup(dealt.select("ids", "vector", "list", "block").groupBy("list", "block"))
             .applyInPandas(partial(_search, keep=k + 1), "query long, score double, ids array<long>"))

    by_score = Window.partitionBy("query").orderBy("score", "id")
    found = found.select("query", "score", F.explode("ids").alias("id"))
    found = found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
    found = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))
    named = asked.join(points.select("vector", F.col("ids")[0].alias("query")), "vector").select("id", "query")
    near = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    out = named.join(found, "query").select(F.col("id").alias("query_id"), F.posexplode(near).alias("rank", "hit"))
    return out.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score"))


def similar_vectors(spark, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all vectors."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
