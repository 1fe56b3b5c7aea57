"""Score texts for toxicity on their restored words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riverbed.llm.deobfuscation import Restorer, character_model
from riverbed.llm.storage import stored

LABELLED = 20_000  # labelled texts that the word weights are learnt from
MOST_WORDS = 50_000
THRESHOLD = 0.3
_STEM = 5
_ERRORS = 3.5


def features(words: set[str]) -> set[str]:
    """Each word as itself, and the beginnings of longer words by how many of the words share them, up to three."""
    stems = Counter(w[:_STEM] for w in words if len(w) > _STEM)
    return words | {stem + "*" * n for stem, times in stems.items() for n in range(1, min(times, 3) + 1)}


def document_features(texts: pa.Array, restorer: Restorer, wanted=None) -> list[set[str]]:
    """The distinct features of each text; only those in ``wanted``, if given."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = split.flatten().dictionary_encode()
    restored = [restorer.word(w) for w in words.dictionary.to_pylist()]
    matters = lambda w: bool(w) and (wanted is None or w in wanted or (len(w) > _STEM and w[:_STEM] + "*" in wanted))
    telling = np.fromiter(map(matters, restored), bool, len(restored))
    index = words.indices.to_numpy()
    at = np.flatnonzero(telling[index]) if len(restored) else np.zeros(0, np.int64)
    owner = np.searchsorted(np.cumsum(pc.list_value_length(split).to_numpy()), at, "right")
    found: list[set[str]] = [set() for _ in range(len(texts))]
    for k, word in zip(owner.tolist(), index[at].tolist()):
        found[k].add(restored[word])
    for k, text in enumerate(texts.to_pylist()):
        found[k].update(filter(matters, restorer.spaced_words(text or "")))
    return [features(words) if wanted is None else {f for f in features(words) if f in wanted} for words in found]


def weight(toxic: float, clean: float, all_toxic: int, all_clean: int) -> float:
    """How much more often toxic texts hold a feature: a log ratio, less ``_ERRORS`` standard errors, 0 at least."""
    toxic, clean = toxic + 0.1, clean + 0.1
    ratio = log(toxic / (all_toxic + 0.2)) - log(clean / (all_clean + 0.2))
    return max(0.0, ratio - _ERRORS * sqrt(1 / (toxic + 0.4) + 1 / (clean + 0.4)))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the probability of ``y``, by Newton's method with a weak prior."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        beta = beta + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` added: the probability, 0 to 1, that a text is toxic.

    ``labels`` has ``toxic`` 0 or 1 for some ids; at most ``LABELLED`` of them,
    chosen by hash, are used.  Every whole text is restored and scored on its
    distinct words.  Null and empty texts get the score of a text without any
    telling word.  Without toxic or without clean labels all scores are 0.
    """
    spark = docs.sparkSession
    model = character_model(docs, text_col)
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_col).alias("known_id")).agg(F.max("toxic").alias("toxic"))
    known = known.where("known_id is not null").orderBy(F.xxhash64("known_id"), "known_id").limit(LABELLED)
    taught = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(known), F.col("id") == F.col("known_id")).select("text", F.col("toxic").cast("int").alias("toxic"))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            found = document_features(batch.column(0), restorer)
            yield pa.record_batch([pa.array(map(sorted, found), pa.list_(pa.string())), batch.column(1)], ["features", "toxic"])

    taught = stored(taught.mapInArrow(restore, "features array<string>, toxic int"), "taught")
    totals = dict(taught.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return docs.withColumn("toxicity", F.lit(0.0))
    counts = taught.select(F.explode("features").alias("feature"), "toxic").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    telling = counts.where((F.col("toxic") > 2) & (F.col("toxic") * clean > 2 * F.col("clean") * toxic))
    telling = {f: (t, c) for f, t, c in telling.orderBy(F.desc("toxic"), "feature").limit(MOST_WORDS).collect()}

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores of the labelled texts, each by what the others teach."""
        for batch in batches:
            sums = []
            for found, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs = (telling[f] for f in found if f in telling)
                sums.append(sum(weight(t - y, c - (1 - y), toxic - y, clean - (1 - y)) for t, c in pairs))
            yield pa.record_batch([pa.array(sums, pa.float64()), batch.column(1)], ["sum", "toxic"])

    sums = np.array(taught.mapInArrow(left_out, "sum double, toxic int").collect(), float)
    base, slope = fit_logistic(np.sqrt(sums[:, 0]), sums[:, 1])
    weights = {f: w for f, (t, c) in telling.items() if (w := weight(t, c, toxic, clean))}
    restorers: list[Restorer] = []

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not restorers:
            restorers.append(Restorer(model))
        found = document_features(texts, restorers[0], weights)
        sums = np.array([sum(map(weights.get, sorted(f))) for f in found], float)
        return pa.array(1 / (1 + np.exp(-np.clip(base + slope * np.sqrt(sums), -30, 30))))

    return docs.withColumn("toxicity", score(F.col(text_col)))


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                               (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
