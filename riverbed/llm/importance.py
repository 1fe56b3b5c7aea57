"""Keep documents that resemble good text, by importance resampling.

Two generative models over hashed n-grams, one of texts labelled good and one of
all texts, give each document the logarithm of its importance weight.  Gumbel
noise is added and the top k are kept, which samples without replacement in
proportion to the weights.  A weight is that of a text of fixed length written
like the document, because the sum over a long text grows with its length and
would tell little but that.

Three kinds of n-grams are counted, each in buckets of its own:

* words, alone and in pairs;
* letters in threes, which know the language of words too rare to be counted;
* word shapes, where letters, capitals and digits are each reduced to one sign,
  runs to one sign as well, and a repeated word to a sign of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riverbed.llm.shingles import U64, mix, text_bytes, word_hashes
from riverbed.llm.storage import stored

SHAPES, WORDS, LETTERS = slice(0, 1 << 14), slice(1 << 14, 5 << 12), slice(5 << 12, 9 << 12)
BUCKETS = LETTERS.stop
GOOD_SAMPLE = 20_000  # labelled good texts that are looked at
HELD_BACK = 4  # one in so many of them sets how many documents are kept, the others fit the target model
TYPICAL_GRAMS = 1000  # n-grams of the text that a weight stands for
LOST_SHARE = 0.01  # of good texts, those whose weight may lie below that of the documents kept
_SEGMENT = 1 << 20
_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[[9, 10, 11, 12, 13]] = 32
_SIGN[97:123] = _SIGN[128:] = 97
_SIGN[65:91] = 65
_SIGN[48:58] = 48
_SMALL = np.arange(256, dtype=np.uint32)
_SMALL[65:91] += 32


def _add(counts: np.ndarray, hashes: np.ndarray) -> None:
    """Count each hash in one of the buckets, whose number is a power of two."""
    bits = len(counts).bit_length() - 1
    counts += np.bincount((hashes >> U64(64 - bits)).astype(np.int64), minlength=len(counts))


def _runs(items: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """A hash for each run of 1, 2, ... ``longest`` neighbouring items."""
    run = items
    for n in range(1, longest + 1):
        yield mix(run + U64(n))
        run = run[:-1] * U64(31) + items[n:] if len(items) > n else items[:0]


def gram_counts(data: np.ndarray) -> np.ndarray:
    """How often each bucket occurs among the n-grams of a text given as bytes."""
    counts = np.zeros(BUCKETS, np.int64)
    signs = _SIGN[data]
    signs = signs[np.r_[True, signs[1:] != signs[:-1]]] if len(signs) else signs
    shapes, words = word_hashes(signs + (signs == 65)), word_hashes(data)
    shapes[1:][words[1:] == words[:-1]] = U64(1)
    for hashes in _runs(shapes, 3):
        _add(counts[SHAPES], hashes)
    for hashes in _runs(words, 2):
        _add(counts[WORDS], hashes)
    for start in range(0, len(data) - 2, _SEGMENT):
        part = _SMALL[data[start:start + _SEGMENT + 2]]
        _add(counts[LETTERS], mix((part[:-2] << 16 | part[1:-1] << 8 | part[2:]).astype(U64)))
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for data, good in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
            own = gram_counts(data)
            counts[0] += own
            if good:
                counts[1] += own
    filled = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(filled), pa.array(counts[0][filled]), pa.array(counts[1][filled])],
                          ["bucket", "raw", "target"])


def log_ratios(texts: DataFrame) -> np.ndarray:
    """Per bucket, the log of its frequency in good texts over that in all texts.

    ``texts`` has the columns ``text`` and ``good``.  A bucket that good texts are
    too few to tell about gets a ratio near 0.
    """
    counts = np.zeros((2, BUCKETS))
    rows = texts.select("text", "good").mapInArrow(_count, "bucket long, raw long, target long")
    for bucket, raw, target in rows.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, bucket] = raw, target
    ratios = np.zeros(BUCKETS)
    for kind in (SHAPES, WORDS, LETTERS):
        raw, target = counts[:, kind]
        if target.any():
            ratios[kind] = np.log((target + 1) / (raw * (target.sum() / raw.sum()) + 1))
    return ratios


def _kth_largest(keys: DataFrame, k: int, n: int) -> float:
    """The k-th largest ``key`` of n rows; only the rows near that quantile are sorted."""
    if k >= n:
        return float("-inf")
    ranks = [max(0.0, 1 - k / n - 0.001), min(1.0, 1 - k / n + 0.001)]
    low, high = keys.agg(F.percentile_approx("key", ranks, 10_000)).first()[0]
    above = keys.where(F.col("key") > high).count()
    near = keys.where(F.col("key").between(low, high)).orderBy(F.desc("key"))
    return near.offset(max(0, k - above - 1)).first()[0]


def importance_resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        seed: int = 1, keep_text: bool = True) -> DataFrame:
    """The rows of ``docs`` that are kept, with ``importance`` (the log weight) added.

    ``labels`` has ``quality`` 1 for good texts.  As many rows are kept as have at
    least the weight that all but ``LOST_SHARE`` of the good texts reach, less three
    standard errors so that chance does not cost good text; the good texts that
    tell this take no part in fitting.  Equal rows share their fate, so
    that ties can keep a few rows more.  Empty and null texts have weight 0.
    Without labels for good texts all rows stay.  A column ``importance`` of
    ``docs`` is replaced.  Without ``keep_text`` the text is left out of the result.
    """
    good = labels.where("quality = 1").select(F.col(id_col).alias("good_id")).distinct()
    good = good.orderBy(F.xxhash64("good_id"), "good_id").limit(GOOD_SAMPLE)
    good = good.withColumn("held_back", F.pmod(F.xxhash64("good_id", F.lit(HELD_BACK)), F.lit(HELD_BACK)) == 0)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(good), F.col("id") == F.col("good_id"), "left")
    ratios = log_ratios(texts.select("text", F.coalesce(~F.col("held_back"), F.lit(False)).alias("good")))

    @arrow_udf("double")
    def weight(column: pa.Array) -> pa.Array:
        counts = (gram_counts(data) for data in text_bytes(column))
        return pa.array([TYPICAL_GRAMS * float(own @ ratios) / max(1, int(own.sum())) for own in counts], pa.float64())

    weighed = docs.withColumn("importance", weight(F.col(text_col)))
    weighed = stored(weighed if keep_text else weighed.drop(text_col), "importance")
    told = weighed.select(F.col(id_col).alias("id"), "importance").join(
        F.broadcast(good.where("held_back")), F.col("id") == F.col("good_id"))
    margin = 3 * F.stddev_pop("importance") / F.sqrt(F.count("*"))
    least = told.agg(F.percentile_approx("importance", LOST_SHARE, 10_000) - margin).first()[0]
    if least is None:
        return weighed
    total, k = weighed.agg(F.count("*"), F.count_if(F.col("importance") >= least)).first()
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    key: Column = F.col("importance") - F.log(-F.log(uniform))
    return weighed.where(key >= _kth_largest(weighed.select(key.alias("key")), k, total))


def good_documents(spark, data_dir: str) -> DataFrame:
    """The documents that pass for good text, with their importance."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return importance_resample(docs, labels, keep_text=False).select("doc_id", "importance")
