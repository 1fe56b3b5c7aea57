"""Ranked search for words, with bounds that spare most texts an exact score.

The index keeps each text's term counts.  A search folds them into sketches: terms
are hashed to slots, and a slot holds the largest count that fell there.  A query's
terms looked up in a sketch give a score that the text cannot exceed.  Texts are scored exactly in
the order of falling bounds until the next bound is below the k-th best score.

Scores are integers, so every machine and every order of work gives the same ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riverbed.llm.shingles import U64, text_bytes, word_hashes
from riverbed.llm.storage import stored

SLOTS = 4096
TOP = 50
# A block of queries has so many terms or a single query.
BLOCK_TERMS = 100_000
# Terms are runs of digits, A to Z in either case and all signs beyond ASCII.
_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LAST_ID = np.iinfo(np.int64).max


def term_counts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct terms of a text and how often each occurs."""
    return np.unique(word_hashes(data, _GAP), return_counts=True)


def max_sketches(terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One row per text: the largest count of each slot."""
    sketches = np.zeros(len(lengths) * SLOTS, np.int64)
    np.maximum.at(sketches, np.repeat(np.arange(len(lengths)) * SLOTS, lengths) + (terms % U64(SLOTS)).astype(np.int64), times)
    return sketches.reshape(-1, SLOTS)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            found = [term_counts(data) for data in text_bytes(part.column(1))]
            yield pa.record_batch([
                part.column(0), pa.array([int(times.sum()) for _, times in found], pa.int64()),
                pa.array([terms.view(np.int64) for terms, _ in found], pa.list_(pa.int64())),
                pa.array([times for _, times in found], pa.list_(pa.int64()))], ["id", "n", "terms", "times"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n, terms, times)`` per row: its terms with repeats, and its distinct terms.

    The index doesn't depend on any query, and rows can be added to it.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(_index, "id long, n long, terms array<long>, times array<long>"), "term-index")


@dataclass
class Queries:
    """A block of queries: all their terms in a row, with where each query starts."""

    numbers: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, rows: list[Row]) -> Queries:
        lengths = np.array([len(r.terms) for r in rows])
        return cls(np.array([r.number for r in rows]), np.concatenate([np.array(r.terms, np.int64).view(U64) for r in rows]),
                   np.cumsum(lengths) - lengths)

    def weigh(self, held: dict[int, int], texts: int) -> None:
        """Weights by how many of the texts hold each term."""
        rare = [held.get(t, 0) for t in self.terms.view(np.int64).tolist()]
        self.weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in rare], np.int64)


def _holders(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many texts hold each wanted term."""
    held = np.zeros(len(wanted), np.int64)
    for batch in batches:
        terms = batch.column(0).flatten().to_numpy().view(U64)
        at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
        held += np.bincount(at[wanted[at] == terms], minlength=len(wanted))
    some = np.flatnonzero(held)
    yield pa.record_batch([pa.array(wanted[some].view(np.int64)), pa.array(held[some])], ["term", "texts"])


def _impact(times: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    return (1_000_000_000 * times) // (1000 * times + 20 * m)


def _best(batches: Iterator[pa.RecordBatch], queries: Queries, texts: int, all_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best texts of a task for each query."""
    slots = (queries.terms % U64(SLOTS)).astype(np.int64)
    ends = np.append(queries.starts[1:], len(queries.terms))
    best: list[list[tuple[int, int]]] = [[] for _ in queries.numbers]  # heaps of (score, -id)
    for batch in batches:
        batch = batch.filter(pa.array(batch.column("n").to_numpy() > 0))
        if not batch.num_rows:
            continue
        ids = batch.column("id").fill_null(_LAST_ID).to_numpy()
        # In Python's integers, as the product can exceed 64 bits.
        m = np.array([50 + 50 * n * texts // all_terms for n in batch.column("n").to_pylist()], np.int64)
        terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
        lengths = batch.column("terms").value_lengths().to_numpy()
        until = np.cumsum(lengths)
        bounds = np.empty((len(ids), len(queries.numbers)))
        for first in range(0, len(ids), 100):
            rows = slice(first, min(first + 100, len(ids)))
            own = slice(until[first] - lengths[first], until[rows.stop - 1])
            most = max_sketches(terms[own].view(U64), times[own], lengths[rows])
            # Rounding may take a little off a bound, hence the 1.
            impact = (1e9 * most / (1000 * most + 20 * m[rows, None]))[:, slots]
            impact *= queries.weights
            bounds[rows] = np.add.reduceat(impact, queries.starts, axis=1) + 1

        for q, heap in enumerate(best):
            wanted, weights = (x[queries.starts[q]:ends[q]] for x in (queries.terms, queries.weights))
            rows = np.flatnonzero(bounds[:, q] >= (heap[0][0] if len(heap) == top else 2))
            for row in rows[np.lexsort((ids[rows], -bounds[rows, q]))].tolist():
                if len(heap) == top and bounds[row, q] < heap[0][0]:
                    break
                start = until[row - 1] if row else 0
                own = terms[start:until[row]].view(U64)
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                hit = own[at] == wanted
                score = int((weights[hit] * _impact(times[start:until[row]][at[hit]], m[row])).sum())
                if score > 0:
                    (heapq.heappush if len(heap) < top else heapq.heappushpop)(heap, (score, -int(ids[row])))
    found = [(number, -last, score) for number, heap in zip(queries.numbers.tolist(), best) for score, last in heap]
    yield pa.record_batch(np.array(found, np.int64).reshape(-1, 3).T.tolist(), pa.schema([(c, pa.int64()) for c in ("number", "id", "score")]))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [term_counts(data)[0].view(np.int64) for data in text_bytes(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` best texts for each item: ``(item_col, rank, id_col, score)``.

    Terms are runs of letters and digits, A to Z lower-cased.  A term counts by how
    few texts hold it and by how often it occurs in the text, less so in long texts
    (BM25 in whole numbers).  Texts without a common term are not returned; equal
    scores are ranked by id, which must be a whole number; rows without an id come
    last.  Repeated rows of ``docs`` are ranked each.  Items that share an id, or
    lack one, are one item with all their terms; items without terms give no rows.

    Items are taken in blocks of a bounded number of terms; each block reads the
    index once.
    """
    index = build_index(docs, id_col, text_col)
    texts, all_terms = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts_of_item = F.concat_ws(" ", F.collect_set(item_text_col))
    named = items.groupBy(F.col(item_col).alias("item")).agg(texts_of_item.alias("words"))
    item_type = named.schema["item"].dataType.simpleString()
    named = named.mapInArrow(_query_terms, f"item {item_type}, terms array<long>").where("size(terms) > 0")
    named = stored(named.withColumn("number", F.monotonically_increasing_id()), "queries")
    blocks = math.ceil((named.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)

    found = index.sparkSession.createDataFrame([], "number long, id long, score long")
    for block in range(blocks if texts else 0):
        rows = named.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "terms").collect()
        if rows:
            queries = Queries.of(rows)
            held = index.select("terms").mapInArrow(partial(_holders, wanted=np.unique(queries.terms)), "term long, texts long")
            queries.weigh(dict(held.groupBy("term").agg(F.sum("texts")).collect()), texts)
            search = partial(_best, queries=queries, texts=texts, all_terms=all_terms, top=top)
            found = found.unionByName(index.mapInArrow(search, "number long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(named.select("number", "item"), "number").select(
        F.col("item").alias(item_col), "rank", F.when(F.col("id") < _LAST_ID, F.col("id")).alias(id_col), "score")


def benchmark_search(spark, data_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item, by their words."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
