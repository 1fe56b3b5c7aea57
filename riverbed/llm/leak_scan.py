"""Find benchmark items in documents, edits included, by the q-gram lemma.

Two strings within ``e`` edits share at least ``length + 1 - q * (e + 1)`` of
their q-grams, near one diagonal.  Shared q-grams are counted in overlapping
bands of diagonals; bands that reach the bound are verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riverbed.llm.shingles import U64, text_bytes

Q = 8
EDITS = 0.1            # edits allowed, as a share of an item's length
BLOCK_BYTES = 4 << 20  # text of the items that one pass looks for
_SEGMENT = 1 << 20
_PLAIN = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _PLAIN[_low:_high] = np.arange(_low, _high)
_PLAIN[65:91] = np.arange(97, 123)


def plain_text(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between, and each byte's place in ``data``."""
    plain = _PLAIN[data]
    kept = np.flatnonzero((plain != 32) | np.r_[False, plain[:-1] != 32]) if len(plain) else np.zeros(0, np.int64)
    return plain[kept], kept


def grams(plain: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    n = len(plain) - Q + 1
    if n <= 0:
        return np.zeros(0, U64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(plain, Q)).view(U64)[:, 0]


def _slot(values: np.ndarray) -> np.ndarray:
    return (values * U64(0x9E3779B97F4A7C15)) >> U64(42)


class LeakIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        plain = [(name, plain_text(np.frombuffer(text.encode(), np.uint8))[0]) for name, text in items]
        plain = [(name, text[:-1] if len(text) and text[-1] == 32 else text) for name, text in plain]
        self.items = [(name, text) for name, text in plain if len(text) >= 2 * Q]
        # Shorter ones have too few q-grams for edits; they are looked for as they are, word by word.
        self.short = [(name, b" %b " % text.tobytes().strip()) for name, text in plain if 0 < len(text) < 2 * Q and text.tobytes().strip()]
        length = np.array([len(t) for _, t in self.items], np.int64)
        self.edits = np.minimum((length * EDITS).astype(np.int64), (length - Q) // Q)
        self.least = np.maximum(1, length + 1 - Q * (self.edits + 1))
        self.overlap = 2 * int(length.max(initial=0))
        values = [grams(t) for _, t in self.items]
        owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
        place = np.concatenate([np.arange(len(v)) for v in values]) if values else owner
        values = np.concatenate(values) if values else np.zeros(0, U64)
        order = np.argsort(values, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.values, self.first, self.times = np.unique(values[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << 22, bool)
        self.present[_slot(self.values)] = True

    def find(self, data: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each item in a text, in bytes of the text."""
        text, source = plain_text(data)
        padded = b" %b " % text.tobytes() if self.short else b""
        brief = [(name, int(source[at]), int(source[at + len(wanted) - 3]) + 1, 0) for name, wanted in self.short
                 if (at := padded.find(wanted)) >= 0]
        if not self.items:
            return brief
        best: dict[int, tuple[int, int, int]] = {}
        for start in range(0, max(1, len(text) - self.overlap), _SEGMENT):
            part = text[start:start + _SEGMENT + self.overlap]
            for item, diagonal, width in self._bands(part):
                _, wanted = self.items[item]
                low = max(0, diagonal)
                region = part[low:diagonal + width + len(wanted) + int(self.edits[item])]
                hit = align(wanted, region, int(self.edits[item]))
                if hit and (item not in best or hit[2] < best[item][2]):
                    best[item] = start + low + hit[0], start + low + hit[1], hit[2]
        return brief + [(self.items[k][0], int(source[a]), int(source[b - 1]) + 1, e) for k, (a, b, e) in sorted(best.items())]

    def _bands(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first diagonal, width) of the bands with enough shared q-grams."""
        values = grams(text)
        at = np.flatnonzero(self.present[_slot(values)])
        row = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        same = self.values[row] == values[at]
        at, row = at[same], row[same]
        times = self.times[row]
        post = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place = self.owner[post], self.place[post]
        half = (np.repeat(at, times) - place) // (self.edits[item] + 1)
        # Each diagonal lies in two bands of two steps, so any region fits whole into one.
        # A q-gram of the item counts once in a band, however often the text repeats it.
        key = ((item << 22) + half + (1 << 21) << 23) + place
        found, count = np.unique(np.unique(np.concatenate([key, key - (1 << 23)])) >> 23, return_counts=True)
        item, band = found >> 22, (found & ((1 << 22) - 1)) - (1 << 21)
        for k in np.flatnonzero(count >= self.least[item]):
            step = int(self.edits[item[k]]) + 1
            yield int(item[k]), int(band[k]) * step, 2 * step


def align(wanted: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the best place for ``wanted`` in ``region``, if within ``most`` edits."""
    exact = region.tobytes().find(wanted.tobytes())
    if exact >= 0:
        return exact, exact + len(wanted), 0
    slack = len(region) - len(wanted) + most
    if slack < 0:
        return None
    # Row i holds the cells of region places i - most to i + slack; a start costs nothing.
    width, far = slack + most + 1, 1 << 20
    step = np.arange(width)
    offset = step - most
    cost = np.where((offset >= 0) & (offset <= len(region)), 0, far)
    begin = offset.copy()
    # Signs outside the region equal none of the wanted text.
    padded = np.full(width + len(wanted) + 1, -1, np.int16)
    padded[most:most + len(region)] = region[:len(padded) - most]
    above, came = np.empty_like(cost), np.empty_like(begin)
    for i, sign in enumerate(wanted):
        np.add(cost, padded[i:i + width] != sign, out=above)
        came[:] = begin
        skipped = cost[1:] + 1
        better = skipped < above[:-1]
        above[:-1][better], came[:-1][better] = skipped[better], begin[1:][better]
        ramp = above - step
        lowest = np.minimum.accumulate(ramp)
        lead = np.maximum.accumulate(np.where(ramp == lowest, step, 0))
        cost, begin = lowest + step, came[lead]
        if cost.min() > most:
            return None
    cost = np.where((offset + len(wanted) >= 1) & (offset + len(wanted) <= len(region)), cost, far)
    last = int(np.argmin(cost))
    if cost[last] > most:
        return None
    return int(max(0, begin[last])), int(offset[last] + len(wanted)), int(cost[last])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[LeakIndex]:
    """Indexes of the items, each over a bounded amount of text."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    size = F.sum(F.octet_length("text")).over(Window.orderBy("id", "text"))
    items = items.withColumn("block", F.floor(size / BLOCK_BYTES))
    for (block,) in items.select("block").distinct().orderBy("block").collect():
        yield LeakIndex([(r.id, r.text) for r in items.where(F.col("block") == block).collect()])


def _holds_none(index: LeakIndex):
    @arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not index.find(data) for data in text_bytes(texts)], pa.bool_())

    return clean


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, item_col, start, end, edits)`` for each benchmark item that a document holds.

    An item counts as held if a part of the text equals it but for edits to a
    tenth of its length, where case, punctuation and white space don't count.
    Of several such places the best is given, in UTF-8 bytes of the text.  Items
    of fewer than 16 letters, digits and spaces must occur without edits, as whole
    words.  Null and empty texts
    hold nothing; repeated rows are each reported.  The items are taken in blocks
    of bounded size, each compared with all documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"{id_col} {rows.schema['id'].dataType.simpleString()}, {item_col} "
              f"{benchmark.schema[item_col].dataType.simpleString()}, start long, end long, edits int")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, item_col, item_text_col):
        def scan(batches: Iterator[pa.RecordBatch], index: LeakIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(k, *hit) for k, data in enumerate(text_bytes(batch.column(1))) for hit in index.find(data)]
                owner, item, start, end, edits = zip(*hits) if hits else ((),) * 5
                yield pa.record_batch([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(item, pa.int64()),
                                       pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                                      [id_col, item_col, "start", "end", "edits"])
        found = found.unionByName(rows.mapInArrow(scan, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; texts don't leave their rows."""
    for index in _blocks(benchmark, item_col, item_text_col):
        docs = docs.where(_holds_none(index)(F.col(text_col)))
    return docs


def document_leaks(spark, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
