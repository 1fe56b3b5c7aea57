"""Token ids as Parquet files: one row per document, in ascending order of ids.

Ids are held in a list column with dictionary encoding (a vocabulary fits one
dictionary page, so an id takes as many bits as the vocabulary needs); document
ids and lengths are delta encoded.  Row groups and pages are bounded, and their
minima and maxima let a reader fetch a few documents, or lengths without tokens.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import new_folder

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
_KNOWN_WORDS = 500_000
_AT_ONCE = 10_000  # words
_TEXTS = 1_000     # texts that are encoded together
_STOPS = string.punctuation.replace("'", "")  # an apostrophe may begin a piece of its own
_PLAIN = re.compile(f"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*[{re.escape(_STOPS)}]*")


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    Only for tokenizers that always split at white space and drop it, that part
    punctuation from the letters before it, and whose normaliser treats each
    Latin letter by itself: the ids of a text are then those of its words, one
    after the other, and plain words can go straight to the tokenizer's model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        read = lambda sign: "".join(part for part, _ in parts.pre_tokenize_str(normal.normalize_str(sign) if normal else sign))
        self.letters = {ord(c): read(c) for c in map(chr, range(256)) if _PLAIN.fullmatch(c)} if parts else {}

    def _encode_plain(self, word: str) -> bytes:
        """Ids of a word of Latin letters with or without punctuation after it."""
        stem = word.rstrip(_STOPS)
        if stem and stem != word:
            return self._known_plain(stem) + self._known_plain(word[len(stem):])
        return array("i", [token.id for token in self.model.tokenize(word.translate(self.letters))]).tobytes()

    def _known_plain(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = self._encode_plain(word)
        return found

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """One list of ids per text, each closed by ``end_id``; a null counts as empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        distinct = words.dictionary.to_pylist()
        other = []
        for word in distinct:
            if word not in self.known:
                if self.letters and _PLAIN.fullmatch(word):
                    self.known[word] = self._encode_plain(word)
                else:
                    other.append(word)
        for k in range(0, len(other), _AT_ONCE):
            some = other[k:k + _AT_ONCE]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("i", found.ids).tobytes()
        ids = [self.known[w] for w in distinct]
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(length) - length
        flat = np.frombuffer(b"".join(ids), np.int32)

        index = words.indices.to_numpy()
        per_word = length[index]
        ends = np.r_[0, np.cumsum(per_word)]
        per_text = np.diff(ends[np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]])
        out = np.full(int(ends[-1]) + len(texts), end_id, np.int32)
        stop = np.cumsum(per_text + 1)
        inside = np.ones(len(out), bool)
        inside[stop - 1] = False
        out[inside] = flat[np.repeat(first[index] - ends[:-1], per_word) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, stop].astype(np.int32)), pa.array(out))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text and write ``(doc_id, n_tokens, tokens)`` to ``path``.

    Each document's ids end with ``end_id``; null and empty texts have only
    that one.  Files hold ascending ranges of ``id_col``, rows without an id
    first.  Rows with equal ids stay side by side.  An empty table writes no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                tokens = encoder.encode(part.column(1), end_id)
                yield pa.record_batch([part.column(0), pc.list_value_length(tokens), tokens],
                                      ["doc_id", "n_tokens", "tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(encode, f"doc_id {id_type}, n_tokens int, tokens array<int>").write
     .option("parquet.writer.version", "v2").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES).option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#n_tokens", "false").parquet(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column(1)
        ends = tokens.offsets.to_numpy()
        data = memoryview(tokens.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.record_batch([batch.column(0), pc.list_value_length(tokens).cast(pa.int64()), pa.array(sums, pa.int64()),
                               batch.column(2), batch.column(3)], ["doc_id", "n_tokens", "ids_crc32", "file", "row"])


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    unsigned checksum of its ids as little-endian 32-bit integers.
    """
    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_id"].dataType.simpleString()
    file = F.col("_metadata.file_name").alias("file")
    # The sums per file come from the lengths alone, without reading tokens.
    files = stored.select("doc_id", "n_tokens", file).groupBy("file").agg(
        F.sum("n_tokens").alias("total"), F.min(F.struct("doc_id")).alias("least"))
    rows = stored.select("doc_id", "tokens", file, F.col("_metadata.row_index").alias("row")).mapInArrow(
        _checksums, f"doc_id {id_type}, n_tokens long, ids_crc32 long, file string, row long")
    earlier = Window.orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")
    return rows.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write the files, and report each document from the files."""
    path = new_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_positions(spark, path)
