"""Find secrets in texts: fixed patterns, and a small convolutional network.

The patterns' findings always count.  They also label what the network learns
from: every candidate token with the signs around it, secret or not.  The
network then adds tokens that look like findings but match no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riverbed.llm.storage import stored

KINDS = ("assign", "access", "hex", "model")
PART = 50_000  # findings or other tokens that one task learns from
FEW = 1_000    # of either that each task has at least, if there are so many
BATCH = 32     # of either in one step
RECALL = 0.95  # of the held-out findings that the threshold must keep
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}")
_BEFORE, _INSIDE, _AFTER = 24, 40, 8
_WIDTH = _BEFORE + _INSIDE + _AFTER
_GROUPS = ("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\"'`", "=", ":", " \t\n\r", "/", "+",
           "-", "_", ".,;!?", "@", "()[]{}<>")
_CLASS = np.full(128, len(_GROUPS) + 1, np.uint8)
for _k, _signs in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _signs]] = _k + 1
_CHANNELS = len(_GROUPS) + 3  # one for each class, one for none, one that marks the token


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' matches, leftmost and non-overlapping for each kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of 12 signs or more with a digit."""
    return [m.span() for m in _TOKEN.finditer(text)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Sign classes before, in and after a token, each part at a fixed place; 128 is added inside."""
    out = np.zeros(_WIDTH, np.uint8)
    for part, first, last in ((text[max(0, start - _BEFORE):start], 0, _BEFORE), (text[start:end][:_INSIDE], _BEFORE, 0),
                              (text[end:end + _AFTER], _BEFORE + _INSIDE, 0)):
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(codes < 128, _CLASS[np.minimum(codes, 127)], len(_GROUPS) + 1)
        at = last - len(codes) if last else first
        out[at:at + len(codes)] = codes + 128 * (first == _BEFORE)
    return out


class TokenNetwork:
    """One convolution over five signs, the maximum and mean of each filter, and a logistic output."""

    def __init__(self, filters: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.15, (5 * _CHANNELS, filters)), np.zeros(filters), rng.normal(0, 0.1, 2 * filters), np.zeros(1)]
        self.threshold = 1.0

    @staticmethod
    def _columns(windows: np.ndarray) -> np.ndarray:
        signs = np.zeros((*windows.shape, _CHANNELS), np.float32)
        np.put_along_axis(signs, (windows & 127)[..., None].astype(np.int64), 1, 2)
        signs[..., 0] = 0
        signs[..., -1] = windows >= 128
        view = np.lib.stride_tricks.sliding_window_view(signs, 5, 1)
        return view.reshape(*view.shape[:2], -1)

    def _forward(self, columns: np.ndarray) -> tuple[np.ndarray, ...]:
        kernel, bias, out, base = self.weights
        hidden = np.maximum(columns @ kernel + bias, 0)
        pooled = np.concatenate([hidden.max(1), hidden.mean(1)], 1)
        return hidden, pooled, 1 / (1 + np.exp(-np.clip(pooled @ out + base, -30, 30)))

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._forward(self._columns(windows[k:k + 512]))[2] for k in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def fit(self, windows: np.ndarray, secret: np.ndarray, steps: int = 400, seed: int = 0) -> None:
        """Adam on the cross entropy of batches, half of the tokens without what surrounds them.

        A batch has as many secrets as others.  There are at least ``steps``, and so many that every token is used.
        """
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        kinds = [k for k in (np.flatnonzero(secret), np.flatnonzero(secret == 0)) if len(k)]
        steps = max(steps, *(-(-len(k) // BATCH) for k in kinds))
        turns = [np.concatenate([rng.permutation(k) for _ in range(-(-steps * BATCH // len(k)))]) for k in kinds]
        for step in range(1, steps + 1):
            rows = np.concatenate([t[(step - 1) * BATCH:step * BATCH] for t in turns])
            alone = (rng.random(len(rows)) < 0.5)[:, None] & (windows[rows] < 128)
            columns = self._columns(np.where(alone, 0, windows[rows]).astype(np.uint8))
            hidden, pooled, p = self._forward(columns)
            error = (p - secret[rows]) / len(rows)
            filters = hidden.shape[2]
            back = error[:, None] * self.weights[2]
            spread = np.repeat(back[:, None, filters:] / hidden.shape[1], hidden.shape[1], 1)
            top = hidden.argmax(1)
            np.put_along_axis(spread, top[:, None], np.take_along_axis(spread, top[:, None], 1) + back[:, None, :filters], 1)
            spread = spread * (hidden > 0)
            slopes = [np.einsum("nlc,nlf->cf", columns, spread, optimize=True), spread.sum((0, 1)), pooled.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                self.weights[k] = self.weights[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def odds(self, windows: np.ndarray) -> np.ndarray:
        """Logarithms of the odds that tokens are secrets."""
        p = np.clip(self.predict(windows), 1e-9, 1 - 1e-9)
        return np.log(p / (1 - p))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {}
        for text in batch.column(0).to_pylist():
            tokens = candidates(text or "")
            spans = pattern_spans(text) if tokens else []
            for start, end in tokens:
                secret = any(a < end and start < b for a, _, b in spans)
                signs = window(text, start, end).tobytes()
                rows[signs] = xxh3_64_intdigest(signs) - (1 << 63), secret, signs
        order, secret, signs = zip(*rows.values()) if rows else ((), (), ())
        yield pa.record_batch([pa.array(order, pa.int64()), pa.array(secret, pa.bool_()), pa.array(signs, pa.binary())],
                              ["order", "secret", "signs"])


def _windows(signs: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signs.to_pylist()), np.uint8).reshape(-1, _WIDTH)


def _fit_parts(network: TokenNetwork, examples: DataFrame) -> None:
    """Go on from the network's weights with each part of the examples, and take the mean of what comes out."""
    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("signs", "ascending"), ("secret", "ascending")])
        learner = TokenNetwork()
        learner.weights = [w.copy() for w in network.weights]
        learner.fit(_windows(rows["signs"]), rows["secret"].to_numpy().astype(float))
        values = np.concatenate([w.ravel() for w in learner.weights])
        return pa.table({"place": pa.array(range(len(values)), pa.int32()), "value": pa.array(values, pa.float64())})

    fitted = examples.groupBy("part").applyInArrow(fit, "place int, value double")
    # Of sorted values the sum is the same however the tasks end.
    means = fitted.groupBy("place").agg(F.sort_array(F.collect_list("value")).alias("v")).select(
        "place", F.aggregate("v", F.lit(0.0), lambda a, x: a + x) / F.size("v")).collect()
    values, at = np.array([mean for _, mean in sorted(means)]), 0
    for k, old in enumerate(network.weights):
        network.weights[k] = values[at:at + old.size].reshape(old.shape)
        at += old.size


def _set_threshold(network: TokenNetwork, held: DataFrame, recall: float = RECALL) -> None:
    """Keep the wanted share of held-out findings; if that leaves room above the other tokens, go half way."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = network.odds(_windows(batch.column(1))).round(3)  # few distinct ones, which keeps the exact quantile small
            yield pa.record_batch([batch.column(0), pa.array(odds, pa.float64())], ["secret", "odds"])

    odds = held.select("secret", "signs").mapInArrow(score, "secret boolean, odds double")
    most, least = odds.agg(F.expr(f"percentile_disc({1 - recall:.6f}) WITHIN GROUP (ORDER BY CASE WHEN secret THEN odds END)"),
                           F.max(F.when(~F.col("secret"), F.col("odds")))).first()
    most = 0.0 if most is None else most
    network.threshold = float(1 / (1 + np.exp(-(most + min(most if least is None else least, most)) / 2)))


def train_network(docs: DataFrame, text_col: str = "text") -> TokenNetwork | None:
    """Train on every finding and every other token of all texts; None if either lacks.

    A quarter of them, by hash, is held out and sets the threshold.  The others are
    dealt into parts.  One task learns from the first part; the tasks of all other
    parts go on from there side by side.  The rarer kind is put into several parts
    where it would be missing.
    """
    rows = docs.select(text_col).mapInArrow(_examples, "order long, secret boolean, signs binary")
    examples = stored(rows.distinct(), "token-examples")
    learned = examples.where("order % 4 != 0")
    counts = {r.secret: r["count"] for r in learned.groupBy("secret").count().collect()}
    if len(counts) < 2:
        return None
    parts = -(-max(counts.values()) // PART)
    copies = {kind: min(parts, -(-FEW * parts // n)) for kind, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("secret"), copies[True]).otherwise(copies[False]) - 1))
    learned = learned.withColumn("copy", copy).withColumn("part", F.expr(f"pmod(order div 4 + copy, {parts})"))
    network = TokenNetwork()
    _fit_parts(network, learned.where("part = 0"))
    if parts > 1:
        _fit_parts(network, learned.where("part > 0"))
    _set_threshold(network, examples.where("order % 4 = 0"))
    return network


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", network: TokenNetwork | None = None) -> DataFrame:
    """``(id_col, spans array<struct<start, kind, end>>)``, one row per row of ``docs``.

    Places count characters, end exclusive; spans are sorted by start, then in
    the order of ``KINDS``.  Pattern findings are always there; ``model`` spans
    are tokens apart from them that the network takes for secrets.  Null and
    empty texts have no spans.  The network is trained on the same texts, unless
    one is given; without findings to learn from nothing is added.
    """
    network = network or train_network(docs, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, more, windows = [], [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                spans = pattern_spans(text or "")
                found.append(spans)
                for start, end in candidates(text or "") if network else ():
                    if not any(a < end and start < b for a, _, b in spans):
                        more.append((k, start, end))
                        windows.append(window(text, start, end))
            if more:
                scores = network.predict(np.array(windows))
                for (k, start, end), score in zip(more, scores):
                    if score >= network.threshold:
                        found[k] = found[k] + [(start, 3, end)]
            spans = [[{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b in sorted(s)] for s in found]
            kind = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(kind))], [id_col, "spans"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(scan, f"{id_col} {rows.schema[0].dataType.simpleString()}, spans array<struct<start:long,kind:string,end:long>>")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the patterns' spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(base), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
