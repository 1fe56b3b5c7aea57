"""Word shingles of whole texts as 64-bit hashes, many texts at a time.

Words are the maximal runs of bytes other than space and the controls tab to
carriage return, with A-Z lower-cased.  A text's shingles are its runs of
``width`` words; a text with fewer words has its whole sequence as one
shingle, and a text without words (or a null) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, U64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _SEGMENT + 4096)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


def word_hashes(data: np.ndarray, gap: np.ndarray = _SPACE) -> np.ndarray:
    """One hash per word of a UTF-8 text given as bytes; ``gap`` tells which bytes lie between words.

    Long texts are hashed in segments cut at gaps, so working memory does not
    grow with the text.
    """
    out, start, n = [], 0, len(data)
    while start < n:
        end = min(start + _SEGMENT, n)
        while end < n:
            cut = np.flatnonzero(gap[data[end:end + 4096]])
            if len(cut):
                end += int(cut[0])
                break
            end = min(end + 4096, n)
        part = data[start:end]
        space = gap[part]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        first, last = edge[::2], edge[1::2]
        up, down = _Powers.get(len(part))
        total = np.zeros(len(part) + 1, U64)
        np.cumsum((_LOWER[part].astype(U64) + U64(1)) * up[:len(part)], out=total[1:])
        out.append(mix((total[last] - total[first]) * down[first]))
        start = end
    return np.concatenate(out) if out else np.zeros(0, U64)


def shingle_set(data: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    words = word_hashes(data)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = words[:n].copy()
    for k in range(1, width):
        total = total * U64(_BASE) + words[k:k + n]
    return np.unique(mix(total + U64(width)))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text in a column; a null gives no bytes."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary())
        _, ends, data = chunk.buffers()
        ends = np.frombuffer(ends, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1] if ends else [0]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for k in range(len(chunk)):
            yield data[ends[k]:ends[k + 1]] if valid[k] else data[:0]
