"""Restore words that are disguised by look-alike signs, spacing or repetition.

A disguised word is taken as a noisy form of a plain one.  Its readings form a
lattice: a look-alike sign stands for one of several letters, a letter repeated
three times or more for one or two of them.  The Viterbi path under a character
language model is the restored word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.shingles import text_bytes

# Letters that a sign commonly stands for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou"}
SIGNS = 28  # white space and the like, a to z, other letters
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+€(*]+[^\W\d_]|^[0-9@$!|+€(*]+[^\W\d_]|[^\W\d_][0-9@$]+$|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<![^\s\"'(])[\w@$!|+*](?:([ .\-_*])[\w@$!|+])(?:\1[\w@$!|+]){2,}(?![^\s.,;:!?\"')])")
_OUTER = "\"'.,;:?!()[]{}<>&%#*|-_~`^/\\"


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(SIGNS**3, np.int64)
        for data in text_bytes(batch.column(0)):
            for start in range(0, len(data), 1 << 20):
                code = _CODE[data[max(0, start - 2):start + (1 << 20)]]
                if len(code) > 2:
                    counts += np.bincount((code[:-2] * SIGNS + code[1:-1]) * SIGNS + code[2:], minlength=SIGNS**3)
        filled = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(filled), pa.array(counts[filled])], ["gram", "times"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a sign after two others, counted over all texts."""
    rows = docs.select(text_col).mapInArrow(_count_signs, "gram long, times long").groupBy("gram").agg(F.sum("times")).collect()
    counts = np.full(SIGNS**3, 0.1)
    for gram, times in rows:
        counts[gram] += times
    counts = counts.reshape(SIGNS, SIGNS, SIGNS)
    return np.log(counts / counts.sum(2, keepdims=True))


class Restorer:
    """Restores words under a character model; remembers what it has restored."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.known: dict[str, str] = {}

    def word(self, raw: str) -> str:
        """A word in lower case, without outer punctuation, and restored if it looks disguised."""
        found = self.known.get(raw)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            plain = raw.strip(_OUTER).lower()
            found = self.known[raw] = self.decode(plain) if _DISGUISED.search(plain) else plain
        return found

    def decode(self, word: str) -> str:
        """The likeliest path through the lattice of a word's readings."""
        # By the last two codes: (log probability, letters as a chain from the last one back).
        best = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            letters, times = LOOKALIKES.get(run[1], run[1]), len(run[0])
            repeats = (times,) if times < 3 else (1, 2)
            step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in best.items():
                for letter in letters:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0
                    for repeat in repeats:
                        x, y, total = a, b, score
                        for _ in range(repeat):
                            total += self.model[x][y][code]
                            x, y = y, code
                        if (x, y) not in step or total > step[x, y][0]:
                            step[x, y] = total, (letter * repeat, path)
            best = step
        path = max(best.items(), key=lambda end: end[1][0] + self.model[end[0][0]][end[0][1]][0])[1][1]
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))

    def spaced_words(self, text: str) -> list[str]:
        """Words written letter by letter, with one sign between the letters."""
        return [self.word(found[0].replace(found[1], "")) for found in _SPACED.finditer(text)]
