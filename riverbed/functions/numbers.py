"""Strict text-to-number parsing.

Spark's casts are lenient in ways a strict parser must not be: they accept
non-ASCII digits and, outside ANSI mode, silently wrap.  These helpers first
check the text against an ASCII pattern, then convert with ``try_cast`` so
that values out of range become null instead of raising.  The patterns end in ``\\z``: ``$``
would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
SIGNED_INTEGER = "^[+-]?[0-9]+\\z"
# Unsigned digits with an optional point and one or two decimals.
MONEY_AMOUNT = "^[0-9]+(\\.[0-9]{1,2})?\\z"
# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.
DECIMAL_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: str | Column, chars: str = " ") -> Column:
    """Remove leading and trailing occurrences of any character in ``chars``."""
    import re

    cls = "[" + "".join(re.escape(ch) for ch in chars) + "]"
    return F.regexp_replace(_col(c), f"^{cls}+|{cls}+\\z", "")


def parse_int(c: str | Column, bits: int = 32, trim: str = " ") -> Column:
    """Strict integer parse: null unless the trimmed text is a signed ASCII
    integer that fits the given width (32 or 64 bits)."""
    text = trim_chars(c, trim) if trim else _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast(target))


def is_money_amount(c: str | Column, trim: str = " ") -> Column:
    """True when the trimmed text is digits with at most two decimals."""
    text = trim_chars(c, trim)
    return F.coalesce(text.rlike(MONEY_AMOUNT), F.lit(False))


def parse_money(c: str | Column, precision: int = 20, scale: int = 2, trim: str = " ") -> Column:
    """Money amount as a decimal, null when not well formed."""
    text = trim_chars(c, trim)
    return F.when(text.rlike(MONEY_AMOUNT), text.try_cast(f"decimal({precision},{scale})"))


def parse_decimal_number(c: str | Column, trim: str = " ") -> Column:
    """Finite decimal number as a double, null when malformed."""
    text = trim_chars(c, trim)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)
