"""Text column expressions.

Splitting follows the classic Java ``String.split`` behaviour that line-based
stream jobs are written against: an empty input gives one empty token,
trailing empty tokens are dropped, and leading or interior empty tokens stay.
Spark's own ``split`` keeps trailing empties, so trailing separators are
stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters a line is cut at: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: str | Column, separator_regex: str = WHITESPACE_CLASS + "+") -> Column:
    """Array of tokens of ``line`` cut at each match of ``separator_regex``.

    ``""`` gives ``[""]``; a line made only of separators gives ``[]``;
    otherwise trailing separators are dropped and a leading separator
    yields an empty first token.  A null line gives null.
    """
    line = _col(line)
    stripped = F.regexp_replace(line, f"(?:{separator_regex})\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_regex, -1))
    )


def split_fields(line: str | Column, delimiter: str = ",") -> Column:
    """Array of fields of ``line`` cut at every single ``delimiter``.

    Trailing empty fields are dropped, leading and interior ones kept.
    """
    import re

    sep = re.escape(delimiter)
    line = _col(line)
    stripped = F.regexp_replace(line, f"(?:{sep})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def raw_fields(line: str | Column, delimiter: str = ",") -> Column:
    """Every field of ``line`` cut at ``delimiter``, trailing empties kept."""
    import re

    return F.split(_col(line), re.escape(delimiter), -1)


def upper_full(c: str | Column) -> Column:
    """Upper case by full Unicode rules (``ß`` becomes ``SS``, ``ﬁ`` ``FI``)."""
    return F.upper(_col(c))


def starts_with(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test; null input gives null."""
    return _col(c).startswith(prefix)
