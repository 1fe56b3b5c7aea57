"""Sizes of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but space and the controls tab to carriage return; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text; 0 for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
