"""Text measures with Unicode whitespace.

Words are maximal runs of characters outside Unicode's White_Space property and
outside U+001C to U+001F, the separators between files, groups, records and
units.  ``\\s`` is that property in Java's Unicode mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"(?U)[^\s\x1C-\x1F]+"


def char_len(text: Column) -> Column:
    """Length in Unicode code points, as a long; null for null text."""
    return F.length(text).cast("long")


def word_len(text: Column) -> Column:
    """Number of maximal runs of non-whitespace; null for null text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
