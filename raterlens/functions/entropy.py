"""Shannon entropy as plain column arithmetic (no Python, stays in codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded(value: Column, decimals: int | None) -> Column:
    value = F.round(value, decimals) if decimals is not None else value
    # abs() turns a -0.0 into 0.0; entropy is never negative.
    return F.abs(value)


def shannon_entropy(counts: Sequence[Column], decimals: int | None = 7) -> Column:
    """Base-2 entropy of a vector of non-negative counts.

    Zero counts are skipped; an all-zero vector gives 0.
    """
    total = counts[0].cast("double")
    for c in counts[1:]:
        total = total + c.cast("double")
    terms = F.lit(0.0)
    for c in counts:
        p = c.cast("double") / total
        terms = terms + F.when(c > 0, p * F.log2(p)).otherwise(F.lit(0.0))
    return F.when(total > 0, _rounded(-terms, decimals)).otherwise(F.lit(0.0))


def set_entropy(m: Column, decimals: int | None = 7) -> Column:
    """Entropy of a 0/1 vector with ``m`` ones: log2(m), or 0 when m <= 1."""
    return F.when(m > 1, _rounded(F.log2(m.cast("double")), decimals)).otherwise(F.lit(0.0))
