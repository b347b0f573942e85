"""Column expressions over the label indicator columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_LABEL = "(none)"


def chosen(label: str) -> Column:
    """1 when the indicator is 1, else 0; a null indicator is not chosen."""
    return F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0))


def n_labels(labels: Sequence[str]) -> Column:
    """Number of chosen labels on a row, as a long (a flat sum, so it codegens)."""
    total = F.lit(0).cast("long")
    for name in labels:
        total = total + chosen(name)
    return total


def label_string(labels: Sequence[str], sep: str = ", ") -> Column:
    """Chosen label names in column order joined by ``sep``; ``(none)`` if none."""
    joined = F.concat_ws(sep, *[F.when(F.col(n) == 1, F.lit(n)) for n in labels])
    return F.when(joined == "", F.lit(NO_LABEL)).otherwise(joined)


def select_labels(
    columns: Sequence[str],
    labels: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Label columns: the given list (kept in table order) or all non-excluded columns."""
    if labels is not None:
        missing = [n for n in labels if n not in columns]
        if missing:
            raise ValueError(f"label columns not in table: {missing}")
        wanted = set(labels)
        return [c for c in columns if c in wanted]
    skip = set(exclude)
    return [c for c in columns if c not in skip]
