"""Builders for small annotation tables made up for the tests."""

from raterlens.sources.tables import RATINGS_SCHEMA
from raterlens.taxonomy import EMOTIONS, NEUTRAL

INDICATORS = EMOTIONS + (NEUTRAL,)


def rating(item, group, rater, labels=(), unclear=False, text="made-up text", nulls=()):
    """One annotation row; ``labels`` are set to 1, ``nulls`` indicators to null."""
    values = {name: (None if name in nulls else (1 if name in labels else 0)) for name in INDICATORS}
    return (text, item, "author", group, "t3_x", "t3_x", 1546300800.0, rater, unclear,
            *[values[n] for n in INDICATORS])


def ratings_frame(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA).withColumnRenamed("id", "comment_id")
