"""Label taxonomy of the annotation table.

An annotation row carries one 0/1 indicator column per emotion plus a
``neutral`` column that no feature uses.  Features group the emotions into
valence buckets.  The taxonomy is normally read from the ``emotion_buckets``
table (label, position, bucket); the defaults below describe the standard
27-emotion scheme and are used when no table is given.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 27 emotion indicator columns, in their column order (alphabetical).
EMOTIONS = (
    "admiration", "amusement", "anger", "annoyance", "approval", "caring",
    "confusion", "curiosity", "desire", "disappointment", "disapproval",
    "disgust", "embarrassment", "excitement", "fear", "gratitude", "grief",
    "joy", "love", "nervousness", "optimism", "pride", "realization",
    "relief", "remorse", "sadness", "surprise",
)

# The 28th indicator column; it is never counted as an emotion.
NEUTRAL = "neutral"

# Valence buckets of the emotions (desire is ambiguous).
POSITIVE = (
    "admiration", "amusement", "approval", "caring", "excitement", "gratitude",
    "joy", "love", "optimism", "pride", "relief",
)
NEGATIVE = (
    "anger", "annoyance", "disappointment", "disapproval", "disgust",
    "embarrassment", "fear", "grief", "nervousness", "remorse", "sadness",
)
AMBIGUOUS = ("confusion", "curiosity", "desire", "realization", "surprise")

# Columns of the annotation table that are not indicators.
META_COLUMNS = (
    "text", "id", "comment_id", "author", "subreddit", "link_id", "parent_id",
    "created_utc", "rater_id", "example_very_unclear",
)

BUCKET_ORDER = ("positive", "negative", "ambiguous")

# A taxonomy is configuration, not data: refuse to pull a table larger than
# this onto the driver.
MAX_TAXONOMY_ROWS = 4096


@dataclass(frozen=True)
class Taxonomy:
    """Emotion labels (in column order) and their valence buckets."""

    labels: tuple[str, ...] = EMOTIONS
    buckets: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "positive": POSITIVE,
            "negative": NEGATIVE,
            "ambiguous": AMBIGUOUS,
        }
    )
    neutral: str = NEUTRAL

    @property
    def indicators(self) -> tuple[str, ...]:
        """All indicator columns: the emotions, then neutral."""
        return self.labels + ((self.neutral,) if self.neutral else ())

    def bucket_labels(self, bucket: str) -> tuple[str, ...]:
        return tuple(self.buckets.get(bucket, ()))

    @classmethod
    def from_table(cls, buckets: DataFrame, neutral_bucket: str = "neutral") -> "Taxonomy":
        """Build the taxonomy from a (label, position, bucket) table.

        Labels whose bucket is ``neutral_bucket`` are indicators but not
        emotions.  The table is a small configuration table; its size is
        checked before it is brought to the driver.
        """
        rows = (
            buckets.select("label", "position", "bucket")
            .orderBy(F.col("position").asc_nulls_last(), "label")
            .limit(MAX_TAXONOMY_ROWS + 1)
            .collect()
        )
        if len(rows) > MAX_TAXONOMY_ROWS:
            raise ValueError(
                f"taxonomy table has more than {MAX_TAXONOMY_ROWS} rows; "
                "it should list indicator columns only"
            )
        labels = tuple(r["label"] for r in rows if r["bucket"] != neutral_bucket)
        neutral = [r["label"] for r in rows if r["bucket"] == neutral_bucket]
        grouped: dict[str, list[str]] = {}
        for r in rows:
            if r["bucket"] != neutral_bucket:
                grouped.setdefault(r["bucket"], []).append(r["label"])
        return cls(
            labels=labels,
            buckets={b: tuple(v) for b, v in grouped.items()},
            neutral=neutral[0] if neutral else "",
        )


DEFAULT_TAXONOMY = Taxonomy()
