"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from raterlens.plans import annotations, classification, clustering, features, inspection, models, profiling, raters
from raterlens.streaming import item_features_stream

_MODULES = (features, inspection, profiling, clustering, classification, models, raters, annotations)
_EXCLUDED = {"load", "labelled_with_cluster", "feature_matrix_table", "attach_clusters_table", "group_vectors_table",
             "item_features_table", "text_lookup_table", "rescore_table", "read_predictions", "read_metrics_document",
             "write_metrics_document"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions taking (spark, tables folder), keyed by name."""
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and name not in _EXCLUDED and getattr(fn, "__module__", "") == module.__name__:
                if isinstance(fn, type):
                    continue
                found[name] = fn
    found["streaming_item_features"] = item_features_stream.streaming_item_features
    return dict(sorted(found.items()))
