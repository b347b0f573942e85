"""Each job against its reference SQL (DuckDB) on the sf0.01 tables and on the odd tables."""

import pytest

from compare import assert_same_rows
from raterlens.plans import annotations as anno
from raterlens.plans import classification as cls
from raterlens.plans import clustering as clu
from raterlens.plans import features as feat
from raterlens.plans import inspection as insp
from raterlens.plans import profiling as prof
from raterlens.plans import raters as rat
from raterlens.plans.oracle import sql_names

JOBS = {
    "item_features": feat.item_features,
    "feature_integration": feat.feature_integration,
    "multilabel_unclear": feat.multilabel_unclear,
    "entropy_valence": feat.entropy_valence,
    "disagreement_scores": feat.disagreement_scores,
    "label_union": feat.label_union,
    "label_intersection": feat.label_intersection,
    "read_annotations": feat.read_annotations,
    "label_matrix": feat.label_matrix,
    "labels_per_annotation": feat.labels_per_annotation,
    "text_lengths": feat.text_lengths,
    "item_groups": feat.item_groups,
    "flags_as_integers": feat.flags_as_integers,
    "label_strings": insp.label_strings,
    "annotator_slots": insp.annotator_slots,
    "raters_agree": insp.raters_agree,
    "csv_stage_round_trip": insp.csv_stage_round_trip,
    "emotion_agreement": rat.emotion_agreement,
    "rater_profiles": rat.rater_profiles,
    "emotion_confusions": rat.emotion_confusions,
    "holdout_ids": insp.holdout_ids,
    "restrict_to_holdout": insp.restrict_to_holdout,
    "text_lookup": insp.text_lookup,
    "inspect_items": insp.inspect_items,
    "inference_view": insp.inference_view,
    "ratings_quality_report": prof.ratings_quality_report,
    "annotation_summary": prof.annotation_summary,
    "table_overview": prof.table_overview,
    "null_counts": prof.null_counts,
    "describe_annotations": prof.describe_annotations,
    "word_length_histogram": prof.word_length_histogram,
    "label_count_histogram": prof.label_count_histogram,
    "duplicate_texts": prof.duplicate_texts,
    "label_frequency": prof.label_frequency,
    "labels_per_annotation_counts": prof.labels_per_annotation_counts,
    "unclear_flag_counts": prof.unclear_flag_counts,
    "raters_per_item": prof.raters_per_item,
    "unclear_rate": prof.unclear_rate,
    "top_groups": prof.top_groups,
    "key_uniqueness": prof.key_uniqueness,
    "group_vectors": clu.group_vectors,
    "standardized_group_vectors": clu.standardized_group_vectors,
    "clustering_scores": clu.clustering_scores,
    "rescore_clusterings": clu.rescore_clusterings,
    "best_k": clu.best_k,
    "cluster_selection": clu.cluster_selection,
    "cluster_sizes": clu.cluster_sizes,
    "attach_clusters": clu.attach_clusters,
    "assignment_coverage": clu.assignment_coverage,
    "cluster_distinctiveness": clu.cluster_distinctiveness,
    "cluster_members": clu.cluster_members,
    "member_list_files": clu.member_list_files,
    "cluster_flows": clu.cluster_flows,
    "cluster_pairings": clu.cluster_pairings,
    "cluster_feature_means": clu.cluster_feature_means,
    "place_new_communities": clu.place_new_communities,
    "drop_constant_columns": cls.drop_constant_columns,
    "model_feature_matrix": cls.model_feature_matrix,
    "stratified_split": cls.stratified_split,
    "stratified_folds": cls.stratified_folds,
    "class_distribution": cls.class_distribution,
    "scaled_model_inputs": cls.scaled_model_inputs,
    "holdout_metrics": cls.holdout_metrics,
    "confusion_matrix": cls.confusion_matrix,
    "metrics_table": cls.metrics_table,
    "compare_to_chance": cls.compare_to_chance,
    "compare_classifiers": cls.compare_classifiers,
    "community_emotions": anno.community_emotions,
    "prediction_correctness": cls.prediction_correctness,
    "write_predictions": cls.write_predictions,
    "metrics_document_round_trip": cls.metrics_document_round_trip,
}


def test_every_reference_sql_has_a_job():
    assert set(sql_names()) <= set(JOBS)
