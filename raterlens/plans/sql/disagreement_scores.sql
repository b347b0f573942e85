-- Per item: share of labels chosen by some but not all rows.
SELECT DISTINCT comment_id, annotator_disagreement_score FROM {{item_features}}
