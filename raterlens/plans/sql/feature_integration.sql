-- Item features with the group as the last column.
SELECT comment_id, emotional_entropy, valence_mixing, multi_label_count, example_very_unclear,
       unclear_fraction, annotator_disagreement_score, subreddit
FROM {{item_features}}
