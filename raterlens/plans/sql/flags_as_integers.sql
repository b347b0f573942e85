-- Item features with the unclear flag as 0/1.
SELECT comment_id, subreddit, emotional_entropy, valence_mixing, multi_label_count,
       example_very_unclear::INTEGER AS example_very_unclear, unclear_fraction, annotator_disagreement_score
FROM {{item_features}}
