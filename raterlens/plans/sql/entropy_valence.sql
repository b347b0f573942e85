-- Per item: entropy of the chosen-label set and of its valence buckets.
SELECT DISTINCT comment_id, emotional_entropy, valence_mixing FROM {{item_features}}
