-- Per (k, cluster): item rows and the mean of each feature.
SELECT g.k, g.cluster, count(*)::BIGINT AS n_rows,
       avg(f.emotional_entropy::DOUBLE) AS emotional_entropy, avg(f.valence_mixing::DOUBLE) AS valence_mixing, avg(f.multi_label_count::DOUBLE) AS multi_label_count, avg(f.example_very_unclear::DOUBLE) AS example_very_unclear, avg(f.unclear_fraction::DOUBLE) AS unclear_fraction, avg(f.annotator_disagreement_score::DOUBLE) AS annotator_disagreement_score
FROM {{item_features}} f JOIN group_clusters g ON g.subreddit = f.subreddit
GROUP BY g.k, g.cluster
