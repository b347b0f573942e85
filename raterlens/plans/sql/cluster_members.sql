-- Sorted member groups per cluster with a preview of the first 25.
WITH labelled AS (
SELECT ks.k, f.comment_id, f.subreddit, f.emotional_entropy, f.valence_mixing, f.multi_label_count,
       f.example_very_unclear, f.unclear_fraction, f.annotator_disagreement_score, g.cluster
FROM {{item_features}} f
CROSS JOIN (SELECT UNNEST([3, 4]) AS k) ks
LEFT JOIN group_clusters g ON g.k = ks.k AND g.subreddit = f.subreddit
),
pairs AS (SELECT DISTINCT k, subreddit, cluster FROM labelled WHERE subreddit IS NOT NULL AND cluster IS NOT NULL),
grouped AS (SELECT k, cluster, list_sort(list(subreddit)) AS members FROM pairs GROUP BY k, cluster)

SELECT k, cluster, len(members)::BIGINT AS n_members, members, members[1:25] AS preview,
       greatest(len(members) - 25, 0)::BIGINT AS n_more
FROM grouped
