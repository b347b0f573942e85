-- z-scores of cluster feature means against all labelled rows, with direction.
WITH labelled AS (
SELECT ks.k, f.comment_id, f.subreddit, f.emotional_entropy, f.valence_mixing, f.multi_label_count,
       f.example_very_unclear, f.unclear_fraction, f.annotator_disagreement_score, g.cluster
FROM {{item_features}} f
CROSS JOIN (SELECT UNNEST([3, 4]) AS k) ks
LEFT JOIN group_clusters g ON g.k = ks.k AND g.subreddit = f.subreddit
),
long AS (
    UNPIVOT (SELECT k, cluster, emotional_entropy::DOUBLE AS emotional_entropy, valence_mixing::DOUBLE AS valence_mixing, multi_label_count::DOUBLE AS multi_label_count, annotator_disagreement_score::DOUBLE AS annotator_disagreement_score, example_very_unclear::DOUBLE AS example_very_unclear FROM labelled)
    ON emotional_entropy, valence_mixing, multi_label_count, annotator_disagreement_score, example_very_unclear INTO NAME feature VALUE x
),
overall AS (SELECT k, feature, avg(x) AS mu, stddev_samp(x) AS sd FROM long GROUP BY k, feature),
per_cluster AS (SELECT k, cluster, feature, avg(x) AS cm FROM long WHERE cluster IS NOT NULL GROUP BY k, cluster, feature),
z AS (
    SELECT p.k, p.cluster, p.feature,
           CASE WHEN o.sd IS NULL OR o.sd = 0 THEN NULL ELSE round((p.cm - o.mu) / o.sd, 2) END AS z
    FROM per_cluster p JOIN overall o ON o.k = p.k AND o.feature = p.feature
)
SELECT k, cluster, feature, z,
       CASE WHEN z IS NULL THEN NULL WHEN abs(z) < 0.1 THEN 'weak' WHEN z > 0 THEN 'high' ELSE 'low' END AS direction
FROM z
