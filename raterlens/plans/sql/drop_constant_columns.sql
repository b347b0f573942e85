-- Per k: labelled-table columns with at most one distinct non-null value.
WITH labelled AS (SELECT * FROM (
SELECT ks.k, f.comment_id, f.subreddit, f.emotional_entropy, f.valence_mixing, f.multi_label_count,
       f.example_very_unclear, f.unclear_fraction, f.annotator_disagreement_score, g.cluster
FROM {{item_features}} f
CROSS JOIN (SELECT UNNEST([3, 4]) AS k) ks
LEFT JOIN group_clusters g ON g.k = ks.k AND g.subreddit = f.subreddit
) WHERE cluster IS NOT NULL),
constant AS (
    SELECT k, 'comment_id' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT comment_id) <= 1 UNION ALL SELECT k, 'subreddit' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT subreddit) <= 1 UNION ALL SELECT k, 'emotional_entropy' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT emotional_entropy) <= 1 UNION ALL SELECT k, 'valence_mixing' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT valence_mixing) <= 1 UNION ALL SELECT k, 'multi_label_count' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT multi_label_count) <= 1 UNION ALL SELECT k, 'example_very_unclear' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT example_very_unclear) <= 1 UNION ALL SELECT k, 'unclear_fraction' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT unclear_fraction) <= 1 UNION ALL SELECT k, 'annotator_disagreement_score' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT annotator_disagreement_score) <= 1
)
SELECT k::INTEGER AS k, "column" FROM constant
