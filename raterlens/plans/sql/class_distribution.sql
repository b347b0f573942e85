-- Class counts in train and test per k.
WITH labelled AS (SELECT * FROM (
SELECT ks.k, f.comment_id, f.subreddit, f.emotional_entropy, f.valence_mixing, f.multi_label_count,
       f.example_very_unclear, f.unclear_fraction, f.annotator_disagreement_score, g.cluster
FROM {{item_features}} f
CROSS JOIN (SELECT UNNEST([3, 4]) AS k) ks
LEFT JOIN group_clusters g ON g.k = ks.k AND g.subreddit = f.subreddit
) WHERE cluster IS NOT NULL),
constant AS (
    SELECT k, 'comment_id' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT comment_id) <= 1 UNION ALL SELECT k, 'subreddit' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT subreddit) <= 1 UNION ALL SELECT k, 'emotional_entropy' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT emotional_entropy) <= 1 UNION ALL SELECT k, 'valence_mixing' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT valence_mixing) <= 1 UNION ALL SELECT k, 'multi_label_count' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT multi_label_count) <= 1 UNION ALL SELECT k, 'example_very_unclear' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT example_very_unclear) <= 1 UNION ALL SELECT k, 'unclear_fraction' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT unclear_fraction) <= 1 UNION ALL SELECT k, 'annotator_disagreement_score' AS "column" FROM labelled GROUP BY k HAVING count(DISTINCT annotator_disagreement_score) <= 1
),
kept AS (
    SELECT ks.k, list_filter(['emotional_entropy', 'valence_mixing', 'multi_label_count', 'example_very_unclear', 'annotator_disagreement_score'], lambda n: NOT list_contains(coalesce(c.cols, []), n)) AS names
    FROM (SELECT DISTINCT k FROM labelled) ks
    LEFT JOIN (SELECT k, list("column") AS cols FROM constant GROUP BY k) c ON c.k = ks.k
),
matrix AS (
    SELECT l.k, l.comment_id, l.subreddit,
           list_transform(list_filter([{'n': 'emotional_entropy', 'v': l.emotional_entropy::DOUBLE}, {'n': 'valence_mixing', 'v': l.valence_mixing::DOUBLE}, {'n': 'multi_label_count', 'v': l.multi_label_count::DOUBLE}, {'n': 'example_very_unclear', 'v': l.example_very_unclear::DOUBLE}, {'n': 'annotator_disagreement_score', 'v': l.annotator_disagreement_score::DOUBLE}],
                                      lambda e: list_contains(kept.names, e.n)), lambda e: e.v) AS features,
           kept.names AS feature_names, l.cluster
    FROM labelled l JOIN kept ON kept.k = l.k
),
counts AS (SELECT k, cluster, count(*) AS n FROM matrix GROUP BY k, cluster),
quota0 AS (
    SELECT k, cluster, n, (9 * n) // 10 AS base, (9 * n) % 10 AS rem,
           (9 * sum(n) OVER (PARTITION BY k)) // 10 AS total,
           row_number() OVER (PARTITION BY k ORDER BY (9 * n) % 10 DESC, cluster) AS pos
    FROM counts
),
quota AS (
    SELECT k, cluster, base + CASE WHEN pos <= total - sum(base) OVER (PARTITION BY k) THEN 1 ELSE 0 END AS quota FROM quota0
),
ranked AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.k, m.cluster ORDER BY md5('42:' || m.comment_id), m.comment_id,
                                   m.subreddit NULLS LAST) - 1 AS rnk
    FROM matrix m
),
split AS (
    SELECT r.k, r.comment_id, r.subreddit, r.cluster, CASE WHEN r.rnk < q.quota THEN 'train' ELSE 'test' END AS split,
           r.features
    FROM ranked r JOIN quota q ON q.k = r.k AND q.cluster = r.cluster
)
SELECT k, split, cluster, count(*)::BIGINT AS n FROM split GROUP BY k, split, cluster
