-- Inertia and exact silhouette of each stored clustering on scaled group vectors.
WITH vectors AS (SELECT subreddit, emotional_entropy_mean, emotional_entropy_std, emotional_entropy_median, emotional_entropy_min, emotional_entropy_max, valence_mixing_mean, valence_mixing_std, valence_mixing_median, valence_mixing_min, valence_mixing_max, multi_label_count_mean, multi_label_count_std, multi_label_count_median, multi_label_count_min, multi_label_count_max, example_very_unclear_mean, example_very_unclear_std, example_very_unclear_median, example_very_unclear_min, example_very_unclear_max, unclear_fraction_mean, unclear_fraction_std, unclear_fraction_median, unclear_fraction_min, unclear_fraction_max, annotator_disagreement_score_mean, annotator_disagreement_score_std, annotator_disagreement_score_median, annotator_disagreement_score_min, annotator_disagreement_score_max FROM {{group_vectors}} WHERE emotional_entropy_mean IS NOT NULL AND NOT isnan(emotional_entropy_mean) AND emotional_entropy_std IS NOT NULL AND NOT isnan(emotional_entropy_std) AND emotional_entropy_median IS NOT NULL AND NOT isnan(emotional_entropy_median) AND emotional_entropy_min IS NOT NULL AND NOT isnan(emotional_entropy_min) AND emotional_entropy_max IS NOT NULL AND NOT isnan(emotional_entropy_max) AND valence_mixing_mean IS NOT NULL AND NOT isnan(valence_mixing_mean) AND valence_mixing_std IS NOT NULL AND NOT isnan(valence_mixing_std) AND valence_mixing_median IS NOT NULL AND NOT isnan(valence_mixing_median) AND valence_mixing_min IS NOT NULL AND NOT isnan(valence_mixing_min) AND valence_mixing_max IS NOT NULL AND NOT isnan(valence_mixing_max) AND multi_label_count_mean IS NOT NULL AND NOT isnan(multi_label_count_mean) AND multi_label_count_std IS NOT NULL AND NOT isnan(multi_label_count_std) AND multi_label_count_median IS NOT NULL AND NOT isnan(multi_label_count_median) AND multi_label_count_min IS NOT NULL AND NOT isnan(multi_label_count_min) AND multi_label_count_max IS NOT NULL AND NOT isnan(multi_label_count_max) AND example_very_unclear_mean IS NOT NULL AND NOT isnan(example_very_unclear_mean) AND example_very_unclear_std IS NOT NULL AND NOT isnan(example_very_unclear_std) AND example_very_unclear_median IS NOT NULL AND NOT isnan(example_very_unclear_median) AND example_very_unclear_min IS NOT NULL AND NOT isnan(example_very_unclear_min) AND example_very_unclear_max IS NOT NULL AND NOT isnan(example_very_unclear_max) AND unclear_fraction_mean IS NOT NULL AND NOT isnan(unclear_fraction_mean) AND unclear_fraction_std IS NOT NULL AND NOT isnan(unclear_fraction_std) AND unclear_fraction_median IS NOT NULL AND NOT isnan(unclear_fraction_median) AND unclear_fraction_min IS NOT NULL AND NOT isnan(unclear_fraction_min) AND unclear_fraction_max IS NOT NULL AND NOT isnan(unclear_fraction_max) AND annotator_disagreement_score_mean IS NOT NULL AND NOT isnan(annotator_disagreement_score_mean) AND annotator_disagreement_score_std IS NOT NULL AND NOT isnan(annotator_disagreement_score_std) AND annotator_disagreement_score_median IS NOT NULL AND NOT isnan(annotator_disagreement_score_median) AND annotator_disagreement_score_min IS NOT NULL AND NOT isnan(annotator_disagreement_score_min) AND annotator_disagreement_score_max IS NOT NULL AND NOT isnan(annotator_disagreement_score_max)),
long AS (UNPIVOT vectors ON emotional_entropy_mean, emotional_entropy_std, emotional_entropy_median, emotional_entropy_min, emotional_entropy_max, valence_mixing_mean, valence_mixing_std, valence_mixing_median, valence_mixing_min, valence_mixing_max, multi_label_count_mean, multi_label_count_std, multi_label_count_median, multi_label_count_min, multi_label_count_max, example_very_unclear_mean, example_very_unclear_std, example_very_unclear_median, example_very_unclear_min, example_very_unclear_max, unclear_fraction_mean, unclear_fraction_std, unclear_fraction_median, unclear_fraction_min, unclear_fraction_max, annotator_disagreement_score_mean, annotator_disagreement_score_std, annotator_disagreement_score_median, annotator_disagreement_score_min, annotator_disagreement_score_max INTO NAME name VALUE x),
stats AS (
    SELECT name, avg(x) AS mu, stddev_pop(x) AS sd, min(x) = max(x) AS constant FROM long GROUP BY name
),
scaled AS (
    SELECT l.subreddit, l.name,
           CASE WHEN s.constant THEN 0.0 ELSE (l.x - s.mu) / s.sd END AS x
    FROM long l JOIN stats s ON s.name = l.name
),
pts AS (SELECT subreddit, name, x FROM scaled),
assigned AS (
    SELECT g.k, g.subreddit, g.cluster FROM group_clusters g
    WHERE g.subreddit IN (SELECT subreddit FROM vectors)
),
dist AS (
    SELECT a.subreddit AS p, b.subreddit AS q, sqrt(sum((a.x - b.x) * (a.x - b.x))) AS d
    FROM pts a JOIN pts b ON a.name = b.name
    GROUP BY a.subreddit, b.subreddit
),
per_cluster AS (
    SELECT ap.k, ap.subreddit AS p, ap.cluster AS own, aq.cluster AS c, sum(d.d) AS dsum, count(*) AS n
    FROM assigned ap
    JOIN dist d ON d.p = ap.subreddit
    JOIN assigned aq ON aq.subreddit = d.q AND aq.k = ap.k
    GROUP BY ap.k, ap.subreddit, ap.cluster, aq.cluster
),
per_point AS (
    SELECT k, p,
           max(CASE WHEN c = own THEN dsum END) / nullif(max(CASE WHEN c = own THEN n END) - 1, 0) AS a,
           max(CASE WHEN c = own THEN n END) AS own_n,
           min(CASE WHEN c <> own THEN dsum / n END) AS b
    FROM per_cluster GROUP BY k, p
),
sil AS (
    SELECT k, p,
           CASE WHEN b IS NULL THEN NULL
                WHEN own_n <= 1 THEN 0.0
                WHEN greatest(a, b) = 0 THEN 0.0
                ELSE (b - a) / greatest(a, b) END AS s
    FROM per_point
),
centroid AS (
    SELECT a.k, a.cluster, s.name, avg(s.x) AS mu
    FROM assigned a JOIN scaled s ON s.subreddit = a.subreddit
    GROUP BY a.k, a.cluster, s.name
),
inertia AS (
    SELECT a.k, sum((s.x - c.mu) * (s.x - c.mu)) AS inertia
    FROM assigned a JOIN scaled s ON s.subreddit = a.subreddit
    JOIN centroid c ON c.k = a.k AND c.cluster = a.cluster AND c.name = s.name
    GROUP BY a.k
),
sizes AS (SELECT k, count(*)::BIGINT AS n_groups, count(DISTINCT cluster)::BIGINT AS n_clusters FROM assigned GROUP BY k)
SELECT z.k::INTEGER AS k, z.n_groups, z.n_clusters, i.inertia,
       CASE WHEN z.n_clusters < 2 THEN NULL ELSE (SELECT avg(s) FROM sil WHERE sil.k = z.k) END AS silhouette
FROM sizes z JOIN inertia i ON i.k = z.k
