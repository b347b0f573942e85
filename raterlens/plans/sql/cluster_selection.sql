-- Assignments of the best k and of k = 3, 4 and 5, one row per (label, group).
WITH labels AS (
    SELECT 'best' AS label, k FROM {{best_k}}
    UNION ALL SELECT 'k3', 3 UNION ALL SELECT 'k4', 4 UNION ALL SELECT 'k5', 5
)
SELECT l.label, g.k, g.subreddit, g.cluster FROM group_clusters g JOIN labels l ON l.k = g.k
