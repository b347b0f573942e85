-- Groups moving between the clusters of k = 3 and k = 4.
SELECT 3 AS k_from, 4 AS k_to, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*)::BIGINT AS n_groups
FROM group_clusters a JOIN group_clusters b ON a.subreddit = b.subreddit
WHERE a.k = 3 AND b.k = 4
GROUP BY a.cluster, b.cluster
