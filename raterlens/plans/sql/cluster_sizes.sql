-- Groups per stored cluster.
SELECT k, cluster, count(DISTINCT subreddit)::BIGINT AS n_groups FROM group_clusters GROUP BY k, cluster
