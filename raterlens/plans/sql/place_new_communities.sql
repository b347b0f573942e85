-- The nearest cluster centre of each community without a stored cluster.
WITH vals AS (SELECT subreddit, feature, x FROM {{standardized_group_vectors}} UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (subreddit))))),
centres AS (
    SELECT k, cluster, feature, avg(x) AS centre FROM group_clusters JOIN vals USING (subreddit) GROUP BY ALL
),
far AS (
    SELECT k, subreddit, cluster, sqrt(sum((x - centre) ** 2)) AS distance
    FROM vals JOIN centres USING (feature)
    WHERE (k, subreddit) NOT IN (SELECT (k, subreddit) FROM group_clusters)
    GROUP BY ALL
),
near AS (SELECT *, min(distance) OVER (PARTITION BY k, subreddit) AS nearest FROM far)
SELECT k, subreddit, min(cluster) AS cluster, arg_min(distance, cluster) AS distance
FROM near WHERE distance <= nearest + 1e-9 GROUP BY k, subreddit
