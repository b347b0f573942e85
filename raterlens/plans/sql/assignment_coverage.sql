-- Per k: item rows without a cluster and group coverage counts.
WITH f AS ({{item_features}}),
ks AS (SELECT DISTINCT k FROM group_clusters),
labelled AS (
    SELECT ks.k, f.subreddit, g.cluster FROM f CROSS JOIN ks
    LEFT JOIN group_clusters g ON g.k = ks.k AND g.subreddit = f.subreddit
),
fg AS (SELECT DISTINCT subreddit FROM f WHERE subreddit IS NOT NULL)
SELECT ks.k::INTEGER AS k,
       (SELECT count(*) FROM labelled l WHERE l.k = ks.k AND l.cluster IS NULL)::BIGINT AS unmatched_rows,
       (SELECT count(*) FROM fg)::BIGINT AS item_groups,
       (SELECT count(DISTINCT subreddit) FROM group_clusters g WHERE g.k = ks.k)::BIGINT AS assigned_groups,
       (SELECT count(*) FROM fg WHERE subreddit NOT IN (SELECT subreddit FROM group_clusters g WHERE g.k = ks.k))::BIGINT AS missing_groups,
       (SELECT count(DISTINCT subreddit) FROM group_clusters g WHERE g.k = ks.k AND subreddit NOT IN (SELECT subreddit FROM fg))::BIGINT AS unused_groups
FROM ks
