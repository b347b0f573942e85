-- Rows against distinct keys of the main tables.
WITH f AS ({{item_features}}),
checks AS (
    SELECT 'ratings.id' AS "check", (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT id FROM ratings)) AS n_distinct
    UNION ALL SELECT 'ratings.id_rater', (SELECT count(*) FROM ratings), (SELECT count(*) FROM (SELECT DISTINCT id, rater_id FROM ratings))
    UNION ALL SELECT 'item_features.comment_id', (SELECT count(*) FROM f), (SELECT count(*) FROM (SELECT DISTINCT comment_id FROM f))
    UNION ALL SELECT 'item_groups.comment_id', (SELECT count(*) FROM (SELECT DISTINCT id, subreddit FROM ratings)), (SELECT count(*) FROM (SELECT DISTINCT id FROM ratings))
    UNION ALL SELECT 'group_clusters.k_subreddit', (SELECT count(*) FROM group_clusters), (SELECT count(*) FROM (SELECT DISTINCT k, subreddit FROM group_clusters))
)
SELECT "check", n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct, n_rows = n_distinct AS "unique" FROM checks
