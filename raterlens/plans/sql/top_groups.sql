-- The 15 groups with the most distinct items.
SELECT row_number() OVER (ORDER BY n_items DESC, subreddit)::INTEGER AS rank, subreddit, n_items
FROM (SELECT subreddit, count(DISTINCT id)::BIGINT AS n_items FROM ratings WHERE subreddit IS NOT NULL GROUP BY subreddit)
ORDER BY n_items DESC, subreddit LIMIT 15
