-- Distinct (item, group) pairs.
SELECT DISTINCT id AS comment_id, subreddit FROM ratings
