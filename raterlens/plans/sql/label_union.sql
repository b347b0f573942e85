-- Per item and label: 1 if any row chose it.
SELECT id AS comment_id, coalesce(max((COLUMNS(* EXCLUDE (text, id, author, subreddit, link_id, parent_id, created_utc, rater_id, example_very_unclear, neutral)) = 1)::INTEGER), 0)
FROM ratings GROUP BY id
