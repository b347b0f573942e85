-- Item, rater and the 27 emotion indicators with null as 0.
SELECT id AS comment_id, rater_id, coalesce(COLUMNS(* EXCLUDE (text, id, author, subreddit, link_id, parent_id, created_utc, rater_id, example_very_unclear, neutral)), 0) FROM ratings
