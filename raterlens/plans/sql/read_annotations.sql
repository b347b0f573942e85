-- The raw table with id renamed comment_id.
SELECT * RENAME (id AS comment_id) FROM ratings
