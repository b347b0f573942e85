-- Emotions chosen instead of each other, from every pair of raters of an item.
WITH votes AS (
    SELECT DISTINCT id, rater_id, label
    FROM (SELECT * EXCLUDE (text, author, subreddit, link_id, parent_id, created_utc, example_very_unclear, neutral) FROM ratings)
        UNPIVOT (v FOR label IN (COLUMNS(* EXCLUDE (id, rater_id))))
    WHERE v = 1
),
sets AS (SELECT id, rater_id, list(label) AS labels FROM votes GROUP BY ALL),
chosen AS (SELECT DISTINCT id, label FROM votes),
both_chosen AS (
    SELECT a.label AS emotion_a, b.label AS emotion_b, count(*) AS n_both
    FROM chosen a JOIN chosen b ON a.id = b.id AND a.label < b.label GROUP BY ALL
),
swapped AS (
    SELECT x.label AS emotion_a, y.label AS emotion_b, count(DISTINCT x.id) AS n_confused
    FROM (SELECT id, label, labels FROM votes JOIN sets USING (id, rater_id)) x
    JOIN (SELECT id, label, labels FROM votes JOIN sets USING (id, rater_id)) y
        ON x.id = y.id AND x.label < y.label AND NOT list_contains(x.labels, y.label) AND NOT list_contains(y.labels, x.label)
    GROUP BY ALL
)
SELECT emotion_a, emotion_b, n_both, coalesce(n_confused, 0) AS n_confused, coalesce(n_confused, 0) / n_both AS confused_share
FROM both_chosen LEFT JOIN swapped USING (emotion_a, emotion_b)
