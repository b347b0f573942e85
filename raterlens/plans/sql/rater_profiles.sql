-- Rater profiles, with every pair of raters of an item compared label by label.
WITH votes AS (
    SELECT id, rater_id, label, max(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS c
    FROM (SELECT * EXCLUDE (text, author, subreddit, link_id, parent_id, created_utc, example_very_unclear, neutral) FROM ratings)
        UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS(* EXCLUDE (id, rater_id))))
    GROUP BY ALL
),
pairs AS (
    SELECT a.rater_id, a.id, b.rater_id AS other,
        CASE WHEN sum(greatest(a.c, b.c)) = 0 THEN 1 ELSE sum(a.c * b.c)::DOUBLE / sum(greatest(a.c, b.c)) END AS overlap
    FROM votes a JOIN votes b ON a.id = b.id AND a.label = b.label AND a.rater_id <> b.rater_id
    GROUP BY ALL
),
agreements AS (SELECT rater_id, count(*) AS n_pairs, avg(overlap) AS agreement FROM pairs GROUP BY rater_id),
habits AS (SELECT rater_id, count(DISTINCT id) AS n_items, sum(c)::DOUBLE / count(DISTINCT id) AS labels_per_item FROM votes GROUP BY rater_id),
loads AS (
    SELECT rater_id, count(*) AS n_rows, avg(CASE WHEN example_very_unclear THEN 1.0::DOUBLE ELSE 0 END) AS unclear_fraction
    FROM ratings GROUP BY rater_id
)
SELECT rater_id, n_rows, n_items, unclear_fraction, labels_per_item, coalesce(n_pairs, 0) AS n_pairs, agreement
FROM loads JOIN habits USING (rater_id) LEFT JOIN agreements USING (rater_id)
