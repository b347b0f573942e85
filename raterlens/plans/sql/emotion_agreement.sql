-- Fleiss' kappa per emotion, with pairs of raters counted one by one.
WITH votes AS (
    SELECT id, rater_id, label, max(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS c
    FROM (SELECT * EXCLUDE (text, author, subreddit, link_id, parent_id, created_utc, example_very_unclear, neutral) FROM ratings)
        UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS(* EXCLUDE (id, rater_id))))
    GROUP BY ALL
),
pairs AS (
    SELECT a.id, a.label, avg(CASE WHEN a.c = b.c THEN 1.0::DOUBLE ELSE 0 END) AS agree
    FROM votes a JOIN votes b ON a.id = b.id AND a.label = b.label AND a.rater_id < b.rater_id
    GROUP BY ALL
),
shares AS (
    SELECT label, count(*) AS n_ratings, avg(c) AS s FROM votes
    WHERE id IN (SELECT id FROM pairs) GROUP BY label
),
scored AS (
    SELECT label, count(*) AS n_items, any_value(n_ratings) AS n_ratings, any_value(s) AS chosen_share, avg(agree) AS observed,
        any_value(s * s + (1 - s) * (1 - s)) AS expected
    FROM pairs JOIN shares USING (label) GROUP BY label
)
SELECT *, CASE WHEN expected < 1 THEN (observed - expected) / (1 - expected) END AS kappa FROM scored
