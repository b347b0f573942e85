-- Share of each emotion per community, and its distance from the overall share.
WITH long AS (
    SELECT id, label, max(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS has
    FROM (SELECT * EXCLUDE (text, author, subreddit, link_id, parent_id, created_utc, example_very_unclear, neutral, rater_id) FROM ratings)
        UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY ALL
),
pairs AS (SELECT DISTINCT id, subreddit FROM ratings WHERE subreddit IS NOT NULL),
shares AS (SELECT subreddit, label, count(*) AS n_items, avg(has) AS share FROM pairs JOIN long USING (id) GROUP BY ALL),
overall AS (SELECT label, avg(has) AS overall_share FROM pairs JOIN long USING (id) GROUP BY label)
SELECT subreddit, label, n_items, share, overall_share,
    CASE WHEN overall_share > 0 AND overall_share < 1
        THEN (share - overall_share) / sqrt(overall_share * (1 - overall_share) / n_items) END AS z
FROM shares JOIN overall USING (label)
