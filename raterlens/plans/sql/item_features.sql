-- Item features per (comment_id, subreddit), from the long (item, label) form.
WITH per_item AS (
    SELECT id AS comment_id,
           count(*) AS n,
           sum(CASE WHEN example_very_unclear THEN 1 ELSE 0 END) AS flagged
    FROM ratings
    GROUP BY id
),
long AS (
    UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (text, id, author, subreddit, link_id, parent_id, created_utc,
                                        rater_id, example_very_unclear, neutral)) FROM ratings)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME label VALUE val
),
votes AS (
    SELECT id AS comment_id, label, sum(CASE WHEN val = 1 THEN 1 ELSE 0 END) AS v
    FROM long
    GROUP BY ALL
),
counts AS (
    SELECT p.comment_id, p.n, p.flagged,
           count(*) FILTER (WHERE v.v >= 1) AS m,
           count(*) FILTER (WHERE v.v = p.n) AS u,
           count(*) FILTER (WHERE v.v >= 1 AND e.bucket = 'positive') AS pos,
           count(*) FILTER (WHERE v.v >= 1 AND e.bucket = 'negative') AS neg,
           count(*) FILTER (WHERE v.v >= 1 AND e.bucket = 'ambiguous') AS amb
    FROM per_item p
    LEFT JOIN votes v ON v.comment_id = p.comment_id
    LEFT JOIN emotion_buckets e ON e.label = v.label
    GROUP BY p.comment_id, p.n, p.flagged
),
features AS (
    SELECT comment_id,
           CASE WHEN m > 1 THEN round(log2(m), 7) ELSE 0.0 END AS emotional_entropy,
           CASE WHEN pos + neg + amb = 0 THEN 0.0 ELSE abs(round(-(
               CASE WHEN pos > 0 THEN pos / (pos + neg + amb) * log2(pos / (pos + neg + amb)) ELSE 0 END +
               CASE WHEN neg > 0 THEN neg / (pos + neg + amb) * log2(neg / (pos + neg + amb)) ELSE 0 END +
               CASE WHEN amb > 0 THEN amb / (pos + neg + amb) * log2(amb / (pos + neg + amb)) ELSE 0 END
           ), 7)) END AS valence_mixing,
           m::BIGINT AS multi_label_count,
           flagged > 0 AS example_very_unclear,
           flagged::DOUBLE / n AS unclear_fraction,
           (m - u)::DOUBLE / 27 AS annotator_disagreement_score
    FROM counts
)
SELECT f.comment_id, g.subreddit, f.emotional_entropy, f.valence_mixing, f.multi_label_count,
       f.example_very_unclear, f.unclear_fraction, f.annotator_disagreement_score
FROM features f
JOIN (SELECT DISTINCT id AS comment_id, subreddit FROM ratings) g ON g.comment_id = f.comment_id
