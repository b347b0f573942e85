-- Caption of each holdout item: id, em dash and the first 80 characters.
SELECT comment_id,
       CASE WHEN text IS NULL THEN NULL
            ELSE comment_id || ' — ' || substr(text, 1, 80) || CASE WHEN length(text) > 80 THEN '...' ELSE '' END END AS caption
FROM (SELECT * FROM {{annotator_slots}} WHERE comment_id IN (SELECT comment_id FROM holdout_truth WHERE k IN (3, 4)))
