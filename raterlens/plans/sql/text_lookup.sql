-- Rater slots of the holdout items.
SELECT * FROM (SELECT * FROM {{annotator_slots}} WHERE comment_id IN (SELECT comment_id FROM holdout_truth WHERE k IN (3, 4)))
