-- Distinct holdout item ids of k = 3 and 4.
SELECT DISTINCT comment_id FROM holdout_truth WHERE k IN (3, 4)
