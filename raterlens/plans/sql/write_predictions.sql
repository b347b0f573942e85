-- Truth and predictions in one table keyed by (k, model, item).
SELECT k, model, comment_id, cluster FROM holdout_predictions
UNION ALL
SELECT k, 'truth', comment_id, cluster FROM holdout_truth
