-- Each stored prediction flagged right or wrong.
WITH pairs AS (
    SELECT p.k, p.model, p.comment_id, t.cluster AS actual, p.cluster AS predicted
    FROM holdout_predictions p JOIN holdout_truth t ON t.k = p.k AND t.comment_id = p.comment_id
)
SELECT k, model, comment_id, actual, predicted, predicted = actual AS correct FROM pairs
