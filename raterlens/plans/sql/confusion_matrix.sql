-- Actual x predicted counts over every pair of classes, zeros kept.
WITH pairs AS (
    SELECT p.k, p.model, p.comment_id, t.cluster AS actual, p.cluster AS predicted
    FROM holdout_predictions p JOIN holdout_truth t ON t.k = p.k AND t.comment_id = p.comment_id
),
classes AS (SELECT DISTINCT k, model, actual AS cls FROM pairs UNION SELECT DISTINCT k, model, predicted FROM pairs),
grid AS (SELECT a.k, a.model, a.cls AS actual, b.cls AS predicted FROM classes a JOIN classes b ON a.k = b.k AND a.model = b.model)
SELECT g.k, g.model, g.actual, g.predicted,
       (SELECT count(*) FROM pairs p WHERE p.k = g.k AND p.model = g.model AND p.actual = g.actual AND p.predicted = g.predicted)::BIGINT AS n
FROM grid g
