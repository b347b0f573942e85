-- Macro precision, recall and F1 against chance 1/k and the majority share.
WITH pairs AS (
    SELECT p.k, p.model, p.comment_id, t.cluster AS actual, p.cluster AS predicted
    FROM holdout_predictions p JOIN holdout_truth t ON t.k = p.k AND t.comment_id = p.comment_id
),
classes AS (
    SELECT DISTINCT k, model, actual AS cls FROM pairs UNION SELECT DISTINCT k, model, predicted FROM pairs
),
per_class AS (
    SELECT c.k, c.model, c.cls,
           count(*) FILTER (WHERE p.actual = c.cls) AS support,
           count(*) FILTER (WHERE p.predicted = c.cls) AS pred_n,
           count(*) FILTER (WHERE p.actual = c.cls AND p.predicted = c.cls) AS tp
    FROM classes c JOIN pairs p ON p.k = c.k AND p.model = c.model
    GROUP BY c.k, c.model, c.cls
),
prf AS (
    SELECT *, CASE WHEN pred_n = 0 THEN 0.0 ELSE tp::DOUBLE / pred_n END AS p,
              CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END AS r
    FROM per_class
),
prf1 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM prf),
metrics AS (
    SELECT k, model, sum(support)::BIGINT AS n,
           sum(tp)::DOUBLE / sum(support) AS accuracy,
           avg(p) AS macro_precision, avg(r) AS macro_recall, avg(f1) AS macro_f1,
           sum(p * support) / sum(support) AS weighted_precision,
           sum(r * support) / sum(support) AS weighted_recall,
           sum(f1 * support) / sum(support) AS weighted_f1
    FROM prf1 GROUP BY k, model
),
long AS (UNPIVOT (SELECT k, model, macro_precision, macro_recall, macro_f1 FROM metrics) ON macro_precision, macro_recall, macro_f1 INTO NAME metric VALUE value),
majority AS (
    SELECT k, max(c)::DOUBLE / sum(c) AS majority_share FROM (SELECT k, cluster, count(*) AS c FROM holdout_truth GROUP BY k, cluster) GROUP BY k
)
SELECT l.k, l.model, l.metric, l.value, 1.0 / l.k AS chance, l.value / (1.0 / l.k) - 1 AS lift, m.majority_share
FROM long l LEFT JOIN majority m ON m.k = l.k
