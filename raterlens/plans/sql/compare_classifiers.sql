-- McNemar's test for each pair of models, with the largest cluster as one more model.
WITH common AS (
    SELECT k, cluster AS c, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, cluster) AS place FROM holdout_truth GROUP BY k, cluster
),
everything AS (
    SELECT k, model, comment_id, cluster FROM holdout_predictions
    UNION ALL SELECT k, 'majority_class', comment_id, c FROM holdout_truth JOIN common USING (k) WHERE place = 1
),
judged AS (
    SELECT e.k, e.comment_id, e.model, e.cluster = t.cluster AS good
    FROM everything e JOIN holdout_truth t ON t.k = e.k AND t.comment_id = e.comment_id
),
pairs AS (
    SELECT a.k, a.model AS model_a, b.model AS model_b, count(*) AS n,
        count(*) FILTER (a.good AND NOT b.good) AS only_a, count(*) FILTER (b.good AND NOT a.good) AS only_b
    FROM judged a JOIN judged b ON a.k = b.k AND a.comment_id = b.comment_id AND a.model < b.model
    GROUP BY ALL
),
tested AS (SELECT *, CASE WHEN only_a + only_b = 0 THEN 0 ELSE (only_a - only_b) ** 2 / (only_a + only_b) END AS statistic FROM pairs)
SELECT *, CASE WHEN statistic > 3.841459 THEN CASE WHEN only_a > only_b THEN model_a ELSE model_b END END AS better FROM tested
