-- Holdout items with features, truth, text, rater labels and each model's prediction.
WITH labelled AS (
SELECT ks.k, f.comment_id, f.subreddit, f.emotional_entropy, f.valence_mixing, f.multi_label_count,
       f.example_very_unclear, f.unclear_fraction, f.annotator_disagreement_score, g.cluster
FROM {{item_features}} f
CROSS JOIN (SELECT UNNEST([3, 4]) AS k) ks
LEFT JOIN group_clusters g ON g.k = ks.k AND g.subreddit = f.subreddit
),
lookup AS (SELECT * FROM {{annotator_slots}} WHERE comment_id IN (SELECT comment_id FROM holdout_truth WHERE k IN (3, 4))),
wide AS (
    SELECT k, comment_id,
           max(CASE WHEN model = 'logistic_regression' THEN cluster END) AS pred_logistic_regression,
           max(CASE WHEN model = 'random_forest' THEN cluster END) AS pred_random_forest,
           max(CASE WHEN model = 'xgboost' THEN cluster END) AS pred_xgboost,
           max(CASE WHEN model = 'lightgbm' THEN cluster END) AS pred_lightgbm
    FROM holdout_predictions GROUP BY k, comment_id
)
SELECT l.*, t.text, t.annotator_1_emotions, t.annotator_2_emotions, t.annotator_3_emotions,
       w.pred_logistic_regression, w.pred_random_forest, w.pred_xgboost, w.pred_lightgbm
FROM labelled l JOIN lookup t ON t.comment_id = l.comment_id
JOIN wide w ON w.k = l.k AND w.comment_id = l.comment_id
WHERE w.pred_logistic_regression IS NOT NULL AND w.pred_random_forest IS NOT NULL
  AND w.pred_xgboost IS NOT NULL AND w.pred_lightgbm IS NOT NULL
