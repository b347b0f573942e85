-- Complete group vectors scaled to zero mean and unit population variance.
WITH vectors AS (SELECT subreddit, emotional_entropy_mean, emotional_entropy_std, emotional_entropy_median, emotional_entropy_min, emotional_entropy_max, valence_mixing_mean, valence_mixing_std, valence_mixing_median, valence_mixing_min, valence_mixing_max, multi_label_count_mean, multi_label_count_std, multi_label_count_median, multi_label_count_min, multi_label_count_max, example_very_unclear_mean, example_very_unclear_std, example_very_unclear_median, example_very_unclear_min, example_very_unclear_max, unclear_fraction_mean, unclear_fraction_std, unclear_fraction_median, unclear_fraction_min, unclear_fraction_max, annotator_disagreement_score_mean, annotator_disagreement_score_std, annotator_disagreement_score_median, annotator_disagreement_score_min, annotator_disagreement_score_max FROM {{group_vectors}} WHERE emotional_entropy_mean IS NOT NULL AND NOT isnan(emotional_entropy_mean) AND emotional_entropy_std IS NOT NULL AND NOT isnan(emotional_entropy_std) AND emotional_entropy_median IS NOT NULL AND NOT isnan(emotional_entropy_median) AND emotional_entropy_min IS NOT NULL AND NOT isnan(emotional_entropy_min) AND emotional_entropy_max IS NOT NULL AND NOT isnan(emotional_entropy_max) AND valence_mixing_mean IS NOT NULL AND NOT isnan(valence_mixing_mean) AND valence_mixing_std IS NOT NULL AND NOT isnan(valence_mixing_std) AND valence_mixing_median IS NOT NULL AND NOT isnan(valence_mixing_median) AND valence_mixing_min IS NOT NULL AND NOT isnan(valence_mixing_min) AND valence_mixing_max IS NOT NULL AND NOT isnan(valence_mixing_max) AND multi_label_count_mean IS NOT NULL AND NOT isnan(multi_label_count_mean) AND multi_label_count_std IS NOT NULL AND NOT isnan(multi_label_count_std) AND multi_label_count_median IS NOT NULL AND NOT isnan(multi_label_count_median) AND multi_label_count_min IS NOT NULL AND NOT isnan(multi_label_count_min) AND multi_label_count_max IS NOT NULL AND NOT isnan(multi_label_count_max) AND example_very_unclear_mean IS NOT NULL AND NOT isnan(example_very_unclear_mean) AND example_very_unclear_std IS NOT NULL AND NOT isnan(example_very_unclear_std) AND example_very_unclear_median IS NOT NULL AND NOT isnan(example_very_unclear_median) AND example_very_unclear_min IS NOT NULL AND NOT isnan(example_very_unclear_min) AND example_very_unclear_max IS NOT NULL AND NOT isnan(example_very_unclear_max) AND unclear_fraction_mean IS NOT NULL AND NOT isnan(unclear_fraction_mean) AND unclear_fraction_std IS NOT NULL AND NOT isnan(unclear_fraction_std) AND unclear_fraction_median IS NOT NULL AND NOT isnan(unclear_fraction_median) AND unclear_fraction_min IS NOT NULL AND NOT isnan(unclear_fraction_min) AND unclear_fraction_max IS NOT NULL AND NOT isnan(unclear_fraction_max) AND annotator_disagreement_score_mean IS NOT NULL AND NOT isnan(annotator_disagreement_score_mean) AND annotator_disagreement_score_std IS NOT NULL AND NOT isnan(annotator_disagreement_score_std) AND annotator_disagreement_score_median IS NOT NULL AND NOT isnan(annotator_disagreement_score_median) AND annotator_disagreement_score_min IS NOT NULL AND NOT isnan(annotator_disagreement_score_min) AND annotator_disagreement_score_max IS NOT NULL AND NOT isnan(annotator_disagreement_score_max)),
long AS (UNPIVOT vectors ON emotional_entropy_mean, emotional_entropy_std, emotional_entropy_median, emotional_entropy_min, emotional_entropy_max, valence_mixing_mean, valence_mixing_std, valence_mixing_median, valence_mixing_min, valence_mixing_max, multi_label_count_mean, multi_label_count_std, multi_label_count_median, multi_label_count_min, multi_label_count_max, example_very_unclear_mean, example_very_unclear_std, example_very_unclear_median, example_very_unclear_min, example_very_unclear_max, unclear_fraction_mean, unclear_fraction_std, unclear_fraction_median, unclear_fraction_min, unclear_fraction_max, annotator_disagreement_score_mean, annotator_disagreement_score_std, annotator_disagreement_score_median, annotator_disagreement_score_min, annotator_disagreement_score_max INTO NAME name VALUE x),
stats AS (
    SELECT name, avg(x) AS mu, stddev_pop(x) AS sd, min(x) = max(x) AS constant FROM long GROUP BY name
),
scaled AS (
    SELECT l.subreddit, l.name,
           CASE WHEN s.constant THEN 0.0 ELSE (l.x - s.mu) / s.sd END AS x
    FROM long l JOIN stats s ON s.name = l.name
)
SELECT subreddit, max(CASE WHEN name = 'emotional_entropy_mean' THEN x END) AS emotional_entropy_mean, max(CASE WHEN name = 'emotional_entropy_std' THEN x END) AS emotional_entropy_std, max(CASE WHEN name = 'emotional_entropy_median' THEN x END) AS emotional_entropy_median, max(CASE WHEN name = 'emotional_entropy_min' THEN x END) AS emotional_entropy_min, max(CASE WHEN name = 'emotional_entropy_max' THEN x END) AS emotional_entropy_max, max(CASE WHEN name = 'valence_mixing_mean' THEN x END) AS valence_mixing_mean, max(CASE WHEN name = 'valence_mixing_std' THEN x END) AS valence_mixing_std, max(CASE WHEN name = 'valence_mixing_median' THEN x END) AS valence_mixing_median, max(CASE WHEN name = 'valence_mixing_min' THEN x END) AS valence_mixing_min, max(CASE WHEN name = 'valence_mixing_max' THEN x END) AS valence_mixing_max, max(CASE WHEN name = 'multi_label_count_mean' THEN x END) AS multi_label_count_mean, max(CASE WHEN name = 'multi_label_count_std' THEN x END) AS multi_label_count_std, max(CASE WHEN name = 'multi_label_count_median' THEN x END) AS multi_label_count_median, max(CASE WHEN name = 'multi_label_count_min' THEN x END) AS multi_label_count_min, max(CASE WHEN name = 'multi_label_count_max' THEN x END) AS multi_label_count_max, max(CASE WHEN name = 'example_very_unclear_mean' THEN x END) AS example_very_unclear_mean, max(CASE WHEN name = 'example_very_unclear_std' THEN x END) AS example_very_unclear_std, max(CASE WHEN name = 'example_very_unclear_median' THEN x END) AS example_very_unclear_median, max(CASE WHEN name = 'example_very_unclear_min' THEN x END) AS example_very_unclear_min, max(CASE WHEN name = 'example_very_unclear_max' THEN x END) AS example_very_unclear_max, max(CASE WHEN name = 'unclear_fraction_mean' THEN x END) AS unclear_fraction_mean, max(CASE WHEN name = 'unclear_fraction_std' THEN x END) AS unclear_fraction_std, max(CASE WHEN name = 'unclear_fraction_median' THEN x END) AS unclear_fraction_median, max(CASE WHEN name = 'unclear_fraction_min' THEN x END) AS unclear_fraction_min, max(CASE WHEN name = 'unclear_fraction_max' THEN x END) AS unclear_fraction_max, max(CASE WHEN name = 'annotator_disagreement_score_mean' THEN x END) AS annotator_disagreement_score_mean, max(CASE WHEN name = 'annotator_disagreement_score_std' THEN x END) AS annotator_disagreement_score_std, max(CASE WHEN name = 'annotator_disagreement_score_median' THEN x END) AS annotator_disagreement_score_median, max(CASE WHEN name = 'annotator_disagreement_score_min' THEN x END) AS annotator_disagreement_score_min, max(CASE WHEN name = 'annotator_disagreement_score_max' THEN x END) AS annotator_disagreement_score_max
FROM scaled GROUP BY subreddit
