-- Per group: mean, sample std, exact median, min and max of the six features, and the row count.
SELECT subreddit,
       avg(emotional_entropy::DOUBLE) AS emotional_entropy_mean,
       stddev_samp(emotional_entropy::DOUBLE) AS emotional_entropy_std,
       median(emotional_entropy::DOUBLE) AS emotional_entropy_median,
       min(emotional_entropy::DOUBLE) AS emotional_entropy_min,
       max(emotional_entropy::DOUBLE) AS emotional_entropy_max,
       avg(valence_mixing::DOUBLE) AS valence_mixing_mean,
       stddev_samp(valence_mixing::DOUBLE) AS valence_mixing_std,
       median(valence_mixing::DOUBLE) AS valence_mixing_median,
       min(valence_mixing::DOUBLE) AS valence_mixing_min,
       max(valence_mixing::DOUBLE) AS valence_mixing_max,
       avg(multi_label_count::DOUBLE) AS multi_label_count_mean,
       stddev_samp(multi_label_count::DOUBLE) AS multi_label_count_std,
       median(multi_label_count::DOUBLE) AS multi_label_count_median,
       min(multi_label_count::DOUBLE) AS multi_label_count_min,
       max(multi_label_count::DOUBLE) AS multi_label_count_max,
       avg(example_very_unclear::DOUBLE) AS example_very_unclear_mean,
       stddev_samp(example_very_unclear::DOUBLE) AS example_very_unclear_std,
       median(example_very_unclear::DOUBLE) AS example_very_unclear_median,
       min(example_very_unclear::DOUBLE) AS example_very_unclear_min,
       max(example_very_unclear::DOUBLE) AS example_very_unclear_max,
       avg(unclear_fraction::DOUBLE) AS unclear_fraction_mean,
       stddev_samp(unclear_fraction::DOUBLE) AS unclear_fraction_std,
       median(unclear_fraction::DOUBLE) AS unclear_fraction_median,
       min(unclear_fraction::DOUBLE) AS unclear_fraction_min,
       max(unclear_fraction::DOUBLE) AS unclear_fraction_max,
       avg(annotator_disagreement_score::DOUBLE) AS annotator_disagreement_score_mean,
       stddev_samp(annotator_disagreement_score::DOUBLE) AS annotator_disagreement_score_std,
       median(annotator_disagreement_score::DOUBLE) AS annotator_disagreement_score_median,
       min(annotator_disagreement_score::DOUBLE) AS annotator_disagreement_score_min,
       max(annotator_disagreement_score::DOUBLE) AS annotator_disagreement_score_max,
       count(*)::BIGINT AS comment_count
FROM {{item_features}}
WHERE subreddit IS NOT NULL
GROUP BY subreddit
