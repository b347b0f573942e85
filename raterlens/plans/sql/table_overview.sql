-- Shape and column names of the raw table and of the item features.
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings)::BIGINT AS n_rows,
       (SELECT count(*) FROM (DESCRIBE ratings))::INTEGER AS n_columns,
       (SELECT list(column_name) FROM (DESCRIBE ratings)) AS columns
UNION ALL
SELECT 'item_features', (SELECT count(*) FROM {{item_features}})::BIGINT, 8,
       ['comment_id', 'subreddit', 'emotional_entropy', 'valence_mixing', 'multi_label_count',
        'example_very_unclear', 'unclear_fraction', 'annotator_disagreement_score']
