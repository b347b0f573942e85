-- Per item: labels chosen by any row, unclear flag and flagged share.
SELECT DISTINCT comment_id, multi_label_count, example_very_unclear, unclear_fraction FROM {{item_features}}
