-- Items per number of distinct raters.
SELECT raters, count(*)::BIGINT AS n_items FROM (SELECT count(DISTINCT rater_id)::BIGINT AS raters FROM ratings GROUP BY id) GROUP BY raters
