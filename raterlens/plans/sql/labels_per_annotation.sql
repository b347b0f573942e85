-- Per annotation row, the number of chosen emotions.
SELECT id AS comment_id, rater_id, ((CASE WHEN admiration = 1 THEN 1 ELSE 0 END) + (CASE WHEN amusement = 1 THEN 1 ELSE 0 END) + (CASE WHEN anger = 1 THEN 1 ELSE 0 END) + (CASE WHEN annoyance = 1 THEN 1 ELSE 0 END) + (CASE WHEN approval = 1 THEN 1 ELSE 0 END) + (CASE WHEN caring = 1 THEN 1 ELSE 0 END) + (CASE WHEN confusion = 1 THEN 1 ELSE 0 END) + (CASE WHEN curiosity = 1 THEN 1 ELSE 0 END) + (CASE WHEN desire = 1 THEN 1 ELSE 0 END) + (CASE WHEN disappointment = 1 THEN 1 ELSE 0 END) + (CASE WHEN disapproval = 1 THEN 1 ELSE 0 END) + (CASE WHEN disgust = 1 THEN 1 ELSE 0 END) + (CASE WHEN embarrassment = 1 THEN 1 ELSE 0 END) + (CASE WHEN excitement = 1 THEN 1 ELSE 0 END) + (CASE WHEN fear = 1 THEN 1 ELSE 0 END) + (CASE WHEN gratitude = 1 THEN 1 ELSE 0 END) + (CASE WHEN grief = 1 THEN 1 ELSE 0 END) + (CASE WHEN joy = 1 THEN 1 ELSE 0 END) + (CASE WHEN love = 1 THEN 1 ELSE 0 END) + (CASE WHEN nervousness = 1 THEN 1 ELSE 0 END) + (CASE WHEN optimism = 1 THEN 1 ELSE 0 END) + (CASE WHEN pride = 1 THEN 1 ELSE 0 END) + (CASE WHEN realization = 1 THEN 1 ELSE 0 END) + (CASE WHEN relief = 1 THEN 1 ELSE 0 END) + (CASE WHEN remorse = 1 THEN 1 ELSE 0 END) + (CASE WHEN sadness = 1 THEN 1 ELSE 0 END) + (CASE WHEN surprise = 1 THEN 1 ELSE 0 END))::BIGINT AS n_labels FROM ratings
