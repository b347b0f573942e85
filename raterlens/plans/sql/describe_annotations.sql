-- Summary statistics of text lengths, labels per row and raters per item.
SELECT 'char_len' AS measure, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT length(text)::DOUBLE AS v FROM ratings WHERE text IS NOT NULL) UNION ALL 
SELECT 'word_len' AS measure, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT len(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::DOUBLE AS v FROM ratings WHERE text IS NOT NULL) UNION ALL 
SELECT 'n_labels' AS measure, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT ((CASE WHEN admiration = 1 THEN 1 ELSE 0 END) + (CASE WHEN amusement = 1 THEN 1 ELSE 0 END) + (CASE WHEN anger = 1 THEN 1 ELSE 0 END) + (CASE WHEN annoyance = 1 THEN 1 ELSE 0 END) + (CASE WHEN approval = 1 THEN 1 ELSE 0 END) + (CASE WHEN caring = 1 THEN 1 ELSE 0 END) + (CASE WHEN confusion = 1 THEN 1 ELSE 0 END) + (CASE WHEN curiosity = 1 THEN 1 ELSE 0 END) + (CASE WHEN desire = 1 THEN 1 ELSE 0 END) + (CASE WHEN disappointment = 1 THEN 1 ELSE 0 END) + (CASE WHEN disapproval = 1 THEN 1 ELSE 0 END) + (CASE WHEN disgust = 1 THEN 1 ELSE 0 END) + (CASE WHEN embarrassment = 1 THEN 1 ELSE 0 END) + (CASE WHEN excitement = 1 THEN 1 ELSE 0 END) + (CASE WHEN fear = 1 THEN 1 ELSE 0 END) + (CASE WHEN gratitude = 1 THEN 1 ELSE 0 END) + (CASE WHEN grief = 1 THEN 1 ELSE 0 END) + (CASE WHEN joy = 1 THEN 1 ELSE 0 END) + (CASE WHEN love = 1 THEN 1 ELSE 0 END) + (CASE WHEN nervousness = 1 THEN 1 ELSE 0 END) + (CASE WHEN optimism = 1 THEN 1 ELSE 0 END) + (CASE WHEN pride = 1 THEN 1 ELSE 0 END) + (CASE WHEN realization = 1 THEN 1 ELSE 0 END) + (CASE WHEN relief = 1 THEN 1 ELSE 0 END) + (CASE WHEN remorse = 1 THEN 1 ELSE 0 END) + (CASE WHEN sadness = 1 THEN 1 ELSE 0 END) + (CASE WHEN surprise = 1 THEN 1 ELSE 0 END))::DOUBLE AS v FROM ratings) UNION ALL 
SELECT 'raters' AS measure, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT count(DISTINCT rater_id)::DOUBLE AS v FROM ratings GROUP BY id)
