-- Per item: first row's text and group and the first three label strings.
WITH rows AS (
    SELECT id AS comment_id, rater_id, text, subreddit, CASE WHEN concat_ws(', ', CASE WHEN admiration = 1 THEN 'admiration' END, CASE WHEN amusement = 1 THEN 'amusement' END, CASE WHEN anger = 1 THEN 'anger' END, CASE WHEN annoyance = 1 THEN 'annoyance' END, CASE WHEN approval = 1 THEN 'approval' END, CASE WHEN caring = 1 THEN 'caring' END, CASE WHEN confusion = 1 THEN 'confusion' END, CASE WHEN curiosity = 1 THEN 'curiosity' END, CASE WHEN desire = 1 THEN 'desire' END, CASE WHEN disappointment = 1 THEN 'disappointment' END, CASE WHEN disapproval = 1 THEN 'disapproval' END, CASE WHEN disgust = 1 THEN 'disgust' END, CASE WHEN embarrassment = 1 THEN 'embarrassment' END, CASE WHEN excitement = 1 THEN 'excitement' END, CASE WHEN fear = 1 THEN 'fear' END, CASE WHEN gratitude = 1 THEN 'gratitude' END, CASE WHEN grief = 1 THEN 'grief' END, CASE WHEN joy = 1 THEN 'joy' END, CASE WHEN love = 1 THEN 'love' END, CASE WHEN nervousness = 1 THEN 'nervousness' END, CASE WHEN optimism = 1 THEN 'optimism' END, CASE WHEN pride = 1 THEN 'pride' END, CASE WHEN realization = 1 THEN 'realization' END, CASE WHEN relief = 1 THEN 'relief' END, CASE WHEN remorse = 1 THEN 'remorse' END, CASE WHEN sadness = 1 THEN 'sadness' END, CASE WHEN surprise = 1 THEN 'surprise' END) = '' THEN '(none)' ELSE concat_ws(', ', CASE WHEN admiration = 1 THEN 'admiration' END, CASE WHEN amusement = 1 THEN 'amusement' END, CASE WHEN anger = 1 THEN 'anger' END, CASE WHEN annoyance = 1 THEN 'annoyance' END, CASE WHEN approval = 1 THEN 'approval' END, CASE WHEN caring = 1 THEN 'caring' END, CASE WHEN confusion = 1 THEN 'confusion' END, CASE WHEN curiosity = 1 THEN 'curiosity' END, CASE WHEN desire = 1 THEN 'desire' END, CASE WHEN disappointment = 1 THEN 'disappointment' END, CASE WHEN disapproval = 1 THEN 'disapproval' END, CASE WHEN disgust = 1 THEN 'disgust' END, CASE WHEN embarrassment = 1 THEN 'embarrassment' END, CASE WHEN excitement = 1 THEN 'excitement' END, CASE WHEN fear = 1 THEN 'fear' END, CASE WHEN gratitude = 1 THEN 'gratitude' END, CASE WHEN grief = 1 THEN 'grief' END, CASE WHEN joy = 1 THEN 'joy' END, CASE WHEN love = 1 THEN 'love' END, CASE WHEN nervousness = 1 THEN 'nervousness' END, CASE WHEN optimism = 1 THEN 'optimism' END, CASE WHEN pride = 1 THEN 'pride' END, CASE WHEN realization = 1 THEN 'realization' END, CASE WHEN relief = 1 THEN 'relief' END, CASE WHEN remorse = 1 THEN 'remorse' END, CASE WHEN sadness = 1 THEN 'sadness' END, CASE WHEN surprise = 1 THEN 'surprise' END) END AS emotions FROM ratings
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY rater_id ASC NULLS LAST,
           emotions ASC NULLS LAST, text ASC NULLS LAST, subreddit ASC NULLS LAST) AS slot
    FROM rows
)
SELECT comment_id,
       max(CASE WHEN slot = 1 THEN text END) AS text,
       max(CASE WHEN slot = 1 THEN subreddit END) AS subreddit,
       coalesce(max(CASE WHEN slot = 1 THEN emotions END), '') AS annotator_1_emotions,
       coalesce(max(CASE WHEN slot = 2 THEN emotions END), '') AS annotator_2_emotions,
       coalesce(max(CASE WHEN slot = 3 THEN emotions END), '') AS annotator_3_emotions
FROM ranked GROUP BY comment_id
