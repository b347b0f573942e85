-- Votes per indicator, ranked, with the top ten emotions marked.
WITH votes AS (
    UNPIVOT (SELECT count(*) FILTER (WHERE admiration = 1)::BIGINT AS admiration, count(*) FILTER (WHERE amusement = 1)::BIGINT AS amusement, count(*) FILTER (WHERE anger = 1)::BIGINT AS anger, count(*) FILTER (WHERE annoyance = 1)::BIGINT AS annoyance, count(*) FILTER (WHERE approval = 1)::BIGINT AS approval, count(*) FILTER (WHERE caring = 1)::BIGINT AS caring, count(*) FILTER (WHERE confusion = 1)::BIGINT AS confusion, count(*) FILTER (WHERE curiosity = 1)::BIGINT AS curiosity, count(*) FILTER (WHERE desire = 1)::BIGINT AS desire, count(*) FILTER (WHERE disappointment = 1)::BIGINT AS disappointment, count(*) FILTER (WHERE disapproval = 1)::BIGINT AS disapproval, count(*) FILTER (WHERE disgust = 1)::BIGINT AS disgust, count(*) FILTER (WHERE embarrassment = 1)::BIGINT AS embarrassment, count(*) FILTER (WHERE excitement = 1)::BIGINT AS excitement, count(*) FILTER (WHERE fear = 1)::BIGINT AS fear, count(*) FILTER (WHERE gratitude = 1)::BIGINT AS gratitude, count(*) FILTER (WHERE grief = 1)::BIGINT AS grief, count(*) FILTER (WHERE joy = 1)::BIGINT AS joy, count(*) FILTER (WHERE love = 1)::BIGINT AS love, count(*) FILTER (WHERE nervousness = 1)::BIGINT AS nervousness, count(*) FILTER (WHERE optimism = 1)::BIGINT AS optimism, count(*) FILTER (WHERE pride = 1)::BIGINT AS pride, count(*) FILTER (WHERE realization = 1)::BIGINT AS realization, count(*) FILTER (WHERE relief = 1)::BIGINT AS relief, count(*) FILTER (WHERE remorse = 1)::BIGINT AS remorse, count(*) FILTER (WHERE sadness = 1)::BIGINT AS sadness, count(*) FILTER (WHERE surprise = 1)::BIGINT AS surprise, count(*) FILTER (WHERE neutral = 1)::BIGINT AS neutral FROM ratings)
    ON admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral INTO NAME label VALUE votes
)
SELECT label, votes, row_number() OVER (ORDER BY votes DESC, label)::INTEGER AS rank,
       label <> 'neutral' AND label IN (
           SELECT label FROM votes WHERE label <> 'neutral' ORDER BY votes DESC, label LIMIT 10
       ) AS top10_emotions
FROM votes
