-- Annotation rows of holdout items.
SELECT id AS comment_id, rater_id, text, subreddit, example_very_unclear, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral
FROM ratings WHERE id IN (SELECT comment_id FROM holdout_truth WHERE k IN (3, 4))
