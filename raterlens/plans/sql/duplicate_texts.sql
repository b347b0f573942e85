-- The five most repeated texts.
SELECT row_number() OVER (ORDER BY n DESC, text)::INTEGER AS rank, text, n
FROM (SELECT text, count(*)::BIGINT AS n FROM ratings WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1)
ORDER BY n DESC, text LIMIT 5
