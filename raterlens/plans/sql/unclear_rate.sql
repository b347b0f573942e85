-- Percentage of rows flagged very unclear.
SELECT 100.0 * count(*) FILTER (WHERE example_very_unclear) / nullif(count(example_very_unclear), 0) AS unclear_pct FROM ratings
