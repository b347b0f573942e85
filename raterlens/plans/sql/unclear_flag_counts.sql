-- Rows per value of the unclear flag, null included.
SELECT example_very_unclear, count(*)::BIGINT AS n FROM ratings GROUP BY example_very_unclear
