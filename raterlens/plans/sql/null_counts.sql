-- Missing values per column of the raw table, plus the total.
WITH cols AS (
    SELECT column_name AS "column", (row_number() OVER ())::INTEGER AS column_pos, column_type FROM (DESCRIBE ratings)
),
counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ratings) ON COLUMNS(*) INTO NAME "column" VALUE n
),
nans AS (
    SELECT count(*) FILTER (WHERE isnan(created_utc)) AS created_utc FROM ratings
),
per_col AS (
    SELECT c."column", c.column_pos,
           (n.n + CASE WHEN c."column" = 'created_utc' THEN (SELECT created_utc FROM nans) ELSE 0 END)::BIGINT AS n_missing
    FROM cols c JOIN counts n ON n."column" = c."column"
)
SELECT * FROM per_col
UNION ALL SELECT '(total)', 0, sum(n_missing)::BIGINT FROM per_col
