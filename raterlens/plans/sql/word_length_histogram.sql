-- Words per row's text in 50 equal-width bins.
WITH vals AS (SELECT len(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::DOUBLE AS v FROM ratings WHERE text IS NOT NULL),
edges AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
width AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 50 ELSE 1.0 END AS w FROM edges),
binned AS (
    SELECT least(floor((v - width.lo) / width.w)::INTEGER, 49) AS bin, count(*) AS n
    FROM vals, width GROUP BY 1
)
SELECT g.bin::INTEGER AS bin, width.lo + g.bin * width.w AS lower, width.lo + (g.bin + 1) * width.w AS upper,
       coalesce(b.n, 0)::BIGINT AS n
FROM range(50) AS g(bin) CROSS JOIN width LEFT JOIN binned b ON b.bin = g.bin
