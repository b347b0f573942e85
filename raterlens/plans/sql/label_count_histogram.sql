-- Labels per row in 10 equal-width bins.
WITH vals AS (SELECT ((CASE WHEN admiration = 1 THEN 1 ELSE 0 END) + (CASE WHEN amusement = 1 THEN 1 ELSE 0 END) + (CASE WHEN anger = 1 THEN 1 ELSE 0 END) + (CASE WHEN annoyance = 1 THEN 1 ELSE 0 END) + (CASE WHEN approval = 1 THEN 1 ELSE 0 END) + (CASE WHEN caring = 1 THEN 1 ELSE 0 END) + (CASE WHEN confusion = 1 THEN 1 ELSE 0 END) + (CASE WHEN curiosity = 1 THEN 1 ELSE 0 END) + (CASE WHEN desire = 1 THEN 1 ELSE 0 END) + (CASE WHEN disappointment = 1 THEN 1 ELSE 0 END) + (CASE WHEN disapproval = 1 THEN 1 ELSE 0 END) + (CASE WHEN disgust = 1 THEN 1 ELSE 0 END) + (CASE WHEN embarrassment = 1 THEN 1 ELSE 0 END) + (CASE WHEN excitement = 1 THEN 1 ELSE 0 END) + (CASE WHEN fear = 1 THEN 1 ELSE 0 END) + (CASE WHEN gratitude = 1 THEN 1 ELSE 0 END) + (CASE WHEN grief = 1 THEN 1 ELSE 0 END) + (CASE WHEN joy = 1 THEN 1 ELSE 0 END) + (CASE WHEN love = 1 THEN 1 ELSE 0 END) + (CASE WHEN nervousness = 1 THEN 1 ELSE 0 END) + (CASE WHEN optimism = 1 THEN 1 ELSE 0 END) + (CASE WHEN pride = 1 THEN 1 ELSE 0 END) + (CASE WHEN realization = 1 THEN 1 ELSE 0 END) + (CASE WHEN relief = 1 THEN 1 ELSE 0 END) + (CASE WHEN remorse = 1 THEN 1 ELSE 0 END) + (CASE WHEN sadness = 1 THEN 1 ELSE 0 END) + (CASE WHEN surprise = 1 THEN 1 ELSE 0 END))::DOUBLE AS v FROM ratings),
edges AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
width AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 10 ELSE 1.0 END AS w FROM edges),
binned AS (
    SELECT least(floor((v - width.lo) / width.w)::INTEGER, 9) AS bin, count(*) AS n
    FROM vals, width GROUP BY 1
)
SELECT g.bin::INTEGER AS bin, width.lo + g.bin * width.w AS lower, width.lo + (g.bin + 1) * width.w AS upper,
       coalesce(b.n, 0)::BIGINT AS n
FROM range(10) AS g(bin) CROSS JOIN width LEFT JOIN binned b ON b.bin = g.bin
