-- The k with the highest unscaled silhouette; the smallest k wins ties.
SELECT k, silhouette_raw FROM {{rescore_clusterings}}
WHERE silhouette_raw IS NOT NULL
ORDER BY silhouette_raw DESC, k ASC
LIMIT 1
