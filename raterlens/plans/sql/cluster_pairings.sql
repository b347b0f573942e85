-- Clusters matched by mutual largest overlap; unmatched ones paired with null.
WITH flows AS ({{cluster_flows}}),
best_to AS (
    SELECT from_cluster, to_cluster, row_number() OVER (PARTITION BY from_cluster ORDER BY n_groups DESC, to_cluster) AS r FROM flows
),
best_from AS (
    SELECT from_cluster, to_cluster, row_number() OVER (PARTITION BY to_cluster ORDER BY n_groups DESC, from_cluster) AS r FROM flows
),
pairs AS (
    SELECT a.from_cluster, a.to_cluster FROM best_to a
    JOIN best_from b ON a.from_cluster = b.from_cluster AND a.to_cluster = b.to_cluster
    WHERE a.r = 1 AND b.r = 1
)
SELECT from_cluster, to_cluster FROM pairs
UNION ALL
SELECT DISTINCT from_cluster, NULL::INTEGER FROM flows WHERE from_cluster NOT IN (SELECT from_cluster FROM pairs)
UNION ALL
SELECT DISTINCT NULL::INTEGER, to_cluster FROM flows WHERE to_cluster NOT IN (SELECT to_cluster FROM pairs)
