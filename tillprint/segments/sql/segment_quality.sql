-- Compactness and separation of the assigned segments.
WITH spreads AS (
    SELECT segment_id, count(*) AS members, sum(squared) AS squares, avg(sqrt(squared)) AS radius
    FROM (
        SELECT segment_id, customer_id, sum((x - mean_scaled) ** 2) AS squared
        FROM point_coordinates
        JOIN segment_assignments USING (customer_id)
        JOIN segment_centroids USING (segment_id, feature)
        GROUP BY ALL
    )
    GROUP BY ALL
), located AS (
    SELECT * FROM spreads JOIN segment_centroids USING (segment_id)
), likeness AS (
    SELECT a.segment_id, (a.radius + b.radius) / sqrt(sum((a.mean_scaled - b.mean_scaled) ** 2)) AS alike
    FROM located a JOIN located b ON a.feature = b.feature AND a.segment_id <> b.segment_id
    GROUP BY a.segment_id, b.segment_id, a.radius, b.radius
)
SELECT sum(members)::BIGINT AS n_customers, count(*)::INTEGER AS k, sum(squares) AS within_ss,
       ((SELECT sum(total) FROM (SELECT var_pop(x) * count(*) AS total FROM point_coordinates GROUP BY feature))
        / nullif(within_ss, 0) - 1) * (n_customers - k) / nullif(k - 1, 0) AS calinski_harabasz,
       (SELECT avg(worst) FROM (SELECT max(alike) AS worst FROM likeness GROUP BY segment_id))
           AS davies_bouldin,
       min(members) / n_customers AS min_cluster_share
FROM spreads
