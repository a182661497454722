-- The mean coordinates of each segment's members.
SELECT segment_id, feature, avg(x) AS mean_scaled
FROM point_coordinates
JOIN segment_assignments USING (customer_id)
GROUP BY ALL
