-- The mean contribution of each family in each segment.
SELECT segment_name, family, count(*) AS n_customers, avg(contribution_logodds) AS avg_contribution
FROM driver_families
JOIN segment_assignments USING (customer_id)
GROUP BY ALL
