-- Customers and lifetime revenue by lapse status.
SELECT *, 100 * customers / sum(customers) OVER () AS pct_customers,
       100 * lifetime_revenue::DOUBLE / nullif(sum(lifetime_revenue) OVER (), 0) AS pct_revenue,
       status IN ('lapsed', 'at_risk') AS is_target
FROM (
    SELECT status, count(*) AS customers,
           sum(lifetime_net_revenue)::DECIMAL(28, 3) AS lifetime_revenue
    FROM lapsed_customers GROUP BY ALL
)
