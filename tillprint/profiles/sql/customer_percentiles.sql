-- Each active customer's standing among the others.
SELECT customer_id,
       (rank() OVER (ORDER BY round(gross_spend_365d, 9)) - 1) / others AS pct_spend_365d,
       (rank() OVER (ORDER BY frequency_365d) - 1) / others AS pct_frequency_365d,
       (rank() OVER (ORDER BY round(aov_365d, 9)) - 1) / others AS pct_aov_365d,
       (rank() OVER (ORDER BY distinct_products) - 1) / others AS pct_distinct_products,
       (rank() OVER (ORDER BY active_windows_12m) - 1) / others AS pct_active_windows_12m,
       (rank() OVER (ORDER BY -recency_days) - 1) / others AS pct_recency
FROM (SELECT *, greatest(count(*) OVER () - 1, 1) AS others FROM current_snapshot)
