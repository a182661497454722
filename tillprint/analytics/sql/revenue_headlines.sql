-- Concentration, cancellations and the peak month.
SELECT (SELECT max(pct_of_customer_revenue) FROM top_customers WHERE revenue_rank = 1)
           AS top_customer_pct,
       (SELECT sum(pct_of_customer_revenue) FROM top_customers) AS top_ten_pct,
       (SELECT 100 * sum(cancelled_value)::DOUBLE / nullif(sum(gross_sales), 0)
        FROM monthly_revenue) AS cancelled_pct_of_gross,
       first(month ORDER BY net_revenue DESC, month) AS peak_month,
       max(net_revenue) AS peak_net_revenue,
       first(active_customers ORDER BY net_revenue DESC, month) AS peak_active_customers
FROM monthly_revenue
WHERE NOT is_partial_month
