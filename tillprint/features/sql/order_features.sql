SELECT customer_id, cutoff_date, recency_days, tenure_days, frequency_total, frequency_365d,
       frequency_90d, aov_365d, median_order_value, avg_products_per_order, median_units_per_order,
       morning_order_share, q4_spend_share
FROM active_customer_orders
WHERE split <> 'current'
