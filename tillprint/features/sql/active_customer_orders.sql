-- The active customers of each cutoff, with what their orders say about them.
SELECT split, customer_id, cutoff_date, label_window_peak_share,
       min(age) AS recency_days, max(age) AS tenure_days, count(*) AS frequency_total,
       count(if(age <= 365, 1, NULL)) AS frequency_365d,
       count(if(age <= 90, 1, NULL)) AS frequency_90d,
       avg(if(age <= 365, invoice_amount, NULL)) AS aov_365d,
       median(invoice_amount::DOUBLE) AS median_order_value,
       avg(n_products) AS avg_products_per_order,
       median(total_quantity::DOUBLE) AS median_units_per_order,
       avg((hour(invoice_ts) < 12)::INTEGER) AS morning_order_share,
       sum(if(quarter(invoice_date) = 4, invoice_amount, 0)) / sum(invoice_amount)::DOUBLE
           AS q4_spend_share,
       2 * frequency_90d - count(if(age <= 180, 1, NULL)) AS order_trend_90d,
       list(DISTINCT age ORDER BY age) AS ages
FROM past_orders
GROUP BY split, customer_id, cutoff_date, label_window_peak_share
HAVING min(age) <= 365
