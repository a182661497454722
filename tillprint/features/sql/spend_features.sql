SELECT customer_id, cutoff_date, gross_spend_total, gross_spend_365d, gross_spend_90d,
       median_line_quantity, avg_unit_price_paid, distinct_products, cancel_rate, cancel_value_share
FROM customer_features
WHERE split <> 'current'
