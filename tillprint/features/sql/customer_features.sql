-- All features of the active customers at every cutoff, today's included.
WITH spend AS (
    SELECT split, customer_id, cutoff_date,
           sum(sale)::DOUBLE AS total, sum(if(age <= 365, sale, 0))::DOUBLE AS last_year,
           sum(if(age <= 90, sale, 0))::DOUBLE AS last_quarter,
           sum(if(age BETWEEN 91 AND 180, sale, 0))::DOUBLE AS quarter_before,
           median(if(is_cancel, NULL, quantity::DOUBLE)) AS median_line_quantity,
           total / sum(if(is_cancel, NULL, quantity)) AS avg_unit_price_paid,
           count(DISTINCT if(is_cancel, NULL, stock_code)) AS products,
           count(DISTINCT if(is_cancel, invoice_no, NULL)) AS cancellations,
           sum(if(is_cancel, -line_amount, 0)) / total AS cancel_value_share
    FROM past_lines
    GROUP BY split, customer_id, cutoff_date
), pricing AS (
    SELECT split, customer_id, cutoff_date, sum(sale) / sum(quantity * usual) AS price_index,
           avg((purchase_no > 1)::INTEGER) AS repeat_sku_share
    FROM (
        SELECT *, median(unit_price::DOUBLE) OVER (PARTITION BY split, cutoff_date, stock_code) AS usual,
               rank() OVER (PARTITION BY split, cutoff_date, stock_code, customer_id
                            ORDER BY invoice_ts) AS purchase_no
        FROM past_lines WHERE NOT is_cancel
    )
    GROUP BY ALL
), mix AS (
    SELECT split, customer_id, cutoff_date, count(*) AS distinct_product_groups,
           sum(amount / total * ln(total / amount)) AS product_group_entropy,
           max(amount / total) AS top_group_share,
           max(if(product_group = 'seasonal_christmas', amount / total, 0)) AS christmas_share
    FROM (
        SELECT split, customer_id, cutoff_date, product_group, sum(sale)::DOUBLE AS amount
        FROM past_lines JOIN dim_product USING (stock_code) WHERE NOT is_cancel GROUP BY ALL
    )
    JOIN spend USING (split, customer_id, cutoff_date)
    GROUP BY ALL
), drift AS (
    SELECT split, customer_id, cutoff_date, count(amount) AS active_windows_12m,
           regr_slope(coalesce(amount, 0), window_no) * 12 / sum(amount) AS spend_slope_rel_12m
    FROM (SELECT *, unnest(range(12)) AS window_no FROM active_customer_orders)
    LEFT JOIN (
        SELECT split, customer_id, cutoff_date, (360 - age) // 30 AS window_no,
               sum(sale)::DOUBLE AS amount
        FROM past_lines WHERE age <= 360 GROUP BY ALL
    ) USING (split, customer_id, cutoff_date, window_no)
    GROUP BY ALL
)
SELECT split, customer_id, cutoff_date, country, recency_days, tenure_days, frequency_total,
       frequency_365d, frequency_90d, aov_365d, median_order_value, avg_products_per_order,
       median_units_per_order, morning_order_share, q4_spend_share,
       coalesce(total, 0) AS gross_spend_total, coalesce(last_year, 0) AS gross_spend_365d,
       coalesce(last_quarter, 0) AS gross_spend_90d, median_line_quantity, avg_unit_price_paid,
       coalesce(products, 0) AS distinct_products,
       coalesce(cancellations, 0) / frequency_total AS cancel_rate, cancel_value_share, price_index,
       distinct_product_groups, product_group_entropy, top_group_share, christmas_share,
       repeat_sku_share, list_avg(gaps) AS mean_gap_days, list_median(gaps) AS median_gap_days,
       list_stddev_samp(gaps) / mean_gap_days AS gap_cv,
       recency_days / median_gap_days AS overdue_ratio,
       ln((gross_spend_90d + 1) / (coalesce(quarter_before, 0) + 1)) AS spend_trend_90d_log_ratio,
       order_trend_90d, active_windows_12m, spend_slope_rel_12m, label_window_peak_share
FROM (
    SELECT *, [(ages[i + 1] - ages[i])::DOUBLE FOR i IN range(1, len(ages))] AS gaps
    FROM active_customer_orders
)
LEFT JOIN spend USING (split, customer_id, cutoff_date)
LEFT JOIN pricing USING (split, customer_id, cutoff_date)
LEFT JOIN mix USING (split, customer_id, cutoff_date)
LEFT JOIN drift USING (split, customer_id, cutoff_date)
LEFT JOIN dim_customer USING (customer_id)
