-- The training purchase rate by decile of three features.
SELECT feature, decile, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       100 * avg(purchased_in_horizon) AS positive_rate_pct
FROM (
    SELECT *, greatest(1, ceil(
               10 * (row_number() OVER (peers ORDER BY round(value, 9), cutoff_date, customer_id) - 1)
               / nullif(count(*) OVER peers - 1, 0)))::INTEGER AS decile
    FROM feature_values
    JOIN purchase_labels USING (customer_id, cutoff_date)
    WHERE split = 'train' AND value IS NOT NULL
      AND feature IN ('recency_days', 'frequency_365d', 'repeat_sku_share')
    WINDOW peers AS (PARTITION BY feature)
)
GROUP BY ALL
