-- Each percentile in words, under the name of its feature.
SELECT customer_id, feature,
       CASE WHEN points < 0.5 AND feature = 'recency_days' THEN 'among the least recent active customers (tied)'
            WHEN points < 0.5 THEN 'in the lowest group of active customers (tied)'
            ELSE format('{} than {}% of active customers', if(feature = 'recency_days', 'more recent', 'higher'),
                        round_even(points, 0)::BIGINT) END AS context
FROM (
    SELECT customer_id,
           unnest(['gross_spend_365d', 'frequency_365d', 'aov_365d', 'distinct_products',
                   'active_windows_12m', 'recency_days']) AS feature,
           round(1e9 * unnest([pct_spend_365d, pct_frequency_365d, pct_aov_365d, pct_distinct_products,
                               pct_active_windows_12m, pct_recency])) / 1e7 AS points
    FROM customer_percentiles
)
