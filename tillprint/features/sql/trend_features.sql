SELECT customer_id, cutoff_date, spend_trend_90d_log_ratio, order_trend_90d, active_windows_12m,
       spend_slope_rel_12m
FROM customer_features
WHERE split <> 'current'
