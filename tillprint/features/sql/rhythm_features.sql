SELECT customer_id, cutoff_date, mean_gap_days, median_gap_days, gap_cv, overdue_ratio
FROM customer_features
WHERE split <> 'current'
