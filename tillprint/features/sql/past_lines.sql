-- Every line once for each cutoff that comes after it.
SELECT *, (cutoff_date - invoice_date)::INTEGER AS age, if(is_cancel, NULL, line_amount) AS sale
FROM fact_line
JOIN cutoff_dates ON invoice_date < cutoff_date
