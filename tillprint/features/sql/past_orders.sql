-- Every order once for each cutoff that comes after it.
SELECT *, (cutoff_date - invoice_date)::INTEGER AS age
FROM customer_orders
JOIN cutoff_dates ON invoice_date < cutoff_date
