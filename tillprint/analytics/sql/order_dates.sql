-- The dates of each customer's orders, in sequence.
SELECT customer_id, list(invoice_date ORDER BY invoice_ts) AS days
FROM customer_orders
GROUP BY customer_id
