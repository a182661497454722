-- When and how often each identified customer bought, and for how much.
SELECT customer_id,
       min(if(is_cancel, NULL, invoice_ts)) AS first_purchase_ts,
       max(if(is_cancel, NULL, invoice_ts)) AS last_purchase_ts,
       count(DISTINCT if(is_cancel, NULL, invoice_no)) AS n_purchase_invoices,
       count(DISTINCT if(is_cancel, invoice_no, NULL)) AS n_cancel_invoices,
       sum(line_amount)::DECIMAL(28, 3) AS net_revenue
FROM fact_line
WHERE customer_id IS NOT NULL
GROUP BY customer_id
