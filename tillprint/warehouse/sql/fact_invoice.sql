-- One row per invoice.
SELECT invoice_no, max(customer_id) AS customer_id, min(invoice_ts) AS invoice_ts,
       min(invoice_date) AS invoice_date, max(is_cancel) AS is_cancel, count(*) AS n_lines,
       count(DISTINCT stock_code) AS n_products, sum(quantity)::BIGINT AS total_quantity,
       sum(line_amount)::DECIMAL(28, 3) AS invoice_amount
FROM fact_line
GROUP BY invoice_no
