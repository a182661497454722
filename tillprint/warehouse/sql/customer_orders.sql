-- The invoices that are orders of a known customer.
SELECT * FROM fact_invoice WHERE NOT is_cancel AND customer_id IS NOT NULL
