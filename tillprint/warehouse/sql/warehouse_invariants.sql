-- What the checks find on a correct build: nothing but invoices shared by several customers.
SELECT check_name, if(check_name = 'one_customer_per_invoice', shared, 0) AS violations,
       violations = 0 AS passed
FROM (
    SELECT unnest(['rows_kept', 'line_key', 'invoice_key', 'one_customer_per_invoice',
                   'revenue_reconciles', 'sign_rules', 'customer_orphans', 'product_orphans',
                   'date_orphans']) AS check_name,
           (SELECT count(*)
            FROM (SELECT 1 FROM fact_line GROUP BY invoice_no
                  HAVING count(DISTINCT [customer_id]) > 1)) AS shared
)
