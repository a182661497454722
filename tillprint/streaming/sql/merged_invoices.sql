-- The invoice fact, with the first and last export that brought an unseen line of each invoice.
SELECT *
FROM fact_invoice
JOIN (
    SELECT invoice_no, arg_min(brought_by, load_no) AS first_sheet,
           arg_max(brought_by, load_no) AS last_sheet
    FROM (
        SELECT invoice_no, min(sheet_start) AS load_no, arg_min(source_sheet, sheet_start) AS brought_by
        FROM (SELECT *, min(raw_row_id) OVER (PARTITION BY source_sheet) AS sheet_start FROM stage_lines)
        GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
                 customer_id, country
        HAVING bool_or(include_in_core)
    )
    GROUP BY invoice_no
) USING (invoice_no)
