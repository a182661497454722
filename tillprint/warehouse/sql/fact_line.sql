-- The admitted lines.
SELECT raw_row_id AS line_id, invoice_no, customer_id, stock_code, invoice_ts,
       invoice_ts::DATE AS invoice_date, quantity, unit_price, line_amount, is_cancel
FROM stage_lines
WHERE include_in_core
