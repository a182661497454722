-- The admitted lines that are not cancellations.
SELECT * FROM fact_line WHERE NOT is_cancel
