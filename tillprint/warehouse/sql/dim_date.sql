-- Every day of the trading period.
SELECT d AS date_key, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, left(d::VARCHAR, 7) AS year_month,
       d - (day(d) - 1)::INTEGER AS month_start, d - (isodow(d) - 1)::INTEGER AS week_start,
       isodow(d)::INTEGER AS iso_dow, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM (
    SELECT opening + unnest(range(closing - opening + 1))::INTEGER AS d
    FROM (SELECT min(invoice_date) AS opening, max(invoice_date) AS closing FROM fact_line)
)
