-- Order shares as a grid of all seven weekdays.
SELECT iso_dow, dayname(DATE '2023-12-31' + iso_dow) AS day_name,
       sum(if(hour_band[1] = '1', pct_of_orders, 0)) AS before_10h,
       sum(if(hour_band[1] = '2', pct_of_orders, 0)) AS from_10h_to_13h,
       sum(if(hour_band[1] = '3', pct_of_orders, 0)) AS from_13h_to_16h,
       sum(if(hour_band[1] = '4', pct_of_orders, 0)) AS from_16h,
       coalesce(sum(pct_of_orders), 0) AS pct_day, count(n_orders) > 0 AS has_orders,
       has_orders AND row_number() OVER (ORDER BY sum(n_orders) DESC NULLS LAST, iso_dow) = 1
           AS is_busiest
FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS iso_dow)
LEFT JOIN order_timing USING (iso_dow)
GROUP BY iso_dow
