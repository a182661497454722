-- What each active customer did in the 90 days from each cutoff.
SELECT customer_id, cutoff_date, cutoff_date + 90 AS label_end_date,
       sign(n_future_orders)::INTEGER AS purchased_in_horizon, n_future_orders, future_net_spend,
       cutoff_date + 89 <= (SELECT max(date_key) FROM dim_date) AS label_window_complete
FROM (
    SELECT customer_id, cutoff_date,
           (SELECT count(*) FROM customer_orders o
            WHERE o.customer_id = a.customer_id AND invoice_date - cutoff_date BETWEEN 0 AND 89)
               AS n_future_orders,
           (SELECT coalesce(sum(line_amount), 0)::DOUBLE FROM fact_line l
            WHERE l.customer_id = a.customer_id AND invoice_date - cutoff_date BETWEEN 0 AND 89)
               AS future_net_spend
    FROM active_customer_orders a
    WHERE split <> 'current'
)
