-- Paying customers in fifths by recency, frequency and value, with the segment this implies.
SELECT *,
       CASE WHEN least(r_score, f_score) >= 4 THEN 'Champions'
            WHEN least(r_score, f_score) = 3 THEN 'Loyal'
            WHEN r_score > 3 THEN 'Recent low-frequency'
            WHEN r_score = 3 THEN 'Needs attention'
            WHEN f_score > 2 THEN 'At risk (previously frequent)'
            ELSE 'Hibernating' END AS rfm_segment
FROM (
    SELECT customer_id,
           ((SELECT max(date_key) FROM dim_date) + 1 - last_purchase_ts::DATE)::INTEGER
               AS recency_days,
           n_purchase_invoices AS frequency, net_revenue AS monetary,
           (ntile(5) OVER (ORDER BY last_purchase_ts::DATE, customer_id))::INTEGER AS r_score,
           (ntile(5) OVER (ORDER BY n_purchase_invoices, customer_id))::INTEGER AS f_score,
           (ntile(5) OVER (ORDER BY net_revenue, customer_id))::INTEGER AS m_score
    FROM customer_activity
    WHERE n_purchase_invoices > 0 AND net_revenue > 0
)
