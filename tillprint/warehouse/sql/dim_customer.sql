-- Each identified customer's dominant country and purchase history.
SELECT *, n_purchase_invoices > 0 AS has_purchase
FROM (
    SELECT customer_id, first(place ORDER BY uses DESC, latest DESC, place NULLS LAST) AS country,
           count(*) AS n_countries
    FROM (
        SELECT customer_id, country AS place, count(*) AS uses, max(invoice_ts) AS latest
        FROM stage_lines WHERE include_in_core GROUP BY ALL
    )
    GROUP BY customer_id
)
JOIN (SELECT * EXCLUDE (net_revenue) FROM customer_activity) USING (customer_id)
