-- The rule "bought within the last d days", with d tuned on the valid split.
WITH ranked AS (
    SELECT split, recency_days, purchased_in_horizon AS y,
           sum(1 - y) OVER (peers ORDER BY recency_days DESC)
           - sum(1 - y) OVER (peers ORDER BY recency_days RANGE CURRENT ROW) / 2 AS beaten,
           sum(y) OVER (peers ORDER BY recency_days) AS hits,
           count(*) OVER (peers ORDER BY recency_days) AS picks, sum(y) OVER peers AS all_hits
    FROM active_customer_orders
    JOIN purchase_labels USING (customer_id, cutoff_date)
    WHERE split IN ('valid', 'test')
    WINDOW peers AS (PARTITION BY split)
)
SELECT split, count(*) AS n, rule_days,
       avg(if(y = 1, beaten, NULL)) / nullif(sum(1 - y), 0) AS roc_auc,
       if(min(y) = 0, avg(if(y = 1, hits / picks, NULL)), NULL) AS pr_auc,
       sum(y * picked) / greatest(sum(picked), 1) AS precision,
       sum(y * picked) / greatest(sum(y), 1) AS recall,
       2 * sum(y * picked) / greatest(sum(y + picked), 1) AS f1, avg(picked) AS selection_rate
FROM (
    SELECT *, (recency_days <= rule_days)::INTEGER AS picked
    FROM (
        SELECT *, (SELECT first(recency_days ORDER BY hits / (picks + all_hits) DESC, recency_days DESC)
                   FROM ranked WHERE split = 'valid') AS rule_days
        FROM ranked
    )
)
GROUP BY ALL
