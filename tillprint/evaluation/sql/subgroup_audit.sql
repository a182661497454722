-- Each model on the test cutoff, by market.
SELECT model_name, market, count(*) AS n, avg(y) AS prevalence, avg(score) AS mean_predicted,
       avg(if(y = 1, beaten, NULL)) / nullif(sum(1 - y), 0) AS roc_auc,
       if(min(y) = 0, avg(if(y = 1, precision_here, NULL)), NULL) AS pr_auc,
       avg(picked) AS selection_rate, coalesce(avg(if(y = 1, picked, NULL)), 0) AS recall,
       coalesce(avg(if(picked = 1, y, NULL)), 0) AS precision,
       coalesce(avg(if(y = 0, picked, NULL)), 0) AS false_positive_rate
FROM (
    SELECT *, (score >= threshold)::INTEGER AS picked,
           sum(1 - y) OVER (peers ORDER BY score)
           - sum(1 - y) OVER (peers ORDER BY score RANGE CURRENT ROW) / 2 AS beaten,
           avg(y) OVER (peers ORDER BY score DESC) AS precision_here
    FROM scored_rows
    JOIN model_thresholds USING (model_name)
    JOIN customer_markets USING (customer_id)
    WHERE scoring_cutoff = DATE '2011-09-01'
    WINDOW peers AS (PARTITION BY model_name, market)
)
GROUP BY ALL
