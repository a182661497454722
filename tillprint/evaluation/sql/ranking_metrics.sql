-- Ranking quality per model and cutoff, row by row.
SELECT model_name, scoring_cutoff, count(*) AS n, avg(y) AS prevalence,
       avg(if(y = 1, beaten, NULL)) / nullif(sum(1 - y), 0) AS roc_auc,
       if(min(y) = 0, avg(if(y = 1, precision_here, NULL)), NULL) AS pr_auc,
       avg(if(is_top, y, NULL)) AS precision_at_top20,
       precision_at_top20 / nullif(prevalence, 0) AS lift_at_top20
FROM (
    SELECT *, sum(1 - y) OVER (run ORDER BY score)
              - sum(1 - y) OVER (run ORDER BY score RANGE CURRENT ROW) / 2 AS beaten,
           avg(y) OVER (run ORDER BY score DESC) AS precision_here,
           row_number() OVER (run ORDER BY score DESC, customer_id)
               <= greatest(1, round(count(*) OVER run / 5)) AS is_top
    FROM scored_rows
    WINDOW run AS (PARTITION BY model_name, scoring_cutoff)
)
GROUP BY model_name, scoring_cutoff
