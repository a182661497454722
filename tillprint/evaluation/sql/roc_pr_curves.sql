-- The counts and rates when selecting down to each distinct score.
SELECT DISTINCT model_name, scoring_cutoff, score AS threshold,
       (sum(y) OVER (run ORDER BY score DESC))::BIGINT AS tp,
       (sum(1 - y) OVER (run ORDER BY score DESC))::BIGINT AS fp,
       tp / nullif(sum(y) OVER run, 0) AS recall,
       fp / nullif(sum(1 - y) OVER run, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM scored_rows
WINDOW run AS (PARTITION BY model_name, scoring_cutoff)
