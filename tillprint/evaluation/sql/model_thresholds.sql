-- Each model's lowest score with the best F1 on the validation cutoff.
SELECT model_name, first(threshold ORDER BY f1 DESC, threshold) AS threshold
FROM (
    SELECT *, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY model_name)) AS f1
    FROM roc_pr_curves WHERE scoring_cutoff = DATE '2011-06-01'
)
GROUP BY model_name
