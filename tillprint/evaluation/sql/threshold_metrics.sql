-- The confusion counts and rates of each model's threshold.
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + fp) / (tp + fp + fn + tn) AS selection_rate,
       fp / greatest(fp + tn, 1) AS false_positive_rate
FROM (
    SELECT model_name, scoring_cutoff, threshold,
           sum(if(score >= threshold, y, 0))::BIGINT AS tp,
           sum(if(score >= threshold, 1 - y, 0))::BIGINT AS fp,
           sum(if(score < threshold, y, 0))::BIGINT AS fn,
           sum(if(score < threshold, 1 - y, 0))::BIGINT AS tn
    FROM scored_rows JOIN model_thresholds USING (model_name) GROUP BY ALL
)
