-- Predicted and observed rates between the nine decile edges of each model's scores.
SELECT model_name, scoring_cutoff, len([e FOR e IN edges IF e < score])::INTEGER AS bin_no,
       count(*) AS n_rows, avg(score) AS mean_predicted, avg(y) AS observed_rate
FROM scored_rows
JOIN (
    SELECT model_name, scoring_cutoff,
           [scores[1 + k * (len(scores) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT model_name, scoring_cutoff, list(score ORDER BY score) AS scores FROM scored_rows GROUP BY ALL)
) USING (model_name, scoring_cutoff)
GROUP BY ALL
