-- Each model's latest score of each labelled customer, where it is a probability.
SELECT model_name, scoring_cutoff, s.customer_id, score, purchased_in_horizon AS y
FROM (
    SELECT * FROM score_log
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, scoring_cutoff, customer_id)
) s
JOIN purchase_labels l ON l.customer_id = s.customer_id AND cutoff_date = scoring_cutoff
WHERE score BETWEEN 0 AND 1
