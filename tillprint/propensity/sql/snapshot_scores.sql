-- Today's customers scored by the saved trees.
SELECT customer_id, cutoff_date AS scoring_cutoff, log_odds,
       round(1 / (1 + exp(-log_odds)), 4) AS propensity_90d,
       greatest(1, ceil(10 * (row_number() OVER (ORDER BY round(log_odds, 9), customer_id) - 1)
                        / nullif(count(*) OVER () - 1, 0)))::INTEGER AS propensity_decile,
       (1 / (1 + exp(-log_odds)) >= 0.34)::INTEGER AS predicted_buyer
FROM current_snapshot
JOIN (
    SELECT customer_id,
           sum(leaf_worth) + (SELECT sum(leaf_value) FROM saved_trees WHERE node_no = 1) AS log_odds
    FROM (SELECT customer_id, leaf_id, leaf_worth FROM path_agreements GROUP BY ALL HAVING bool_and(follows))
    GROUP BY customer_id
) USING (customer_id)
