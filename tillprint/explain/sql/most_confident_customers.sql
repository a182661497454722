-- The reasons of the surest customer in the lowest and in the highest decile.
SELECT propensity_decile, customer_id, propensity_90d, direction, rank, label, feature_value,
       contribution_logodds
FROM (
    SELECT DISTINCT ON (propensity_decile) *
    FROM snapshot_scores
    WHERE propensity_decile IN (1, 10)
    ORDER BY round(abs(propensity_90d - 0.5), 4) DESC, customer_id
)
JOIN customer_drivers USING (customer_id)
