-- The customers of deciles 4 to 8, in the order of contact.
SELECT row_number() OVER (ORDER BY m.propensity_decile DESC, gross_spend_365d DESC, customer_id)
           AS list_position,
       customer_id, m.segment_name, propensity_90d, m.propensity_decile, gross_spend_365d,
       recency_days, frequency_365d, action, sum(propensity_90d) OVER () AS expected_buyers,
       sum(gross_spend_365d) OVER () AS list_spend_365d
FROM scored_members m
JOIN customer_actions USING (customer_id)
WHERE m.propensity_decile BETWEEN 4 AND 8
