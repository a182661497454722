-- Each customer's action, without the wording of its reason.
SELECT customer_id, segment_name, propensity_decile,
       CASE WHEN segment_name ILIKE '%cancel%' THEN 'review_service'
            WHEN propensity_decile > 8 THEN 'no_incentive'
            WHEN propensity_decile > 3 AND pct_spend_365d >= 0.75 THEN 'priority_retention'
            WHEN segment_name ILIKE '%lapsed%' OR propensity_decile < 4 AND overdue_ratio >= 2
                THEN 'win_back'
            WHEN segment_name ILIKE '%seasonal%' THEN 'seasonal_contact'
            ELSE 'standard' END AS action
FROM scored_members
JOIN customer_percentiles USING (customer_id)
