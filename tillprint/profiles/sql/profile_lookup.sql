-- Each distinct request with the customer whose id its key spells, if any.
SELECT request_id, customer_key, customer_id IS NOT NULL AS found, customer_id, segment_name, propensity_90d,
       propensity_decile, action,
       if(customer_id IS NULL, (
           SELECT concat('No active customer has this id.', ' Profiles cover the ' || count(*)
                         || ' customers who were active on ' || max(scoring_cutoff) || '.')
           FROM snapshot_scores
       ), NULL) AS message
FROM (
    SELECT DISTINCT request_id, customer_key,
           if(regexp_full_match(customer_key, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              try_cast(trim(customer_key) AS DECIMAL(38, 18)), NULL) AS typed
    FROM profile_requests
)
LEFT JOIN (
    SELECT * FROM customer_actions JOIN snapshot_scores USING (customer_id, propensity_decile)
) ON customer_id = typed
