-- The segments within each propensity decile.
SELECT DISTINCT propensity_decile, segment_name,
       count(*) OVER (PARTITION BY propensity_decile, segment_name) AS customers,
       count(*) OVER peers AS decile_customers, min(propensity_90d) OVER peers AS min_p,
       max(propensity_90d) OVER peers AS max_p
FROM scored_members
WINDOW peers AS (PARTITION BY propensity_decile)
