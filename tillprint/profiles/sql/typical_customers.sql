-- The three customers nearest to each segment's median propensity.
SELECT segment_name,
       (rank() OVER (PARTITION BY segment_name
                     ORDER BY round(abs(propensity_90d - segment_median), 6), customer_id))::INTEGER
           AS pick_no,
       customer_id, propensity_90d, propensity_decile, segment_median
FROM scored_members
JOIN (SELECT segment_name, median(propensity_90d) AS segment_median FROM scored_members GROUP BY ALL)
    USING (segment_name)
QUALIFY pick_no <= 3
