-- The overview of segments.
SELECT segment_name, count(*) AS customers,
       100 * customers / (SELECT count(*) FROM scored_members) AS pct_customers,
       100 * sum(gross_spend_365d) / (SELECT sum(gross_spend_365d) FROM scored_members) AS pct_spend_12m,
       avg(propensity_90d) AS avg_propensity, avg(predicted_buyer) AS share_flagged,
       count(if(propensity_decile > 8, 1, NULL)) AS in_top_20pct,
       in_top_20pct / customers AS share_top_20pct,
       avg((propensity_decile < 4)::INTEGER) AS share_bottom_30pct,
       median(frequency_365d::DOUBLE) AS median_orders_12m,
       median(recency_days::DOUBLE) AS median_days_since_purchase,
       median(gross_spend_365d) AS median_spend_365d
FROM scored_members
GROUP BY segment_name
