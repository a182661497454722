-- The spend trend, from the lines themselves, and the percentiles in words.
SELECT customer_id,
       CASE WHEN a >= 1 AND b >= 1
                THEN format('{} ({:+d}%)', if(abs(points) <= 10, 'flat', if(points > 0, 'up', 'down')),
                            round_even(points, 0)::BIGINT)
            WHEN a >= 1 THEN 'up (no spend in the previous 90 days)'
            WHEN b >= 1 THEN 'down (no spend in the last 90 days)'
            ELSE 'flat (no spend in either period)' END AS spend_trend,
       said['gross_spend_365d'] AS spend_365d_context, said['frequency_365d'] AS frequency_365d_context,
       said['aov_365d'] AS aov_365d_context, said['distinct_products'] AS distinct_products_context,
       said['active_windows_12m'] AS active_windows_12m_context, said['recency_days'] AS recency_context
FROM (SELECT customer_id, map(list(feature), list(context)) AS said FROM percentile_contexts GROUP BY ALL)
JOIN (
    SELECT customer_id, sum(if(age <= 90, sale, 0)) AS a, sum(if(age BETWEEN 91 AND 180, sale, 0)) AS b,
           round(1e9 * (a::DOUBLE / nullif(b, 0) - 1)) / 1e7 AS points
    FROM past_lines WHERE split = 'current' GROUP BY customer_id
) USING (customer_id)
