-- Every displayed measure, rounded half to even in units of its last shown digit.
SELECT customer_id, feature, profile_layer, label, value AS raw,
       coalesce(CASE display_kind
           WHEN 'trend' THEN spend_trend
           WHEN 'pct' THEN units || '%'
           WHEN 'ratio' THEN replace(grouped, ',', '')
           WHEN 'gbp' THEN '£' || grouped
           WHEN 'days' THEN grouped || ' days'
           ELSE grouped END, 'n/a') AS display,
       context
FROM (
    SELECT *,
           CASE display_kind WHEN 'gbp' THEN if(abs(round(value, 9)) < 100, 2, 0) WHEN 'float' THEN 1
                             WHEN 'pct' THEN 2 WHEN 'ratio' THEN 2 ELSE 0 END AS decimals,
           round_even(round(value * 1e9) / 10 ** (9 - decimals), 0)::BIGINT AS units,
           if(units < 0, '-', '') || format('{:,}', abs(units) // (10 ** decimals)::BIGINT)
           || if(decimals = 0, '', '.' || right('00' || abs(units), decimals)) AS grouped
    FROM feature_values
    WHERE split = 'current' AND profile_layer <> ''
)
JOIN profile_wording USING (customer_id)
LEFT JOIN percentile_contexts USING (customer_id, feature)
