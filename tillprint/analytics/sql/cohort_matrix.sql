-- First-year retention as a grid.
SELECT cohort_month, cohort_size, m[0] AS m0, m[1] AS m1, m[2] AS m2, m[3] AS m3, m[4] AS m4,
       m[5] AS m5, m[6] AS m6, m[7] AS m7, m[8] AS m8, m[9] AS m9, m[10] AS m10, m[11] AS m11,
       m[12] AS m12, median(m[1]) OVER () AS m1_median, min(m[1]) OVER () AS m1_min,
       max(m[1]) OVER () AS m1_max
FROM (
    SELECT cohort_month, cohort_size, map(list(months_since_first), list(retention_pct)) AS m
    FROM cohort_retention GROUP BY ALL
)
