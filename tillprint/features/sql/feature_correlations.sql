-- Spearman's correlation of each pair, ranked anew on the rows that the pair shares.
WITH train AS (
    SELECT customer_id, cutoff_date, feature_no, round(value, 9) AS value
    FROM feature_values WHERE split = 'train' AND value IS NOT NULL
), ranked AS (
    SELECT a.feature_no AS no_a, b.feature_no AS no_b,
           rank() OVER (pair ORDER BY a.value) + count(*) OVER (pair ORDER BY a.value) AS rank_a,
           rank() OVER (pair ORDER BY b.value) + count(*) OVER (pair ORDER BY b.value) AS rank_b
    FROM train a JOIN train b USING (customer_id, cutoff_date)
    WHERE a.feature_no < b.feature_no
    WINDOW pair AS (PARTITION BY a.feature_no, b.feature_no)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(rank_a) AS n_rows,
       nullif(corr(rank_a, rank_b), 'nan'::DOUBLE) AS rho, coalesce(abs(rho) >= 0.9, false) AS is_redundant
FROM feature_catalog a
JOIN feature_catalog b ON a.feature_no < b.feature_no
LEFT JOIN ranked ON no_a = a.feature_no AND no_b = b.feature_no
WHERE 'Calendar' NOT IN (a.family, b.family)
GROUP BY a.feature, b.feature
