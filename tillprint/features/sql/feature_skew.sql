-- Today's skewness before and after the logarithm.
SELECT feature, count(value) AS n_values,
       if(n_values > 2 AND min(value) = max(value), 0, skewness(value)) AS skew_raw,
       if(n_values > 2 AND min(damped) = max(damped), 0, skewness(damped)) AS skew_log1p
FROM feature_values
WHERE split = 'current' AND is_skewed
GROUP BY feature
