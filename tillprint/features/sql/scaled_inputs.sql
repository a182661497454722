-- Every frame row as a vector of scaled inputs.
SELECT split, customer_id, cutoff_date,
       list((if(damped IS NULL, fill, least(greatest(damped, low), high)) - mean) / std
            ORDER BY feature_no) AS scaled
FROM feature_values
JOIN input_scaling USING (feature)
WHERE split <> 'current'
GROUP BY ALL
