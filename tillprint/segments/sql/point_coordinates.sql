-- Today's customers under the saved scaling, one row per coordinate.
SELECT customer_id, feature,
       (if(damped IS NULL, fill, least(greatest(damped, low), high)) - mean) / std AS x
FROM feature_values
JOIN saved_scaling USING (feature)
WHERE split = 'current'
