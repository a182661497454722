-- Per customer, leaf and feature on its path: whether the customer's value leads that way.
SELECT customer_id, leaf_id, leaf_worth, feature, product(share) AS share,
       bool_and(coalesce(value <= threshold, null_goes_left) = turns_left) AS follows
FROM leaf_paths
JOIN feature_values USING (feature)
WHERE split = 'current'
GROUP BY customer_id, leaf_id, leaf_worth, feature
