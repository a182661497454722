SELECT * EXCLUDE (split) FROM customer_features WHERE split = 'current'
