SELECT customer_id, cutoff_date, price_index, distinct_product_groups, product_group_entropy,
       top_group_share, christmas_share, repeat_sku_share
FROM customer_features
WHERE split <> 'current'
