-- Whether each customer belongs to the home market.
SELECT customer_id, if(country = 'United Kingdom', 'UK', 'International') AS market
FROM dim_customer
